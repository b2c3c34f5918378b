"""When a page's daily clicks, organic sessions or revenue moved to a new level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.config import AttributionConfig, DateWindow
from searchcredit.functions.urls import page_key
from searchcredit.operators import search as S
from searchcredit.plans.attribution import attribution_run

MIN_DAYS = 7
PRICE = 0.15  # of a new period, as a share of the series' squared differences from its mean
PERIODS = T.ArrayType(
    T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()), T.StructField("mean", T.DoubleType())])
)


def level_periods(series: np.ndarray, min_days: int = MIN_DAYS, price: float = PRICE) -> list[list[tuple[int, int, float]]]:
    """Each row of ``series`` divided into (first, last, mean) at the least total of squared differences and prices.

    The best division up to each day follows from those up to earlier days; all
    series advance together. Among equal totals fewer periods win.
    """
    count, days = series.shape
    centred = series - series.mean(1, keepdims=True)
    spread = (centred**2).sum(1, keepdims=True)
    flat = spread <= 1e-18 * (series**2).sum(1, keepdims=True)
    unit = np.where(flat, 0, centred / np.sqrt(np.where(flat, 1, spread)))
    sums, squares = (np.concatenate([np.zeros((count, 1)), np.cumsum(v, 1)], 1) for v in (unit, unit**2))
    best, start = np.full((count, days + 1), np.inf), np.zeros((count, days + 1), int)
    best[:, 0] = 0
    for end in range(min(min_days, days), days + 1):
        begins = np.array([0, *range(min_days, end - min_days + 1)])
        inside = squares[:, [end]] - squares[:, begins] - (sums[:, [end]] - sums[:, begins]) ** 2 / (end - begins)
        total = best[:, begins] + np.maximum(inside, 0) + price + 1e-9  # so that rounding never adds a period
        pick = total.argmin(1)
        best[:, end], start[:, end] = total[np.arange(count), pick], begins[pick]
    out = []
    for row, starts, constant in zip(series, start, flat[:, 0], strict=True):
        periods, end = [], days
        while end:
            begin = 0 if constant else int(starts[end])
            periods.append((begin, end - 1, float(row[begin:end].mean())))
            end = begin
        out.append(periods[::-1])
    return out


@F.arrow_udf(PERIODS)
def _periods(values: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("mean", pa.float64())]))
    if not len(values):
        return pa.array([], kind)
    found = level_periods(values.flatten().to_numpy().reshape(len(values), -1))
    return pa.array([[{"first": a, "last": b, "mean": m} for a, b, m in periods] for periods in found], kind)


def page_traffic_shifts(search: DataFrame, events: DataFrame, cfg: AttributionConfig, materialize: bool = False) -> DataFrame:
    """Per page and metric, the periods of ``cfg``'s window between which the daily level changed."""
    window: DateWindow = cfg.window
    web = S.in_window(search, window).where(S.is_search_type(cfg.search_type)).select(page_key("url").alias("page"), "data_date", F.col("clicks").cast("double"))
    zero = F.lit(0.0)
    outcomes = attribution_run(search, events, cfg, materialize).outcomes.where("data_date is not null")
    daily = web.select("page", "data_date", "clicks", zero.alias("sessions"), zero.alias("revenue")).union(
        outcomes.select("page_norm", "data_date", zero, F.col("sessions").cast("double"), "revenue")
    )
    metrics = ("clicks", "sessions", "revenue")
    daily = daily.groupBy("page", "data_date").agg(*(F.sum(m).alias(m) for m in metrics))
    day = F.datediff("data_date", F.lit(window.start))
    # At most one entry a day, so a page's series stays small.
    pages = daily.groupBy("page").agg(F.map_from_entries(F.collect_list(F.struct(day, F.struct(*metrics)))).alias("days"), F.sum(F.col("clicks") + F.col("sessions")).alias("seen"))
    every_day = F.sequence(F.lit(0), F.lit(len(window.dates()) - 1))
    series = lambda m: F.struct(F.lit(m).alias("metric"), F.transform(every_day, lambda d: F.coalesce(F.try_element_at("days", d)[m], zero)).alias("values"))
    listed = pages.where("seen > 0").select("page", F.inline(F.array(*map(series, metrics))))
    periods = listed.select("page", "metric", F.inline(_periods("values")))
    date = lambda number: F.date_add(F.lit(window.start), F.col(number))
    return periods.select("page", "metric", date("first").alias("start_date"), date("last").alias("end_date"), F.col("mean").alias("daily_mean"))
