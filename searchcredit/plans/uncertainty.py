"""How far a pair's attributed outcomes would move with other days: a jackknife over the window's dates.

The confidence label is a heuristic. Here each date is left out in turn and the
attribution scaled to what is left of the page's outcomes. Shares are settled
within a bucket, and a bucket has one date, so leaving a date out only takes its
part off the pair's and the page's sums: one pass over the exports serves all
dates. Each pair and page holds its days in a map, never more than the window has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.functions.skew import join_splitting_hot_keys
from searchcredit.plans.attribution import HOT_KEY_ROWS, AttributionRun

METRICS = ("conversions", "revenue")


def _per_day(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """One row per key with, for each metric, a map from day number to that day's value; ``rows`` has one row per key and day."""
    maps = [F.map_from_entries(F.collect_list(F.struct("day", m))).alias(f"{prefix}_{m}") for m in METRICS]
    return rows.groupBy(*keys).agg(*maps, F.count(F.lit(1)).alias(f"{prefix}_days"))


def _without_each(per_day: str, days: int) -> Column:
    """For every day of the window, the sum over the other days. Where all others are 0 the result is exactly 0."""
    values = F.coalesce(F.map_values(per_day), F.array().cast("array<double>"))
    total = F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    return F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda d: total - F.coalesce(F.try_element_at(per_day, d), F.lit(0.0)))


def _deviation(values: Column, days: int) -> Column:
    """The jackknife's standard error of one value per left-out day."""
    mean = F.aggregate(values, F.lit(0.0), lambda a, v: a + v) / days
    squares = F.aggregate(F.transform(values, lambda v: (v - mean) * (v - mean)), F.lit(0.0), lambda a, v: a + v)
    return F.sqrt(squares * ((days - 1) / days))


def attribution_standard_errors(run: AttributionRun) -> DataFrame:
    """Every row of the run's result with a standard error for its conversions and revenue."""
    window = run.cfg.window
    days = len(window.dates())
    # Sessions without a date are never left out; they count under a day of their own.
    day = F.coalesce(F.datediff("data_date", F.lit(window.start)), F.lit(-1)).alias("day")
    run.allocated = run.allocated.checkpoint()  # read for the pairs, and again for their days
    sums = lambda suffix, prefix="": [F.sum(F.col(f"{prefix}{m}{suffix}")).cast("double").alias(m) for m in METRICS]
    daily = run.allocated.groupBy("query", "page_norm", day).agg(*sums("_raw", "att_"))
    daily = daily.join(run.kept.select("query", "page_norm"), ["query", "page_norm"]).checkpoint()

    kept = _per_day(daily.groupBy("page_norm", "day").agg(*sums("")), ["page_norm"], "kept")
    totals = _per_day(run.outcomes.groupBy("page_norm", day).agg(*sums("")), ["page_norm"], "total")
    scale = lambda m: F.zip_with(
        _without_each(f"total_{m}", days), _without_each(f"kept_{m}", days), lambda t, k: F.coalesce(F.try_divide(t, k), F.lit(0.0))
    ).alias(f"scale_{m}")
    candidates = run.kept.groupBy("page_norm").agg(F.count(F.lit(1)).alias("pairs"))
    pages = kept.join(candidates, "page_norm").join(totals, "page_norm", "left").select("page_norm", "pairs", *map(scale, METRICS))

    pairs = join_splitting_hot_keys(_per_day(daily, ["query", "page_norm"], "own"), pages, ["page_norm"], "pairs", ["query"], HOT_KEY_ROWS)
    values = lambda m: F.zip_with(_without_each(f"own_{m}", days), F.col(f"scale_{m}"), lambda own, factor: own * factor)
    errors = pairs.select("query", F.col("page_norm").alias("page"), *(_deviation(values(m), days).alias(f"{m}_error") for m in METRICS))
    return run.result.join(errors, ["query", "page"], "left").select(
        "query", "page", "att_conversions", "conversions_error", "att_revenue", "revenue_error", "confidence"
    )
