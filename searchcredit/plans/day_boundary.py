"""Attribution with both exports' days cut at the same midnight.

The search export dates clicks in its own time zone, the analytics export in the
property's, so a click and its session near midnight fall on different dates and
find no common bucket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.config import AttributionConfig, DateWindow
from searchcredit.operators.events import event_window_rows
from searchcredit.plans.attribution import AttributionRun, attribution_run, sessions_for

SEARCH_TIME_ZONE = "America/Los_Angeles"


def local_date(microseconds: str, time_zone: str) -> Column:
    """The date that a UTC time in microseconds falls on in ``time_zone``, whatever the session's own time zone."""
    seconds = (F.col(microseconds).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    utc = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc).cast("date")


def events_by_local_date(events: DataFrame, window: DateWindow, time_zone: str, late_days: int = 3) -> DataFrame:
    """Events that happened in ``window`` by ``time_zone``, each under its own date instead of its day table's.

    Day tables from one day before the window to ``late_days`` after it are read.
    """
    tables = DateWindow(window.start - dt.timedelta(days=1), window.end + dt.timedelta(days=late_days))
    dated = event_window_rows(events, tables).withColumn("event_date", F.date_format(local_date("event_timestamp", time_zone), "yyyyMMdd"))
    return event_window_rows(dated, window)


def day_aligned_attribution(
    search: DataFrame, events: DataFrame, cfg: AttributionConfig, time_zone: str = SEARCH_TIME_ZONE, materialize: bool = False
) -> DataFrame:
    """The attribution over events dated in the search export's time zone, with ``exported_revenue``: the revenue by the exports' own dates."""
    exported = attribution_run(search, events, cfg, materialize)
    aligned = AttributionRun(
        None, sessions_for(events_by_local_date(events, cfg.window, time_zone), cfg), cfg, weighted=exported.weighted, materialize=materialize
    )
    before = exported.result.select("query", "page", F.col("att_revenue").alias("exported_revenue"))
    return aligned.result.join(before, ["query", "page"], "left").select(*aligned.result.columns, "exported_revenue")
