"""A stored attribution result that moves on by a day at a time.

A page's result depends on its own buckets alone, so only pages with a bucket
that the leaving or the arriving day changes are computed again. The stored table
grows by versions: each night adds the rows of its pages, and the result of a day
has every page's newest version up to then. Rows once written stay as they are.

A night's pages are listed after its rows are written, which makes them count. A
night that was stopped can be run again and gives the same table and changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.config import AttributionConfig, DateWindow
from searchcredit.operators import events as E
from searchcredit.operators.allocation import RESULT_COLUMNS
from searchcredit.plans.attribution import AttributionRun, search_buckets_for, window_slices
from searchcredit.sources.exports import EVENT_REQUIRED, SEARCH_REQUIRED, check_required
from searchcredit.sources.tables import ensure_checkpoint_dir, table_exists


def stored_result(spark: SparkSession, path: str, end_date: dt.date) -> DataFrame:
    """The stored result for the window that ends on ``end_date``."""
    up_to = F.col("end_date") <= F.lit(end_date)
    newest = spark.read.parquet(f"{path}/pages").where(up_to).groupBy("page").agg(F.max("end_date").alias("end_date"))
    return spark.read.parquet(f"{path}/rows").where(up_to).join(newest, ["page", "end_date"]).select(*RESULT_COLUMNS)


def _store(rows: DataFrame, pages: DataFrame, path: str, end_date: dt.date) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/rows/end_date={end_date}")
    pages.write.mode("overwrite").parquet(f"{path}/pages/end_date={end_date}")


def daily_update(search: DataFrame, events: DataFrame, cfg: AttributionConfig, path: str) -> DataFrame:
    """Bring the result stored at ``path`` to ``cfg``'s window from the one that ended a day earlier; returns what changed.

    The earlier result is made first if it is missing. ``change`` is added, removed
    or changed; the other columns hold the new values, of removed rows the old ones.
    """
    spark = search.sparkSession
    ensure_checkpoint_dir(spark)
    check_required(search.schema, SEARCH_REQUIRED, "search export")
    check_required(events.schema, EVENT_REQUIRED, "event export")
    day = dt.timedelta(days=1)
    new, old = cfg.window, DateWindow(cfg.window.start - day, cfg.window.end - day)
    both = cfg.replace(end_date=new.end, days=cfg.days + 1)

    buckets = search_buckets_for(search, both).checkpoint()
    number, members = window_slices({w.end: w for w in (old, new)})
    flat = E.flatten_events(E.event_window_rows(events, both.window), both, extra=[number.alias("slice")])
    slices = spark.createDataFrame(members, "slice int, end_date date")
    sessions = E.sessionize_windows(flat, both, "slice", slices, "end_date")
    outcomes = E.bucket_outcomes(E.organic_sessions(sessions, cfg), run_keys=("end_date",)).checkpoint()

    def result(window: DateWindow, pages: DataFrame | None = None) -> DataFrame:
        searched = buckets.where(F.col("data_date").between(F.lit(window.start), F.lit(window.end)))
        visited = outcomes.where(F.col("end_date") == F.lit(window.end)).drop("end_date")
        if pages is not None:
            searched, visited = (side.join(pages, F.col("page_norm") == F.col("page"), "left_semi") for side in (searched, visited))
        return AttributionRun(searched, None, cfg, outcomes=visited, materialize=True).result

    if not table_exists(spark, f"{path}/pages/end_date={old.end}"):
        first = result(old).checkpoint()
        _store(first, first.select("page").distinct(), path, old.end)

    # A bucket that is the same in both windows occurs twice here.
    moved = outcomes.groupBy(*(c for c in outcomes.columns if c != "end_date")).count().where("count = 1")
    edges = buckets.where(F.col("data_date").isin(old.start, new.end))
    touched = moved.select(F.col("page_norm").alias("page")).union(edges.select("page_norm")).where("page is not null").distinct().checkpoint()
    _store(result(new, touched), touched, path, new.end)

    values = [c for c in RESULT_COLUMNS if c not in ("query", "page")]
    side = lambda end, name: stored_result(spark, path, end).join(touched, "page", "left_semi").select("query", "page", F.struct(*values).alias(name))
    changes = side(old.end, "before").join(side(new.end, "after"), ["query", "page"], "full").where(~F.col("before").eqNullSafe(F.col("after")))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    shown = F.coalesce("after", "before")
    return changes.select(change.alias("change"), "query", "page", *(shown[c].alias(c) for c in values))
