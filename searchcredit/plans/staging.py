"""Ingest the raw exports and persist the two costly stages by date.

Staged tables are Parquet partitioned by ``data_date`` and written with
dynamic partition overwrite: Spark stages new files and swaps in only the
partitions a run produced, so a run replaces the window's partitions and no
others, and a rerun after a stop ends with the same table. A replaced date
that now has no rows has its partition emptied. A log beside each table says
which window, settings and input files it was built from.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.config import AttributionConfig, DateWindow
from searchcredit.plans import attribution as P
from searchcredit.sources.exports import EVENT_REQUIRED, SEARCH_REQUIRED, check_required
from searchcredit.sources.stage_log import logged_run, newest_entry
from searchcredit.sources.tables import ensure_checkpoint_dir, newest_versions, replace_partitions, write_table

SEARCH_EXPORT_COLUMNS = tuple(SEARCH_REQUIRED)
EVENT_EXPORT_COLUMNS = (
    "event_date", "event_timestamp", "event_name", "user_pseudo_id", "event_params", "device", "ecommerce", "geo",
)
BUCKET_COLUMNS = ("query", "page_norm", "data_date", "device", "clicks", "impressions")
SESSION_COLUMNS = (
    "user_pseudo_id", "session_id", "data_date", "device", "landing_page", "session_medium", "conversions", "revenue",
)
SESSION_SCHEMA = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("data_date", T.DateType()),
        T.StructField("device", T.StringType()),
        T.StructField("landing_page", T.StringType()),
        T.StructField("session_medium", T.StringType()),
        T.StructField("conversions", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


def ingest_search_export(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Check the search export's schema, keep the required columns, write it partitioned by date."""
    raw = spark.read.parquet(source)
    check_required(raw.schema, SEARCH_REQUIRED, "search export")
    out = raw.select(*SEARCH_EXPORT_COLUMNS)
    write_table(out, target, partition_by=("data_date",))
    return spark.read.schema(out.schema).parquet(target).select(*SEARCH_EXPORT_COLUMNS)


def ingest_event_export(spark: SparkSession, sources: str | list[str], target: str) -> DataFrame:
    """Combine the daily event tables by name, check nested fields, write partitioned by event date."""
    from searchcredit.sources.exports import read_event_export

    combined = read_event_export(spark, sources)
    check_required(combined.schema, EVENT_REQUIRED, "event export")
    out = combined.select(*EVENT_EXPORT_COLUMNS)
    write_table(out, target, partition_by=("event_date",))
    # Read with the written schema: partition values like 20260901 must stay text.
    return spark.read.schema(out.schema).parquet(target).select(*EVENT_EXPORT_COLUMNS)


def bucket_settings(cfg: AttributionConfig, inputs: str = "") -> dict:
    """Everything that staged search buckets depend on; ``inputs`` identifies the export's files."""
    return {
        "start": cfg.window.start.isoformat(),
        "end": cfg.window.end.isoformat(),
        "search_type": cfg.search_type.upper(),
        "inputs": inputs,
    }


def session_settings(cfg: AttributionConfig, inputs: str = "") -> dict:
    """Everything that staged sessions depend on; ``inputs`` identifies the export's files."""
    return {
        "start": cfg.window.start.isoformat(),
        "end": cfg.window.end.isoformat(),
        "conversion_events": sorted(cfg.conversion_events),
        "revenue_event": cfg.revenue_event,
        "value_slot": cfg.value_slot,
        "session_start_event": cfg.session_start_event,
        "medium_field": cfg.medium_field,
        "inputs": inputs,
    }


def _replace_dates(rows: DataFrame, target: str, dates: list) -> T.StructType:
    """Make the partitions ``dates`` of ``target`` hold exactly ``rows``; returns the rows' schema.

    The rows are computed once: which dates they hold decides which partitions
    are replaced and which emptied, and the write repeats no scan or shuffle.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    present = [r[0] for r in rows.select("data_date").distinct().collect()]
    replace_partitions(rows, target, "data_date", dates, present)
    return rows.schema


def stage_search_buckets(search: DataFrame, cfg: AttributionConfig, target: str, inputs: str = "") -> DataFrame:
    """Persist the window's search buckets by date; returns the staged window's rows."""
    spark = search.sparkSession
    buckets = P.search_buckets_for(search, cfg).select(*BUCKET_COLUMNS)
    with logged_run(spark, target, bucket_settings(cfg, inputs)):
        schema = _replace_dates(buckets, target, cfg.window.dates())
    window = F.col("data_date").between(F.lit(cfg.window.start), F.lit(cfg.window.end))
    return spark.read.schema(schema).parquet(target).where(window).select(*BUCKET_COLUMNS)


def stage_sessions(events: DataFrame, cfg: AttributionConfig, target: str, inputs: str = "") -> DataFrame:
    """Persist the window's sessions by date; returns the staged window's rows.

    A session none of whose event dates could be parsed is kept in the
    partition for a NULL date.
    """
    spark = events.sparkSession
    sessions = P.sessions_for(events, cfg).select(*SESSION_COLUMNS)
    with logged_run(spark, target, session_settings(cfg, inputs)) as run:
        numbered = sessions.withColumn("staged_run", F.lit(run).cast("bigint"))
        _replace_dates(numbered, target, [*cfg.window.dates(), None])
    return staged_sessions(spark, target, cfg)


def staged_sessions(spark: SparkSession, target: str, cfg: AttributionConfig) -> DataFrame:
    """The window's staged sessions, one row each.

    A refresh leaves older partitions alone, so a session that late events moved
    to a refreshed date is still in its old one; the newest version counts.
    """
    schema = T.StructType([*SESSION_SCHEMA.fields, T.StructField("staged_run", T.LongType())])
    in_window = F.col("data_date").between(F.lit(cfg.window.start), F.lit(cfg.window.end))
    rows = spark.read.schema(schema).parquet(target).where(in_window | F.col("data_date").isNull())
    entry = newest_entry(spark, target)
    if entry is None or not entry.refreshed:
        return rows.select(*SESSION_COLUMNS)
    return newest_versions(rows, "staged_run", ["user_pseudo_id", "session_id"]).select(*SESSION_COLUMNS)


def ensure_staged(
    spark: SparkSession, path: str, wanted: dict, build: Callable[[], DataFrame], any_inputs: bool = False
) -> None:
    """Build a staged table unless a finished run left it with what is ``wanted``.

    With ``any_inputs`` a table staged from an earlier state of the export will do.
    """
    entry = newest_entry(spark, path)
    ignored = {"inputs"} if any_inputs else set()
    if entry is None or not entry.finished or any(entry.holds.get(k) != v for k, v in wanted.items() if k not in ignored):
        build()


def refresh_late_partitions(
    search: DataFrame,
    events: DataFrame,
    cfg: AttributionConfig,
    buckets_path: str,
    sessions_path: str,
    days: int = 3,
    search_inputs: str = "",
    event_inputs: str = "",
) -> DataFrame:
    """Recompute the last ``days`` date partitions of both stages, swap only those in, and count their rows.

    Search buckets of a date depend only on that date's rows; sessions of a
    date can depend on events of any day in the window, so they are rebuilt
    from the whole window and only the refreshed dates are written. The exports
    are taken to have changed in those days only. A date left without rows is
    counted as 0.
    """
    spark = search.sparkSession
    recent = DateWindow(cfg.window.end - dt.timedelta(days=days - 1), cfg.window.end)
    is_recent = F.col("data_date").between(F.lit(recent.start), F.lit(recent.end))

    buckets = P.search_buckets_for(search, cfg.replace(end_date=recent.end, days=days)).select(*BUCKET_COLUMNS)
    with logged_run(spark, buckets_path, bucket_settings(cfg, search_inputs), refreshed=True):
        _replace_dates(buckets, buckets_path, recent.dates())

    sessions = P.sessions_for(events, cfg).where(is_recent).select(*SESSION_COLUMNS)
    with logged_run(spark, sessions_path, session_settings(cfg, event_inputs), refreshed=True) as run:
        _replace_dates(sessions.withColumn("staged_run", F.lit(run).cast("bigint")), sessions_path, recent.dates())

    dates = spark.createDataFrame([(d,) for d in recent.dates()], "data_date date")

    def counts(path: str, stage: str) -> DataFrame:
        staged = spark.read.schema("data_date date").parquet(path).where(is_recent)
        found = staged.groupBy("data_date").agg(F.count(F.lit(1)).alias("n"))
        return dates.join(found, "data_date", "left").select(
            F.lit(stage).alias("stage"), "data_date", F.coalesce("n", F.lit(0)).alias("row_count")
        )

    return counts(buckets_path, "search_buckets").unionByName(counts(sessions_path, "sessions"))
