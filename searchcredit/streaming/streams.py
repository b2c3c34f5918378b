"""Keep search buckets, sessions and freshness current while the exports arrive as streams.

Each stream is a stateful streaming aggregation whose progress and state live
in a checkpoint. In update mode a micro-batch holds the groups it changed, with
their complete new values. They are written to a folder of that batch alone,
and readers take the newest version of each group. A batch repeated after a
stop rewrites only its own folder, so nothing is lost or counted twice.

A file that the stream has read may be rewritten or removed when an export is
re-published. The stream then starts anew in a new folder, over all files.

Session state grows with the number of sessions in the window; on a cluster,
use the RocksDB state store provider so state spills to local disk.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.config import AttributionConfig
from searchcredit.operators import events as E
from searchcredit.operators import search as S
from searchcredit.plans import attribution as P
from searchcredit.plans.staging import BUCKET_COLUMNS, SESSION_COLUMNS, bucket_settings, session_settings
from searchcredit.sources.exports import EVENT_REQUIRED, SEARCH_REQUIRED, check_required
from searchcredit.sources.tables import folder_entries, input_files, newest_versions, table_exists


def stream_source(spark: SparkSession, folder: str, table: str, required: dict) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder`` (``<table>.parquet`` or a folder of that name).

    The schema is taken from the files once and checked, since a stream cannot infer it.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    check_required(schema, required, table)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 64)
    if folder_entries(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def current_state(spark: SparkSession, source: str, base: str) -> str:
    """The folder for a stream's progress and output: a new one once a file it has read changed or went."""
    listed = ["path", "modified", "length"]
    files = input_files(spark, source)
    seen_path = f"{base}/inputs"
    start = 0
    if table_exists(spark, seen_path):
        seen = spark.read.parquet(seen_path)
        start = seen.agg(F.max("start")).first()[0]
        seen = seen.where(F.col("start") == start)
        if seen.join(files, listed, "left_anti").isEmpty():
            files = files.join(seen, listed, "left_anti")
        else:
            start += 1
    if not files.isEmpty():
        files.withColumn("start", F.lit(start)).write.mode("append").parquet(seen_path)
    return f"{base}/start-{start}"


def batch_sink(path: str):
    """Write each micro-batch to the folder of its number, replacing what an interrupted attempt left there."""

    def sink(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={number}")

    return sink


def run_available(aggregated: DataFrame, state: str) -> None:
    """Run a streaming aggregation over everything available, keeping each batch's changed groups."""
    query = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state}/checkpoint")
        .foreachBatch(batch_sink(f"{state}/changes"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_rows(spark: SparkSession, state: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The newest version of every group; no rows when the stream has had none."""
    path = f"{state}/changes"
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    return newest_versions(spark.read.schema(stored).parquet(path), "batch", keys).select(*schema.fieldNames())


def _settings_folder(base: str, settings: dict) -> str:
    """State built for one window or set of events is never continued for another."""
    text = json.dumps(settings, sort_keys=True)
    return f"{base}/{hashlib.sha1(text.encode('utf-8')).hexdigest()[:12]}"


def search_buckets_stream(spark: SparkSession, folder: str, table: str, cfg: AttributionConfig, base: str) -> DataFrame:
    """Search buckets over the streamed search export; rows outside the window never count."""
    rows = stream_source(spark, folder, table, SEARCH_REQUIRED)
    buckets = S.search_buckets(S.usable_search_rows(rows, cfg.window, cfg.search_type)).select(*BUCKET_COLUMNS)
    state = current_state(spark, f"{folder}/{table}.parquet", _settings_folder(base, bucket_settings(cfg)))
    run_available(buckets, state)
    return current_rows(spark, state, buckets.schema, ["query", "page_norm", "data_date", "device"])


def sessions_stream(spark: SparkSession, folder: str, table: str, cfg: AttributionConfig, base: str) -> DataFrame:
    """The window's sessions over the streamed event export; a late event may revise its session."""
    rows = stream_source(spark, folder, table, EVENT_REQUIRED)
    flat = E.flatten_events(E.event_window_rows(rows, cfg.window), cfg)
    sessions = E.sessionize(flat, cfg).select(*SESSION_COLUMNS)
    state = current_state(spark, f"{folder}/{table}.parquet", _settings_folder(base, session_settings(cfg)))
    run_available(sessions, state)
    return current_rows(spark, state, sessions.schema, ["user_pseudo_id", "session_id"])


def session_outcomes_stream(spark: SparkSession, folder: str, table: str, cfg: AttributionConfig, base: str) -> DataFrame:
    """Organic bucket outcomes over the streamed event export, late events included."""
    return E.bucket_outcomes(E.organic_sessions(sessions_stream(spark, folder, table, cfg, base), cfg))


def keyword_attribution_stream(
    spark: SparkSession, folder: str, cfg: AttributionConfig, buckets_base: str, sessions_base: str
) -> DataFrame:
    """The attribution over the current state of both streams."""
    buckets = search_buckets_stream(spark, folder, "search_impressions", cfg, buckets_base)
    sessions = sessions_stream(spark, folder, "web_events", cfg, sessions_base)
    return P.AttributionRun(buckets, sessions, cfg, materialize=True).result


def source_freshness_stream(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """Latest date seen so far in each export."""
    dates = {
        "search_impressions": (SEARCH_REQUIRED, F.col("data_date")),
        "web_events": (EVENT_REQUIRED, F.try_to_date(F.col("event_date"), "yyyyMMdd")),
    }
    latest = []
    for table, (required, date) in dates.items():
        newest = stream_source(spark, folder, table, required).agg(F.max(date).alias("max_date"))
        state = current_state(spark, f"{folder}/{table}.parquet", f"{base}/{table}")
        run_available(newest, state)
        rows = current_rows(spark, state, newest.schema, [])
        latest.append(rows.agg(F.max("max_date").alias("max_date")).select(F.lit(table).alias("source"), "max_date"))
    return latest[0].unionByName(latest[1])
