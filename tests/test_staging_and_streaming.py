"""Persisted stages and streams: reruns and restarts give the same tables as one clean run."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from searchcredit import jobs
from searchcredit.plans import staging as ST
from searchcredit.streaming import streams


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stage_rerun_is_stable_and_keeps_other_partitions(spark, sf001, tmp_path):
    target = str(tmp_path / "buckets")
    # A partition outside the run window, written earlier, must survive.
    old = spark.createDataFrame(
        [("old query", "https://x.test", dt.date(2026, 9, 1), "mobile", 3, 4)],
        "query string, page_norm string, data_date date, device string, clicks bigint, impressions bigint",
    )
    old.write.partitionBy("data_date").parquet(target)
    search = jobs.search(spark, sf001)
    first = _rows(ST.stage_search_buckets(search, jobs.SITE, target))
    second = _rows(ST.stage_search_buckets(search, jobs.SITE, target))
    assert first == second
    assert first == _rows(jobs.search_buckets(spark, sf001))
    kept = spark.read.parquet(target).where(F.col("data_date") == dt.date(2026, 9, 1)).count()
    assert kept == 1


def test_refresh_matches_full_rebuild(spark, sf001, tmp_path):
    buckets, sessions = str(tmp_path / "b"), str(tmp_path / "s")
    search, events = jobs.search(spark, sf001), jobs.events(spark, sf001)
    ST.stage_search_buckets(search, jobs.SITE, buckets)
    ST.stage_sessions(events, jobs.SITE, sessions)
    before = spark.read.parquet(sessions).where(F.col("data_date") < dt.date(2026, 11, 23))
    before_rows = _rows(before)
    counts = ST.refresh_late_partitions(search, events, jobs.SITE, buckets, sessions)
    assert {r["stage"] for r in counts.collect()} == {"search_buckets", "sessions"}
    after = spark.read.parquet(sessions)
    assert _rows(after.where(F.col("data_date") < dt.date(2026, 11, 23))) == before_rows
    full = jobs.sessions(spark, sf001).where(F.col("data_date") >= dt.date(2026, 11, 23))
    assert _rows(after.where(F.col("data_date") >= dt.date(2026, 11, 23)).select(*full.columns)) == _rows(full)


def test_stream_restart_counts_each_row_once(spark, sf001, tmp_path):
    src = spark.read.parquet(os.path.join(sf001, "search_impressions.parquet"))
    folder = tmp_path / "in"
    table = folder / "search_impressions.parquet"
    first, second = src.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(str(table))
    base = str(tmp_path / "state")
    streams.search_buckets_stream(spark, str(folder), "search_impressions", jobs.SITE, base)
    # New files arrive; the restarted stream reads only them.
    second.write.mode("append").parquet(str(table))
    got = streams.search_buckets_stream(spark, str(folder), "search_impressions", jobs.SITE, base)
    # A third run with nothing new changes nothing.
    again = streams.search_buckets_stream(spark, str(folder), "search_impressions", jobs.SITE, base)
    expected = _rows(jobs.search_buckets(spark, sf001))
    assert _rows(got) == expected
    assert _rows(again) == expected


def test_session_stream_with_late_file_equals_batch(spark, sf001, tmp_path):
    src = spark.read.parquet(os.path.join(sf001, "web_events.parquet"))
    folder = tmp_path / "in"
    table = folder / "web_events.parquet"
    # Events of each session arrive in two halves, so sessions change between batches.
    early = src.where(F.col("event_timestamp") % 2 == 0)
    late = src.where(F.col("event_timestamp") % 2 == 1)
    early.write.parquet(str(table))
    base = str(tmp_path / "state")
    streams.session_outcomes_stream(spark, str(folder), "web_events", jobs.SITE, base)
    late.write.mode("append").parquet(str(table))
    got = streams.session_outcomes_stream(spark, str(folder), "web_events", jobs.SITE, base)
    assert _rows(got) == _rows(jobs.bucket_outcomes(spark, sf001))


def test_late_event_moves_session_and_empties_old_date(spark, tmp_path):
    from searchcredit.config import AttributionConfig
    from tests.test_sessions_and_urls import SCHEMA, ev, p_str

    cfg = AttributionConfig(brand_terms=("x",), end_date=dt.date(2026, 1, 31))
    folder = tmp_path / "in"
    table = str(folder / "web_events.parquet")
    landing = [p_str("page_location", "https://x.test/a"), p_str("medium", "organic")]
    # Made-up events: the only event of session (u1, 1) is written on 10 January.
    spark.createDataFrame([ev("u1", 1, 500, "page_view", landing, date="20260110")], SCHEMA).write.parquet(table)
    base = str(tmp_path / "state")
    first = streams.session_outcomes_stream(spark, str(folder), "web_events", cfg, base)
    assert [(r["data_date"], r["sessions"]) for r in first.collect()] == [(dt.date(2026, 1, 10), 1)]
    # A late row with an earlier timestamp, written on 9 January, moves the session.
    spark.createDataFrame([ev("u1", 1, 100, "page_view", landing, date="20260109")], SCHEMA).write.mode(
        "append"
    ).parquet(table)
    second = streams.session_outcomes_stream(spark, str(folder), "web_events", cfg, base)
    assert [(r["data_date"], r["sessions"]) for r in second.collect()] == [(dt.date(2026, 1, 9), 1)]
    assert streams.sessions_stream(spark, str(folder), "web_events", cfg, base).count() == 1


def test_restaging_empties_a_date_that_lost_its_rows(spark, sf001, tmp_path):
    target = str(tmp_path / "buckets")
    search = jobs.search(spark, sf001)
    ST.stage_search_buckets(search, jobs.SITE, target)
    gone = dt.date(2026, 11, 10)
    assert spark.read.parquet(target).where(F.col("data_date") == gone).count() > 0
    # The export is re-published without that day.
    republished = search.where(F.col("data_date") != gone)
    rows = ST.stage_search_buckets(republished, jobs.SITE, target)
    table = spark.read.parquet(target)
    assert table.where(F.col("data_date") == gone).count() == 0
    assert _rows(rows) == _rows(jobs.search_buckets(spark, sf001).where(F.col("data_date") != gone))


def test_restaging_sessions_empties_a_date_that_lost_its_sessions(spark, sf001, tmp_path):
    target = str(tmp_path / "sessions")
    events = jobs.events(spark, sf001)
    ST.stage_sessions(events, jobs.SITE, target)
    gone = "20261110"
    # The export is re-published without that day table.
    rows = ST.stage_sessions(events.where(F.col("event_date") != gone), jobs.SITE, target)
    day = dt.date(2026, 11, 10)
    assert spark.read.parquet(target).where(F.col("data_date") == day).count() == 0
    from searchcredit.plans.attribution import sessions_for

    rebuilt = sessions_for(events.where(F.col("event_date") != gone), jobs.SITE).select(*rows.columns)
    assert _rows(rows) == _rows(rebuilt)
