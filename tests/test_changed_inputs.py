"""Stops half way, re-published files, other settings and uneven day tables give whole results or an error."""

import datetime as dt
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from searchcredit import jobs
from searchcredit.plans import staging as ST
from searchcredit.sources.exports import SchemaMismatch
from searchcredit.sources.stage_log import logged_run
from searchcredit.sources.tables import table_path, write_table
from searchcredit.streaming import streams


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _copy(source, folder, *tables):
    folder.mkdir()
    for table in tables:
        shutil.copyfile(os.path.join(source, f"{table}.parquet"), folder / f"{table}.parquet")
    return str(folder)


@pytest.fixture
def failing_sink(monkeypatch):
    """Make the next batch fail after its rows were written, as a stop before the commit would."""
    real = streams.batch_sink

    def stop_after_write(path):
        def sink(batch, number):
            real(path)(batch, number)
            raise RuntimeError("stopped")

        return sink

    monkeypatch.setattr(streams, "batch_sink", stop_after_write)
    return lambda: monkeypatch.setattr(streams, "batch_sink", real)


def test_batch_repeated_after_a_stop_counts_once(spark, sf0001, tmp_path, failing_sink):
    folder = _copy(sf0001, tmp_path / "in", "web_events", "search_impressions")
    base = str(tmp_path / "state")
    with pytest.raises(Exception, match="stopped"):
        streams.session_outcomes_stream(spark, folder, "web_events", jobs.SITE, base)
    failing_sink()
    got = streams.session_outcomes_stream(spark, folder, "web_events", jobs.SITE, base)
    assert _rows(got) == _rows(jobs.bucket_outcomes(spark, sf0001))


def test_stream_without_usable_rows_is_empty(spark, sf0001, tmp_path):
    folder = tmp_path / "in"
    source = jobs.search(spark, sf0001)
    source.where("clicks = 0").write.parquet(str(folder / "search_impressions.parquet"))
    got = streams.search_buckets_stream(spark, str(folder), "search_impressions", jobs.SITE, str(tmp_path / "state"))
    assert got.count() == 0
    assert set(got.columns) == set(jobs.search_buckets(spark, sf0001).columns)


def test_rewritten_file_is_read_again(spark, sf0001, sf001, tmp_path):
    folder = _copy(sf0001, tmp_path / "in", "search_impressions")
    base = str(tmp_path / "state")
    streams.search_buckets_stream(spark, folder, "search_impressions", jobs.SITE, base)
    shutil.copyfile(os.path.join(sf001, "search_impressions.parquet"), os.path.join(folder, "search_impressions.parquet"))
    got = streams.search_buckets_stream(spark, folder, "search_impressions", jobs.SITE, base)
    assert _rows(got) == _rows(jobs.search_buckets(spark, sf001))


def test_staged_attribution_follows_window_events_and_stops(spark, sf001, tmp_path):
    folder = _copy(sf001, tmp_path / "in", "web_events", "search_impressions")
    jobs.attribution_from_stages(spark, folder, jobs.SITE)
    for cfg in (
        jobs.SITE.replace(end_date=dt.date(2026, 11, 4)),
        jobs.SITE.replace(conversion_events=("purchase",)),
    ):
        assert _rows(jobs.attribution_from_stages(spark, folder, cfg)) == _rows(jobs._result(spark, folder, cfg))
    # A run that stops after it has spoilt the table leaves an unfinished entry.
    target = table_path(spark, folder, "stage_search_buckets")
    with pytest.raises(RuntimeError):
        with logged_run(spark, target, ST.bucket_settings(jobs.SITE)):
            write_table(spark.read.parquet(target).limit(0).checkpoint(), target, ("data_date",))
            raise RuntimeError("stopped")
    assert _rows(jobs.attribution_from_stages(spark, folder, jobs.SITE)) == _rows(jobs._result(spark, folder))


def test_session_moved_by_a_refresh_counts_once(spark, tmp_path):
    from searchcredit.config import AttributionConfig
    from tests.test_sessions_and_urls import SCHEMA, ev, p_str

    cfg = AttributionConfig(brand_terms=("x",), end_date=dt.date(2026, 1, 31))
    params = [p_str("page_location", "https://x.test/a"), p_str("medium", "organic")]
    # Made-up events: a late row with an earlier timestamp arrives in a refreshed day table.
    first = ev("u1", 1, 500, "page_view", params, date="20260110")
    late = ev("u1", 1, 100, "page_view", params, date="20260130")
    search = spark.createDataFrame(
        [], "data_date date, query string, url string, device string, search_type string, clicks long, impressions long"
    )
    buckets, sessions = str(tmp_path / "b"), str(tmp_path / "s")
    ST.stage_search_buckets(search, cfg, buckets)
    ST.stage_sessions(spark.createDataFrame([first], SCHEMA), cfg, sessions)
    counts = ST.refresh_late_partitions(search, spark.createDataFrame([first, late], SCHEMA), cfg, buckets, sessions)
    assert {(r["stage"], r["data_date"].day, r["row_count"]) for r in counts.collect()} == {
        ("search_buckets", 29, 0), ("search_buckets", 30, 0), ("search_buckets", 31, 0),
        ("sessions", 29, 0), ("sessions", 30, 1), ("sessions", 31, 0),
    }
    assert [r["data_date"].day for r in ST.staged_sessions(spark, sessions, cfg).collect()] == [30]


@pytest.mark.parametrize("uneven_day", [0, 1])
def test_every_day_table_is_checked_and_optional_fields_are_merged(spark, sf0001, tmp_path, uneven_day):
    events = spark.read.parquet(os.path.join(sf0001, "web_events.parquet"))
    days = [events.where(f"event_date = '{d}'") for d in ("20261101", "20261102")]

    def deliver(name, parent, field):
        folder = tmp_path / name
        for i, day in enumerate(days):
            day = day.withColumn(parent, F.col(parent).dropFields(field)) if i == uneven_day else day
            day.coalesce(1).write.parquet(str(folder / f"day{i}"))
            part = next((folder / f"day{i}").glob("*.parquet"))
            shutil.copy(part, folder / f"{i}.parquet")
            (folder / f"day{i}").rename(tmp_path / f"{name}-day{i}")
        return str(folder)

    merged = ST.ingest_event_export(spark, deliver("optional", "geo", "city"), str(tmp_path / "out"))
    assert merged.where("geo.city is not null").count() == days[1 - uneven_day].where("geo.city is not null").count()
    assert merged.count() == days[0].count() + days[1].count()
    with pytest.raises(SchemaMismatch, match="device.category"):
        ST.ingest_event_export(spark, deliver("required", "device", "category"), str(tmp_path / "out2"))


def test_partitioned_write_gathers_each_date(spark, sf0001, tmp_path):
    rows = jobs.search(spark, sf0001)
    write_table(rows.repartition(16), str(tmp_path / "t"), partition_by=("data_date",))
    dates = rows.select("data_date").distinct().count()
    assert len(list((tmp_path / "t").glob("*/*.parquet"))) <= dates + 8


def test_one_sided_jobs_need_one_export(spark, sf0001, tmp_path):
    searched = _copy(sf0001, tmp_path / "s", "search_impressions")
    for job in (
        jobs.search_buckets, jobs.brand_match_tiers, jobs.query_intent, jobs.weighted_search_buckets,
        jobs.bucket_click_totals, jobs.bucket_click_shares, jobs.approx_page_candidates, jobs.missed_brand_queries,
    ):
        job(spark, searched).collect()
    visited = _copy(sf0001, tmp_path / "e", "web_events")
    for job in (jobs.sessions, jobs.organic_sessions, jobs.bucket_outcomes, jobs.page_outcome_totals):
        job(spark, visited).collect()


def test_intent_patterns(spark):
    from searchcredit.operators.intent import check_patterns, classify_intent

    cfg = jobs.SITE.replace(**jobs.INTENT_PATTERNS)
    expected = {
        "soap near me": "navigational", "soap near me ": "informational", "soap near me\n": "informational",
        "signup soap": "transactional", "topé": "commercial", "laptop": "informational", "cheaper soap": "transactional",
        "tallowbrook discount": "branded",
    }
    queries = spark.createDataFrame([(q,) for q in expected], "query string")
    assert {r["query"]: r["intent"] for r in classify_intent(queries, cfg).collect()} == expected
    with pytest.raises(ValueError, match="invalid intent pattern"):
        check_patterns(spark, jobs.SITE.replace(commercial_pattern="(best"))
    with pytest.raises(ValueError, match="empty"):
        jobs.SITE.replace(commercial_pattern="")
