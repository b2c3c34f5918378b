"""Input checks, the physical plans of the flagship, approximate jobs and distributed ranking."""

import contextlib
import io
import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from searchcredit import jobs
from searchcredit.functions.ranking import global_rank
from searchcredit.plans.attribution import attribution_run
from searchcredit.sources.exports import SchemaMismatch, read_event_export, read_search_export


def test_missing_column_fails_before_rows_are_read(spark, sf0001, tmp_path):
    src = spark.read.parquet(os.path.join(sf0001, "search_impressions.parquet")).drop("clicks")
    path = str(tmp_path / "search")
    src.write.parquet(path)
    with pytest.raises(SchemaMismatch, match="clicks is missing"):
        read_search_export(spark, path)


def test_missing_nested_field_fails(spark, sf0001, tmp_path):
    src = spark.read.parquet(os.path.join(sf0001, "web_events.parquet"))
    src = src.withColumn("device", F.struct(F.col("device.operating_system").alias("operating_system")))
    path = str(tmp_path / "events")
    src.write.parquet(path)
    with pytest.raises(SchemaMismatch, match="device.category is missing"):
        read_event_export(spark, path)


def test_day_tables_combine_by_name_with_missing_optional_field(spark, sf0001, tmp_path):
    src = spark.read.parquet(os.path.join(sf0001, "web_events.parquet"))
    a = src.where(F.col("event_date") < "20261015")
    b = src.where(F.col("event_date") >= "20261015").withColumn(
        "geo", F.struct(F.col("geo.country").alias("country"))
    ).select(*reversed(src.columns))
    a.write.parquet(str(tmp_path / "a"))
    b.write.parquet(str(tmp_path / "b"))
    both = read_event_export(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    assert both.count() == src.count()
    assert both.where(F.col("geo.city").isNull()).count() >= b.count()


def test_unreadable_source_stops_the_probe(spark, tmp_path):
    with pytest.raises(Exception):
        jobs.capped_attribution_report(spark, str(tmp_path / "nowhere"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _lazy_flagship_plan(spark, folder):
    result = attribution_run(jobs.search(spark, folder), jobs.events(spark, folder), jobs.SITE).result
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        result.explain("formatted")
    return out.getvalue()


def test_flagship_plan(spark, sf001):
    plan = _lazy_flagship_plan(spark, sf001)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan
    # The window reaches both scans as pushed filters.
    assert "GreaterThanOrEqual(data_date,2026-10-29)" in plan and "LessThanOrEqual(data_date,2026-11-25)" in plan
    assert "GreaterThanOrEqual(event_date,20261029)" in plan and "LessThanOrEqual(event_date,20261125)" in plan


def test_flagship_scans_only_needed_columns(spark, sf001):
    plan = _lazy_flagship_plan(spark, sf001)
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans
    plan = "\n".join(scans)
    assert "sum_position" not in plan and "traffic_source" not in plan and "site_url" not in plan


def test_approx_jobs_within_five_percent(spark, sf001):
    exact = {r["event_name"]: r["users"] for r in jobs.event_name_catalog(spark, sf001).collect()}
    approx = {r["event_name"]: r for r in jobs.approx_event_name_catalog(spark, sf001).collect()}
    assert set(exact) == set(approx)
    ok = [abs(approx[n]["approx_users"] - exact[n]) <= 0.05 * exact[n] for n in exact]
    assert sum(ok) >= 0.95 * len(ok)
    buckets = jobs.search_buckets(spark, sf001)
    exact_q = {r[0]: r[1] for r in buckets.groupBy("page_norm").agg(F.count_distinct("query")).collect()}
    approx_q = {r["page_norm"]: r["approx_queries"] for r in jobs.approx_page_candidates(spark, sf001).collect()}
    assert set(exact_q) == set(approx_q)
    ok = [abs(approx_q[p] - exact_q[p]) <= 0.05 * exact_q[p] and approx_q[p] >= 1 for p in exact_q]
    assert sum(ok) >= 0.95 * len(ok)


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("a"), (F.col("id") * 7919 % 5003).alias("b")
    ).repartition(5)
    order = [F.col("a").desc(), F.col("b").asc()]
    ranked = {(r["a"], r["b"]): r["rank"] for r in global_rank(df, order).collect()}
    w = Window.orderBy(*order)
    expected = {(r["a"], r["b"]): r["rank"] for r in df.select("a", "b", F.row_number().over(w).alias("rank")).collect()}
    assert ranked == expected


def test_ingested_tables_prune_window_partitions(spark, sf001, tmp_path):
    from searchcredit.plans.staging import ingest_event_export, ingest_search_export

    folder = sf001
    search_path, event_path = str(tmp_path / "search"), str(tmp_path / "events")
    search_rows = ingest_search_export(spark, os.path.join(folder, "search_impressions.parquet"), search_path)
    event_rows = ingest_event_export(spark, os.path.join(folder, "web_events.parquet"), event_path)
    search = read_search_export(spark, search_path, jobs.SITE.window)
    events = read_event_export(spark, event_path, jobs.SITE.window)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        events.explain("formatted")
        search.explain("formatted")
    plan = out.getvalue()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "PartitionFilters: [isnotnull(data_date" in plan
    assert search.count() == search_rows.where(F.col("data_date").between("2026-10-29", "2026-11-25")).count()
    assert events.count() == event_rows.where(F.col("event_date").between("20261029", "20261125")).count()
    from searchcredit.plans.attribution import keyword_attribution

    via_tables = keyword_attribution(search, events, jobs.SITE)
    assert Counter(map(tuple, via_tables.collect())) == Counter(map(tuple, jobs._result(spark, folder).collect()))
