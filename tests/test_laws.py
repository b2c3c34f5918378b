"""Relations that must hold between jobs on the site's tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from searchcredit import jobs
from searchcredit.config import ecommerce_preset, unweighted
from searchcredit.plans import attribution as P
from searchcredit.plans.staging import stage_search_buckets, stage_sessions


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_page_sessions_match_organic_totals(spark, sf001):
    run = jobs._run(spark, sf001)
    kept = run.kept_totals.where(F.col("page_kept_sessions") != 0).select(F.col("page_norm").alias("page"))
    sums = run.result.groupBy("page").agg(F.sum("att_sessions").alias("s"))
    totals = run.page_totals.select(F.col("page_norm").alias("page"), "page_total_sessions")
    rows = sums.join(kept, "page").join(totals, "page").collect()
    assert rows
    for r in rows:
        assert r["s"] == pytest.approx(r["page_total_sessions"], abs=0.01 * r["page_total_sessions"] + 0.05)


def test_unweighted_changes_only_metrics(spark, sf001):
    keep = ["query", "page", "intent", "clicks", "candidates_on_page", "avg_competitors_per_bucket", "confidence"]
    assert _rows(jobs.unweighted_attribution(spark, sf001).select(*keep)) == _rows(
        jobs._result(spark, sf001).select(*keep)
    )


def test_stages_with_default_config_equal_flagship(spark, sf001, tmp_path):
    b, s = str(tmp_path / "b"), str(tmp_path / "s")
    stage_search_buckets(jobs.search(spark, sf001), jobs.SITE, b)
    stage_sessions(jobs.events(spark, sf001), jobs.SITE, s)
    staged = P.attribution_from_stages(spark.read.parquet(b), spark.read.parquet(s), jobs.SITE)
    assert _rows(staged) == _rows(jobs._result(spark, sf001))


def test_sweep_slices_equal_their_own_jobs(spark, sf001):
    sweep = jobs.weight_sweep_attribution(spark, sf001)
    for name, cfg in (("default", jobs.SITE), ("unweighted", unweighted(jobs.SITE)), ("ecommerce", ecommerce_preset(jobs.SITE))):
        own = jobs._result(spark, sf001, cfg)
        assert _rows(sweep.where(F.col("config") == name).drop("config")) == _rows(own), name


def test_one_country_everywhere_equals_flagship(spark, sf001, tmp_path):
    folder = tmp_path / "one_country"
    search = spark.read.parquet(os.path.join(sf001, "search_impressions.parquet")).withColumn("country", F.lit("usa"))
    events = spark.read.parquet(os.path.join(sf001, "web_events.parquet")).withColumn(
        "geo", F.struct(F.lit("United States").alias("country"), F.col("geo.city").alias("city"))
    )
    search.write.parquet(str(folder / "search_impressions.parquet"))
    events.write.parquet(str(folder / "web_events.parquet"))
    spark.read.parquet(os.path.join(sf001, "country_codes.parquet")).write.parquet(str(folder / "country_codes.parquet"))
    by_country = jobs.keyword_attribution_by_country(spark, str(folder))
    assert _rows(by_country) == _rows(jobs._result(spark, str(folder)))
