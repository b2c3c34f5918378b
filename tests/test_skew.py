"""Hot keys are split over tasks without changing any join result."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from searchcredit.functions.skew import join_splitting_hot_keys


@pytest.fixture
def shuffled_joins(spark):
    """Keep small test joins as shuffles with all their partitions, as large ones are."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_plain_join(spark, how, shuffled_joins):
    ids = spark.range(0, 6000, numPartitions=6)
    # A third of the rows share key 0; some keys are NULL.
    key = F.when(F.col("id") % 3 == 0, F.lit(0)).when(F.col("id") % 101 == 1, F.lit(None)).otherwise(F.col("id") % 50)
    big = ids.select(key.alias("k"), F.concat(F.lit("q"), F.col("id").cast("string")).alias("query"), "id")
    per_key = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.sum("id").alias("total")).where(F.col("k") != 7)
    plain = big.join(per_key, ["k"], how)
    split = join_splitting_hot_keys(big, per_key, ["k"], "n", ["query"], rows_per_split=300, how=how)
    assert Counter(map(tuple, split.select(*plain.columns).collect())) == Counter(map(tuple, plain.collect()))
    hot_tasks = split.where(F.col("k") == 0).select(F.spark_partition_id()).distinct().count()
    assert hot_tasks > 1


def test_no_hot_key_keeps_plain_join(spark):
    big = spark.range(100).select((F.col("id") % 10).alias("k"), F.col("id").cast("string").alias("query"))
    per_key = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    out = join_splitting_hot_keys(big, per_key, ["k"], "n", ["query"], rows_per_split=1000)
    assert out.count() == 100


def test_split_attribution_equals_plain(spark, sf001):
    from searchcredit import jobs
    from searchcredit.plans.attribution import AttributionRun, search_buckets_for, sessions_for

    s, e = jobs.search(spark, sf001), jobs.events(spark, sf001)
    buckets, sessions = search_buckets_for(s, jobs.SITE), sessions_for(e, jobs.SITE)
    plain = AttributionRun(buckets, sessions, jobs.SITE).result
    split = AttributionRun(buckets, sessions, jobs.SITE, materialize=True, split_hot_keys_above=3).result
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, plain.collect()))
