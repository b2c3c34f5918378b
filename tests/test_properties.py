"""Properties of the allocation on generated buckets and outcomes."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from searchcredit.config import AttributionConfig
from searchcredit.operators.intent import brand_tiers
from searchcredit.plans.attribution import AttributionRun

QUERIES = ["acme soap", "buy soap", "best soap", "soap login", "soap recipe", "acme pie", "top acme"]
PAGES = ["https://x.test/a", "https://x.test/b", "https://x.test/c"]
DATES = [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
DEVICES = ["desktop", "mobile"]
BUCKET_SCHEMA = "query string, page_norm string, data_date date, device string, clicks bigint, impressions bigint"
OUTCOME_SCHEMA = "page_norm string, data_date date, device string, sessions bigint, conversions bigint, revenue double"

bucket_rows = st.lists(
    st.tuples(st.sampled_from(QUERIES), st.sampled_from(PAGES), st.sampled_from(DATES), st.sampled_from(DEVICES),
              st.integers(1, 20)),
    min_size=1, max_size=25, unique_by=lambda r: r[:4],
)
outcome_rows = st.lists(
    st.tuples(st.sampled_from(PAGES), st.sampled_from(DATES), st.sampled_from(DEVICES + [None]),
              st.integers(1, 30), st.integers(0, 5), st.floats(-50, 500, allow_nan=False).map(lambda x: round(x, 2))),
    min_size=0, max_size=12, unique_by=lambda r: r[:3],
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
CFG = AttributionConfig(brand_terms=("acme",), brand_negative_terms=("acme pie",), end_date=DATES[-1], min_clicks=3)


def make_run(spark, buckets, outcomes, cfg=CFG, partitions=None):
    b = spark.createDataFrame([r + (r[4] * 10,) for r in buckets], BUCKET_SCHEMA)
    o = spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
    if partitions:
        b, o = b.repartition(partitions), o.repartition(partitions)
    return AttributionRun(b, None, cfg, outcomes=o)


@SETTINGS
@given(buckets=bucket_rows, outcomes=outcome_rows)
def test_shares_sum_to_one(spark, buckets, outcomes):
    sums = make_run(spark, buckets, outcomes).shares.groupBy("page_norm", "data_date", "device").agg(F.sum("share"))
    assert all(r[3] == pytest.approx(1.0) for r in sums.collect())


@SETTINGS
@given(buckets=bucket_rows, outcomes=outcome_rows, factor=st.sampled_from([0.5, 3.0, 10.0]))
def test_scaling_weights_keeps_shares(spark, buckets, outcomes, factor):
    scaled = CFG.replace(weights={k: v * factor for k, v in CFG.weights.items()})
    a = {tuple(r[:4]): r["share"] for r in make_run(spark, buckets, outcomes).shares.collect()}
    b = {tuple(r[:4]): r["share"] for r in make_run(spark, buckets, outcomes, scaled).shares.collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k]) for k in a)


@SETTINGS
@given(buckets=bucket_rows)
def test_equal_weights_give_click_share(spark, buckets):
    cfg = CFG.replace(weights={k: 1.0 for k in CFG.weights})
    totals = {}
    for q, p, d, v, c in buckets:
        totals[(p, d, v)] = totals.get((p, d, v), 0) + c
    for r in make_run(spark, buckets, [], cfg).shares.collect():
        assert r["share"] == pytest.approx(r["clicks"] / totals[(r["page_norm"], r["data_date"], r["device"])])


@SETTINGS
@given(buckets=bucket_rows, outcomes=outcome_rows)
def test_page_sessions_add_up_where_kept(spark, buckets, outcomes):
    run = make_run(spark, buckets, outcomes)
    totals = {r["page_norm"]: r["page_total_sessions"] for r in run.page_totals.collect()}
    for r in run.renormalized.groupBy("page_norm").agg(F.sum("att_sessions").alias("s")).collect():
        if r["s"] is not None and r["page_norm"] in totals:
            assert r["s"] == pytest.approx(totals[r["page_norm"]])


@SETTINGS
@given(buckets=bucket_rows, outcomes=outcome_rows, parts=st.integers(1, 5))
def test_partition_count_does_not_matter(spark, buckets, outcomes, parts):
    def rows(run):
        return sorted(tuple(r) for r in run.result.collect())

    assert rows(make_run(spark, buckets, outcomes)) == rows(make_run(spark, buckets, outcomes, partitions=parts))


@SETTINGS
@given(query=st.text(alphabet="acme pi tsobxyz", min_size=0, max_size=20))
def test_vetoed_is_never_branded(spark, query):
    df = spark.createDataFrame([(query,)], "query string")
    t = brand_tiers(F.col("query"), CFG)
    vetoed, branded = df.select(t["vetoed"], t["branded"]).first()
    assert not (vetoed and branded)
