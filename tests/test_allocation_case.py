"""A hand-worked allocation: shares, threshold, renormalisation, imputation and confidence."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from searchcredit.config import AttributionConfig
from searchcredit.operators import allocation as A
from searchcredit.plans.attribution import AttributionRun

D10, D11, D12 = dt.date(2024, 1, 10), dt.date(2024, 1, 11), dt.date(2024, 1, 12)
X = "https://x.test"

BUCKETS = [
    ("acme pricing", f"{X}/pricing", D10, "desktop", 10, 100),
    ("buy widgets", f"{X}/pricing", D10, "desktop", 9, 90),
    ("widget guide", f"{X}/pricing", D10, "desktop", 4, 40),
    ("buy widgets", f"{X}/pricing", D11, "mobile", 5, 50),
    ("widget phone", f"{X}/contact", D10, "mobile", 6, 60),
    ("what is a widget", f"{X}/blog", D10, "desktop", 12, 120),
]
OUTCOMES = [
    (f"{X}/pricing", D10, "desktop", 50, 5, 500.0),
    (f"{X}/pricing", D11, "mobile", 12, 1, 40.0),
    (f"{X}/pricing", D12, "tablet", 28, 3, 240.0),
    (f"{X}/contact", D10, "mobile", 8, 2, 0.0),
    (f"{X}/orphan", D10, "desktop", 7, 1, 70.0),
]
BUCKET_SCHEMA = "query string, page_norm string, data_date date, device string, clicks bigint, impressions bigint"
OUTCOME_SCHEMA = "page_norm string, data_date date, device string, sessions bigint, conversions bigint, revenue double"


def run(spark, **changes):
    cfg = AttributionConfig(brand_terms=("acme",), end_date=D12).replace(**changes)
    buckets = spark.createDataFrame(BUCKETS, BUCKET_SCHEMA)
    outcomes = spark.createDataFrame(OUTCOMES, OUTCOME_SCHEMA)
    return AttributionRun(buckets, None, cfg, outcomes=outcomes)


def rows_by_query(df):
    return {r["query"]: r.asDict() for r in df.collect()}


def test_result_rows(spark):
    got = rows_by_query(run(spark).result)
    assert set(got) == {"acme pricing", "buy widgets", "widget phone", "what is a widget"}
    expected = {
        "acme pricing": ("branded", 10, 45.0, 4.6552, 450.0, 2, 3.0, "HIGH"),
        "buy widgets": ("transactional", 14, 45.0, 4.3448, 330.0, 2, 2.0, "HIGH"),
        "widget phone": ("navigational", 6, 8.0, 2.0, 0.0, 1, 1.0, "MEDIUM"),
        "what is a widget": ("informational", 12, None, None, None, 1, 1.0, "HIGH"),
    }
    cols = ["intent", "clicks", "att_sessions", "att_conversions", "att_revenue", "candidates_on_page",
            "avg_competitors_per_bucket", "confidence"]
    for q, exp in expected.items():
        assert tuple(got[q][c] for c in cols) == exp, q


def test_raw_values_on_pricing(spark):
    kept = {r["query"]: r for r in run(spark).kept.where(F.col("page_norm") == f"{X}/pricing").collect()}
    assert set(kept) == {"acme pricing", "buy widgets"}
    assert kept["acme pricing"]["att_sessions_raw"] == pytest.approx(30.0)
    assert kept["acme pricing"]["att_conversions_raw"] == pytest.approx(3.0)
    assert kept["acme pricing"]["att_revenue_raw"] == pytest.approx(300.0)
    assert kept["buy widgets"]["att_sessions_raw"] == pytest.approx(30.0)
    assert kept["buy widgets"]["att_conversions_raw"] == pytest.approx(2.8)
    assert kept["buy widgets"]["att_revenue_raw"] == pytest.approx(220.0)


def test_lead_value_imputes_where_larger(spark):
    got = rows_by_query(run(spark, value_per_conversion=100.0).result)
    assert got["acme pricing"]["att_revenue"] == 465.52
    assert got["buy widgets"]["att_revenue"] == 434.48
    assert got["widget phone"]["att_revenue"] == 200.0
    assert got["what is a widget"]["att_revenue"] is None


@pytest.mark.parametrize("lead", [0.0, 100.0])
def test_strict_null_revenue(spark, lead):
    got = rows_by_query(run(spark, value_per_conversion=lead, strict_null_revenue=True).result)
    assert got["widget phone"]["att_revenue"] is None


def test_shares_add_up_to_one(spark):
    sums = run(spark).shares.groupBy("page_norm", "data_date", "device").agg(F.sum("share").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)


def test_page_totals_hold_where_kept_sum_positive(spark):
    result = run(spark).result
    per_page = {r["page"]: r["s"] for r in result.groupBy("page").agg(F.sum("att_sessions").alias("s")).collect()}
    assert per_page[f"{X}/pricing"] == pytest.approx(90.0)
    assert per_page[f"{X}/contact"] == pytest.approx(8.0)


@pytest.mark.parametrize(
    "candidates,clicks,label",
    [(3, 10, "HIGH"), (3, 9, "MEDIUM"), (4, 10, "MEDIUM"), (10, 5, "MEDIUM"), (11, 100, "LOW"), (1, 4, "LOW")],
)
def test_confidence_edges(spark, candidates, clicks, label):
    df = spark.createDataFrame([(candidates, clicks)], "c bigint, k bigint")
    assert df.select(A.confidence(F.col("c"), F.col("k"))).first()[0] == label


def test_scaling_weights_changes_nothing(spark):
    base = AttributionConfig(brand_terms=("acme",), end_date=D12)
    scaled = {k: v * 7.0 for k, v in base.weights.items()}
    a = sorted(run(spark).result.collect())
    b = sorted(run(spark, weights=scaled).result.collect())
    assert a == b
