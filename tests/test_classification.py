"""Brand tiers and generic intent on hand-picked queries."""

import pytest
from pyspark.sql import functions as F

from searchcredit.config import AttributionConfig, ecommerce_preset
from searchcredit.operators.intent import brand_tiers, intent_of


def classify(spark, cfg, queries):
    df = spark.createDataFrame([(q,) for q in queries], "query string")
    return {r["query"]: r["intent"] for r in df.select("query", intent_of(F.col("query"), cfg).alias("intent")).collect()}


CASES = [
    (dict(brand_terms=("uk models",)), ["uk model"], "informational"),
    (dict(brand_terms=("uk models",), brand_tokens=("uk", "model")), ["model uk", "uk modelling"], "branded"),
    (dict(brand_terms=("uk models",), brand_tokens=("uk", "model")), ["uk remodel", "duke models"], "informational"),
    (dict(brand_terms=("apple",), brand_negative_terms=("apple pie",)), ["apple login", "pineapple"], "branded"),
    (dict(brand_terms=("apple",), brand_negative_terms=("apple pie",)), ["best apple pie"], "commercial"),
    (dict(brand_terms=("zzz",)), ["best price"], "transactional"),
    (dict(brand_terms=("zzz",)), ["phone reviews"], "commercial"),
    (dict(brand_terms=("zzz",)), ["sign-in", "sign in", "signin"], "navigational"),
    (dict(brand_terms=("zzz",)), ["laptop orders"], "informational"),
    (dict(brand_terms=("zzz",)), ["topé"], "commercial"),
    (dict(brand_terms=("zzz",)), ["sign up now", "sign-up", "signup"], "transactional"),
    (dict(brand_terms=("zzz",)), ["sign  up"], "informational"),
]


@pytest.mark.parametrize("kwargs,queries,intent", CASES)
def test_intent(spark, kwargs, queries, intent):
    got = classify(spark, AttributionConfig(**kwargs), queries)
    assert got == {q: intent for q in queries}


def test_tiers_on_site_brand(spark):
    cfg = AttributionConfig(
        brand_terms=("tallowbrook", "tallow brook"), brand_tokens=("tallow", "brook"),
        brand_negative_terms=("beef tallow",),
    )
    queries = ["tallow  brook", "tallowbrook soap", "beef tallow brook", "brook tallow", "tallowbrook", "x\ttallow\nbrook"]
    df = spark.createDataFrame([(q,) for q in queries], "query string")
    t = brand_tiers(F.col("query"), cfg)
    got = {r[0]: tuple(r[1:]) for r in df.select("query", t["term_hit"], t["token_hits"], t["vetoed"], t["branded"]).collect()}
    assert got["tallow  brook"] == (False, 2, False, True)
    assert got["tallowbrook soap"] == (True, 1, False, True)
    assert got["beef tallow brook"] == (True, 2, True, False)
    assert got["brook tallow"] == (False, 2, False, True)
    assert got["tallowbrook"] == (True, 1, False, True)
    assert got["x\ttallow\nbrook"] == (False, 2, False, True)


def test_ecommerce_preset_moves_discount_words(spark):
    cfg = ecommerce_preset(AttributionConfig(brand_terms=("zzz",)))
    got = classify(spark, cfg, ["cheap soap", "soap coupon", "discounted soap", "best cheap soap"])
    assert got == {
        "cheap soap": "transactional",
        "soap coupon": "transactional",
        "discounted soap": "informational",
        "best cheap soap": "transactional",
    }
    assert cfg.weights["transactional"] == 2.5


@pytest.mark.parametrize(
    "kwargs",
    [dict(brand_terms=("",)), dict(brand_terms=("a",), brand_tokens=("b",), brand_min_token_matches=0),
     dict(brand_terms=(" ",)), dict(brand_terms=())],
)
def test_bad_brand_configs_are_rejected(kwargs):
    with pytest.raises(ValueError):
        AttributionConfig(**kwargs)


def test_token_minimum_zero_allowed_without_tokens():
    AttributionConfig(brand_terms=("a",), brand_min_token_matches=0)
