"""Sessions rebuilt from nested events, and page keys of URLs.

All events below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import types as T

from searchcredit.config import AttributionConfig
from searchcredit.functions.urls import loose_page_key, page_key
from searchcredit.operators import events as E

PARAM = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StructType([
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ])),
])
SCHEMA = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", T.ArrayType(PARAM)),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("device", T.StructType([T.StructField("category", T.StringType())])),
    T.StructField("geo", T.StructType([T.StructField("country", T.StringType())])),
    T.StructField("ecommerce", T.StructType([T.StructField("purchase_revenue", T.DoubleType())])),
])
CFG = AttributionConfig(brand_terms=("x",), end_date=dt.date(2026, 1, 31))
US = 1_000_000


def p_str(k, v):
    return (k, (v, None, None, None))


def p_int(k, v):
    return (k, (None, v, None, None))


def p_dbl(k, v):
    return (k, (None, None, None, v))


def ev(user, sid, t, name, params=(), revenue=None, date="20260110", device="desktop"):
    bag = ([p_int("ga_session_id", sid)] if sid is not None else []) + list(params)
    return (date, t * US, name, bag, user, (device,), ("Nowhere",), (revenue,) if revenue is not None else None)


def sessions_of(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    s = E.sessionize(E.flatten_events(df, CFG), CFG)
    return {(r["user_pseudo_id"], r["session_id"]): r for r in s.collect()}, s


def test_purchase_revenue_and_landing(spark):
    rows = [
        ev("u1", 1, 10, "session_start"),
        ev("u1", 1, 11, "page_view", [p_str("page_location", "https://x.test/a"), p_str("medium", "organic")]),
        ev("u1", 1, 12, "purchase", [p_dbl("value", 99.0)], revenue=120.0),
    ]
    got, _ = sessions_of(spark, rows)
    s = got[("u1", 1)]
    assert (s["landing_page"], s["session_medium"], s["conversions"], s["revenue"]) == ("https://x.test/a", "organic", 1, 120.0)


def test_session_start_medium_wins(spark):
    rows = [
        ev("u2", 2, 10, "page_view", [p_str("page_location", "https://x.test/a"), p_str("medium", "organic")]),
        ev("u2", 2, 11, "session_start", [p_str("medium", "cpc")]),
    ]
    got, s = sessions_of(spark, rows)
    assert got[("u2", 2)]["session_medium"] == "cpc"
    assert E.organic_sessions(s, CFG).count() == 0


def test_midnight_and_int_value(spark):
    rows = [
        ev("u3", 3, 100, "page_view", [p_str("page_location", "https://x.test/a"), p_str("medium", "Organic")], date="20260110"),
        ev("u3", 3, 400, "generate_lead", [p_int("value", 499)], date="20260111"),
    ]
    got, s = sessions_of(spark, rows)
    r = got[("u3", 3)]
    assert (r["data_date"], r["conversions"], r["revenue"]) == (dt.date(2026, 1, 10), 1, 0.0)
    assert E.organic_sessions(s, CFG).count() == 1


def test_repeated_conversions_and_non_conversion_value(spark):
    rows = [
        ev("u4", 4, 1, "page_view", [p_str("page_location", "https://x.test/a"), p_str("medium", "organic")]),
        ev("u4", 4, 2, "form_submit", [p_dbl("value", 25.0)]),
        ev("u4", 4, 3, "form_submit", [p_dbl("value", 25.0)]),
        ev("u4", 4, 4, "scroll", [p_dbl("value", 7.0)]),
    ]
    got, _ = sessions_of(spark, rows)
    assert (got[("u4", 4)]["conversions"], got[("u4", 4)]["revenue"]) == (2, 50.0)


def test_purchase_with_null_revenue_uses_value(spark):
    rows = [
        ev("u5", 5, 1, "page_view", [p_str("page_location", "https://x.test/a"), p_str("medium", "organic")]),
        ev("u5", 5, 2, "purchase", [p_dbl("value", 30.0)]),
    ]
    got, _ = sessions_of(spark, rows)
    assert got[("u5", 5)]["revenue"] == 30.0


def test_landing_tie_goes_to_smallest(spark):
    rows = [
        ev("u6", 6, 1, "page_view", [p_str("page_location", "https://x.test/b"), p_str("medium", "organic")]),
        ev("u6", 6, 1, "page_view", [p_str("page_location", "https://x.test/a"), p_str("medium", "organic")]),
    ]
    got, _ = sessions_of(spark, rows)
    assert got[("u6", 6)]["landing_page"] == "https://x.test/a"


def test_no_page_excluded_and_no_session_id_dropped(spark):
    rows = [
        ev("u7", 7, 1, "page_view", [p_str("medium", "organic")]),
        ev("u8", None, 1, "page_view", [p_str("page_location", "https://x.test/a"), p_str("medium", "organic")]),
    ]
    got, s = sessions_of(spark, rows)
    assert set(got) == {("u7", 7)}
    assert E.organic_sessions(s, CFG).count() == 0


def test_null_users_sharing_an_id_merge_and_first_key_wins(spark):
    rows = [
        ev(None, 9, 1, "page_view", [p_str("page_location", "https://x.test/a"), p_str("medium", "organic")]),
        ev(None, 9, 2, "purchase", [p_dbl("value", 5.0), p_dbl("value", 6.0)]),
    ]
    got, _ = sessions_of(spark, rows)
    assert list(got) == [(None, 9)]
    assert got[(None, 9)]["revenue"] == 5.0


@pytest.mark.parametrize(
    "url,key",
    [
        ("https://X.test/Pricing/?a=1", "https://x.test/pricing"),
        ("https://x.test/", "https://x.test"),
        ("https://x.test/a//", "https://x.test/a/"),
        ("https://x.test/a/#top", "https://x.test/a/#top"),
        ("https://x.test/a?b=1#top", "https://x.test/a"),
        ("http://www.x.test/a", "http://www.x.test/a"),
        ("https://x.test/a?b\n=1", "https://x.test/a"),
        (None, None),
    ],
)
def test_page_key(spark, url, key):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(page_key("u")).first()[0] == key


def test_loose_key(spark):
    df = spark.createDataFrame([("http://www.x.test/a/#f",), ("https://x.test/a",)], "u string")
    assert [r[0] for r in df.select(loose_page_key("u")).collect()] == ["x.test/a", "x.test/a"]


def test_integer_values_count_when_that_slot_is_chosen(spark):
    rows = [
        ev("u10", 10, 1, "page_view", [p_str("page_location", "https://x.test/a"), p_str("medium", "organic")]),
        ev("u10", 10, 2, "generate_lead", [p_int("value", 499)]),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    cfg = CFG.replace(value_slot="int_value")
    s = E.sessionize(E.flatten_events(df, cfg), cfg).first()
    assert s["revenue"] == 499.0
