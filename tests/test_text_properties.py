"""Page keys and intent word matching against plain-Python versions on random text."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from searchcredit.config import AttributionConfig
from searchcredit.functions.urls import page_key
from searchcredit.operators.intent import generic_intent

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
URL_PARTS = ["https://", "X.test", "/", "//", "?", "a=1", "#", "top", "Ü", "é", "\n", " "]
QUERY_PARTS = ["buy", "top", "lap", "sign", "up", "in", " ", "-", "_", "é", "x", "vs", "order", "s", "\t", "pricing", "1"]


def python_page_key(url):
    if url is None:
        return None
    cut = url.split("?", 1)[0]
    if cut.endswith("/"):
        cut = cut[:-1]
    return cut.lower()


def is_word_char(c):
    return c.isascii() and (c.isalnum() or c == "_")


def has_word(text, word):
    start = text.find(word)
    while start >= 0:
        end = start + len(word)
        if (start == 0 or not is_word_char(text[start - 1])) and (end == len(text) or not is_word_char(text[end])):
            return True
        start = text.find(word, start + 1)
    return False


def python_intent(q, cfg):
    for label, words in (
        ("transactional", cfg.transactional_words),
        ("commercial", cfg.commercial_words),
        ("navigational", cfg.navigational_words),
    ):
        if any(has_word(q, w) for w in words):
            return label
    return "informational"


texts = lambda parts: st.lists(st.lists(st.sampled_from(parts), max_size=8).map("".join), min_size=1, max_size=40)


@SETTINGS
@given(urls=texts(URL_PARTS))
def test_page_key_matches_python(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(page_key("u")).collect()]
    assert got == [python_page_key(u) for u in urls]


@SETTINGS
@given(queries=texts(QUERY_PARTS))
def test_intent_matches_python(spark, queries):
    cfg = AttributionConfig(brand_terms=("zzz",))
    df = spark.createDataFrame([(q,) for q in queries], "q string")
    got = [r[0] for r in df.select(generic_intent(F.col("q"), cfg)).collect()]
    assert got == [python_intent(q, cfg) for q in queries]
