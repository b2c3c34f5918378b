"""Main spellings and level shifts against searches over all possibilities; the queries and series are made up."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from searchcredit import jobs
from searchcredit.plans.spelling import main_spellings
from searchcredit.plans.traffic_shifts import level_periods


def _neighbours(a, b):
    if min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        places = [(x, y) for x, y in zip(a, b, strict=True) if x != y]
        return len(places) == 1 and not set(places[0]) & set("0123456789")
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short and c not in "0123456789" for i, c in enumerate(long))


def _mains(clicks):
    rank = lambda q: (-clicks[q], q)
    parent = {q: min((p for p in clicks if _neighbours(q, p) and rank(p) < rank(q)), key=rank, default=None) for q in clicks}

    def top(q):
        while parent[q]:
            q = parent[q]
        return q

    return {q: top(q) for q in clicks if parent[q]}


def test_main_spellings_match_a_comparison_of_all_queries(spark):
    rnd = random.Random(4)
    words = ["candle", "soap bar", "größe 12", "tallow", "abcde", "室内香氛蜡烛", "aaaaaa", "soap"]
    clicks = {w: rnd.randint(1, 9) for w in words}
    for _ in range(250):
        q, i = rnd.choice(list(clicks)), rnd.randrange(5)
        q = rnd.choice([q[:i] + q[i + 1 :], q[:i] + rnd.choice("abz3é ") + q[i:], q[:i] + rnd.choice("abz3é ") + q[i + 1 :]])
        if q:
            clicks[q] = rnd.randint(1, 9)
    found = main_spellings(spark.createDataFrame(list(clicks.items()), "query string, clicks bigint")).collect()
    want = _mains(clicks)
    assert len(want) > 100
    assert {r.query: r.main for r in found} == want


def test_merged_rows_hold_all_clicks_of_their_spellings(spark, sf0001):
    buckets = jobs.search_buckets(spark, sf0001).groupBy("query", "page_norm").agg(F.sum("clicks").alias("n")).collect()
    clicks = {}
    for r in buckets:
        clicks[r.query] = clicks.get(r.query, 0) + r.n
    mains = _mains(clicks)
    want = {}
    for r in buckets:
        n, spellings = want.get((mains.get(r.query, r.query), r.page_norm), (0, 0))
        want[mains.get(r.query, r.query), r.page_norm] = n + r.n, spellings + 1
    found = {(r.query, r.page): (r.clicks, r.spellings) for r in jobs.spelling_merged_attribution(spark, sf0001).collect()}
    assert found == {k: v for k, v in want.items() if v[0] >= 5}


def test_periods_are_the_cheapest_division():
    rnd = np.random.default_rng(6)
    levels = rnd.integers(0, 9, (60, 4)).repeat(3, axis=1) + rnd.integers(0, 3, (60, 12))
    series = np.concatenate([levels, np.full((1, 12), 0.1), np.zeros((1, 12))]).astype(float)
    for row, periods in zip(series, level_periods(series, 2, 0.15), strict=True):
        total = ((row - row.mean()) ** 2).sum()

        def cost(cuts):
            edges = [0, *cuts, 12]
            return sum(((row[a:b] - row[a:b].mean()) ** 2).sum() + 0.15 * total for a, b in zip(edges, edges[1:]))

        allowed = [c for n in range(6) for c in combinations(range(1, 12), n) if min(np.diff([0, *c, 12])) >= 2]
        cuts = tuple(a for a, _, _ in periods[1:])
        assert cuts in allowed and cost(cuts) <= min(map(cost, allowed)) + 1e-6 * total + 1e-12
        assert len(periods) == 1 or total > 1e-12
        assert [round(m, 9) for a, b, m in periods] == [round(row[a : b + 1].mean(), 9) for a, b, _ in periods]


def test_every_page_has_three_series_that_cover_the_window(spark, sf0001):
    rows = jobs.page_traffic_shifts(spark, sf0001).collect()
    days, clicks = {}, {}
    for r in rows:
        n = (r.end_date - r.start_date).days + 1
        days[r.page, r.metric] = days.get((r.page, r.metric), 0) + n
        clicks[r.metric] = clicks.get(r.metric, 0) + n * r.daily_mean
    assert set(days.values()) == {84} and len(days) == 3 * len({p for p, _ in days})
    web = jobs.search(spark, sf0001).where("upper(search_type) = 'WEB' and data_date between '2026-09-03' and '2026-11-25'")
    assert round(clicks["clicks"], 3) == web.agg(F.sum("clicks")).first()[0]


def test_equal_revenue_ranks_by_clicks(spark):
    from searchcredit.plans.reports import top_queries_by_revenue

    rows = [("sum", "p", 5, 0.1), ("sum", "q", 5, 0.2), ("whole", "p", 30, 0.3)]
    result = spark.createDataFrame(rows, "query string, page string, clicks bigint, att_revenue double").withColumn("intent", F.lit("branded"))
    assert [r.query for r in top_queries_by_revenue(result).collect()] == ["whole", "sum"]
