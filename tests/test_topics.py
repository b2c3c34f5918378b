"""Topics must leave no single move that gains, and beat the grouping they start from."""

import numpy as np
from pyspark.sql import functions as F

from searchcredit import jobs


def test_no_single_move_gains(spark, sf001):
    rows = jobs.topic_attribution(spark, sf001).collect()
    buckets = jobs.search_buckets(spark, sf001).groupBy("query", "page_norm").agg(F.sum("clicks").alias("n")).collect()
    queries, pages = (sorted({r[i] for r in buckets}) for i in (0, 1))
    w = np.zeros((len(queries), len(pages)))
    row, column = ({v: i for i, v in enumerate(side)} for side in (queries, pages))
    for r in buckets:
        w[row[r.query], column[r.page_norm]] = r.n
    worth = w - np.outer(w.sum(1), w.sum(0)) / w.sum()

    topic = {(r.kind, r.member): r.topic for r in rows}
    assert len(topic) == len(rows) == len(queries) + len(pages)
    names = sorted(set(topic.values()))
    member = [np.array([[topic[kind, m] == n for n in names] for m in side], float) for kind, side in (("query", queries), ("page", pages))]
    score = (worth * (member[0] @ member[1].T)).sum()
    for gains, own in ((worth @ member[1], member[0]), (worth.T @ member[0], member[1])):
        best = np.maximum(gains.max(1), 0)
        assert (best - (gains * own).sum(1)).max() <= 0.01 + 1e-6
    most_clicked = w.argmax(1)  # the first of equals, which is the smallest page
    assert score >= worth[np.arange(len(queries)), most_clicked].sum() - 1e-6

    by_kind = {k: sum(r.att_revenue for r in rows if r.kind == k) for k in ("query", "page")}
    assert abs(by_kind["query"] - by_kind["page"]) < 0.01 and by_kind["query"] > 0
    clicks = {(r.kind, r.member): r.clicks for r in rows}
    for name in names:
        inside = [(-clicks[k, m], m) for (k, m), t in topic.items() if t == name and k == "query"]
        assert not inside or min(inside)[1] == name
