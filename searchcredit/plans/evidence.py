"""What stands behind the attribution: where a page's numbers come from, and which intent weights its data supports."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.operators.allocation import BUCKET_KEYS
from searchcredit.plans.attribution import AttributionRun

TOP_WEIGHT = 3.0


def attribution_provenance(run: AttributionRun) -> DataFrame:
    """Per landing page, its organic totals split by how they reach the kept queries.

    The kept part was earned in the queries' own buckets. The dropped part (of
    queries below the click threshold) and the unmatched part (of buckets no
    usable search row reached) are moved to the kept queries by renormalising;
    ``moved_revenue_share`` tells how much of the revenue that is.
    """
    enough = F.col("total_clicks") >= run.cfg.min_clicks
    metrics = ("sessions", "revenue")
    earned = run.pairs.groupBy("page_norm").agg(
        F.count_if(enough).alias("candidates_on_page"),
        *(F.sum(F.when(enough, F.col(f"att_{m}_raw"))).alias(f"kept_{m}") for m in metrics),
        *(F.sum(F.when(~enough, F.col(f"att_{m}_raw"))).alias(f"dropped_{m}") for m in metrics),
    )
    # An anti-join keeps buckets with a NULL key part, which no search bucket can match.
    unmatched = run.outcomes.join(run.bucket_totals, list(BUCKET_KEYS), "left_anti")
    unmatched = unmatched.groupBy("page_norm").agg(*(F.sum(m).alias(f"unmatched_{m}") for m in metrics))
    pages = run.page_totals.join(earned, "page_norm", "left").join(unmatched, "page_norm", "left").fillna(0)
    parts = [
        c for m in metrics for c in (F.col(f"page_total_{m}").alias(f"total_{m}"), f"kept_{m}", f"dropped_{m}", f"unmatched_{m}")
    ]
    moved = F.try_divide(F.col("dropped_revenue") + F.col("unmatched_revenue"), F.col("page_total_revenue"))
    return pages.select(
        F.col("page_norm").alias("page"),
        "candidates_on_page",
        *parts,
        F.when(F.col("kept_revenue") != 0, moved).alias("moved_revenue_share"),
    )


def nonnegative_least_squares(products: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least x'Ax - 2b'x, for a handful of unknowns: the best of all choices of nonzero ones."""
    n = len(target)
    best, least = np.zeros(n), 0.0
    for size in range(1, n + 1):
        for some in map(list, combinations(range(n), size)):
            x = np.zeros(n)
            x[some] = np.linalg.lstsq(products[np.ix_(some, some)], target[some], rcond=None)[0]
            loss = x @ products @ x - 2 * target @ x
            if (x >= 0).all() and loss < least:
                best, least = x, loss
    return best


def fitted_intent_weights(run: AttributionRun) -> DataFrame:
    """Per intent, the conversions a click brings by least squares over all search buckets, as a weight.

    Spark reduces the buckets to sums of products of the intents' clicks, a
    matrix of fixed size, from which the rates follow.
    """
    intents = sorted(run.cfg.weights)
    per_bucket = run.weighted.groupBy(*BUCKET_KEYS).agg(
        *(F.coalesce(F.sum(F.when(F.col("intent") == i, F.col("clicks"))), F.lit(0)).cast("double").alias(i) for i in intents)
    )
    rows = per_bucket.join(run.outcomes.select(*BUCKET_KEYS, "conversions"), list(BUCKET_KEYS), "left").fillna(0, "conversions")
    products = [F.sum(F.col(a) * F.col(b)) for a in intents for b in (*intents, "conversions")]
    sums = rows.agg(F.array(*products)).first()[0]
    table = np.array([x or 0.0 for x in sums]).reshape(len(intents), -1)
    scale = max(float(np.abs(table).max()), 1.0)
    rates = nonnegative_least_squares(table[:, :-1] / scale, table[:, -1] / scale)
    top = float(rates.max())
    fitted = [(i, float(r), TOP_WEIGHT * float(r) / top if top else None, float(run.cfg.weights[i])) for i, r in zip(intents, rates, strict=True)]
    schema = "intent string, conversion_rate double, fitted_weight double, default_weight double"
    found = run.weighted.groupBy("intent").agg(F.sum("clicks").alias("clicks"))
    return found.join(run.weighted.sparkSession.createDataFrame(fitted, schema), "intent").select(
        "intent", "clicks", "conversion_rate", "fitted_weight", "default_weight"
    )
