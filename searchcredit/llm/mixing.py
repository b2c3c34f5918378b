"""Mixing documents to target weights of soft domains.

A classifier trained on labelled documents gives each document a probability of
belonging to each domain. Every document then gets a rate, the expected number
of times it is used, so that the expected tokens of each domain meet their
targets. The rates are the solution of a nonnegative least-squares problem over
all documents, found by projected gradient steps from rate 1: a step needs only
the domains' current totals, which Spark sums; each document's rate follows from
its own probabilities and the totals of all steps so far, so nothing per
document is stored between steps or sent to the driver.

Defined results: null and empty texts have no tokens and get a rate like any
other; labels that are null or match no document are ignored; a target for a
domain without labelled rows is left out and the others are scaled up; with no
labelled rows at all every rate is 1. Targets are met however often a domain's few
documents must be used for it, unless the caller sets the highest rate: a target
above what the domain can then give is lowered to that.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.llm import ngram_svm
from searchcredit.llm.text import utf8_rows
from searchcredit.sources.tables import ensure_checkpoint_dir

STEPS = 100
TOLERANCE = 0.01  # of a domain's target


@F.arrow_udf(T.LongType())
def token_count(text: pa.Array) -> pa.Array:
    return pa.array([len(t.split()) if t else 0 for t in utf8_rows(text)], pa.int64())


def _rates(posterior: np.ndarray, slopes: list[np.ndarray], max_rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Rates after the given steps, and the point where the next gradient is taken (with momentum)."""
    rate = ahead = np.ones(len(posterior))
    for t, slope in enumerate(slopes):
        new = np.clip(ahead - posterior @ slope, 0, max_rate)
        ahead = np.clip(new + t / (t + 3) * (new - rate), 0, max_rate)
        rate = new
    return rate, ahead


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False)).reshape(-1, width)


def _totals(members: DataFrame, slopes: list[np.ndarray], width: int, max_rate: float) -> np.ndarray:
    """Sums over all documents: each domain's expected tokens at the rates and ahead of them, then posterior products."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 + width, width))
        for batch in batches:
            p, n = _matrix(batch.column(1), width), batch.column(0).to_numpy(zero_copy_only=False)
            rate, ahead = _rates(p, slopes, max_rate)
            total += np.concatenate([[(rate * n) @ p, (ahead * n) @ p], (p * n[:, None]).T @ p])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "x"])

    summed = members.select("tokens", "posterior").mapInArrow(add, "at bigint, x double").groupBy("at").agg(F.sum("x")).collect()
    out = np.zeros((2 + width) * width)
    for at, x in summed:
        out[at] = x
    return out.reshape(-1, width)


def reachable(weights: np.ndarray, products: np.ndarray, max_rate: float) -> np.ndarray:
    """``weights`` with those lowered that a domain can't meet within ``max_rate``; the others share what that frees.

    ``products`` holds the sums of tokens * p_i * p_j. Raising a document's rate
    by a multiple of its probability p of a domain adds p squared to the domain,
    so documents that barely belong to it give it little.
    """
    most = (products.sum(1) + (max_rate - 1) * np.diag(products)) / products.sum()
    low = np.zeros(len(weights), bool)
    out = weights
    while (over := ~low & (out > most)).any() and not (low | over | (weights == 0)).all():
        low |= over
        out = np.where(low, most, weights * (1 - most[low].sum()) / weights[~low].sum())
    return out


def fit_slopes(members: DataFrame, weights: np.ndarray, max_rate: float = inf) -> list[np.ndarray]:
    """Projected-gradient steps for (tokens, posterior) rows; domain totals shall be ``weights`` of all tokens.

    Errors count relative to a domain's own share, so that small domains settle
    as fast as large ones; with that weighting steps of length 1 are safe.
    """
    slopes: list[np.ndarray] = []
    width = len(weights)
    for _ in range(STEPS):
        total = _totals(members, slopes, width, max_rate)
        tokens = total[2:].sum()  # posteriors sum to 1
        if not tokens:
            break
        if not slopes and max_rate < inf:
            weights = reachable(weights, total[2:], max_rate)
        if (np.abs(total[0] / tokens - weights) <= TOLERANCE * weights + 1e-6).all():
            break
        share = np.maximum(total[2:].sum(1) / tokens, 1e-12)
        slopes.append((total[1] / tokens - weights) / share)
    return slopes


def rate_column(posterior: str | Column, slopes: list[np.ndarray], width: int, max_rate: float = inf) -> Column:
    @F.arrow_udf(T.DoubleType())
    def rate(p: pa.Array) -> pa.Array:
        return pa.array(_rates(_matrix(p, width), slopes, max_rate)[0])

    return rate(posterior)


def posterior_column(models: list[ngram_svm.Svm], text: str | Column) -> Column:
    """Domain probabilities of a text, scaled to sum to 1."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def of(text: pa.Array) -> pa.Array:
        seen = np.zeros(ngram_svm.BUCKETS, bool)
        rows = []
        for t in utf8_rows(text):
            grams = ngram_svm.ngrams(t, seen)
            p = np.array([m.probability(grams) for m in models]) + 1e-9
            rows.append((p / p.sum()).tolist())
        return pa.array(rows, pa.list_(pa.float64()))

    return of(text)


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], max_rate: float = inf) -> tuple[DataFrame, list, list[np.ndarray], list[str]]:
    """Fit the mix. ``labels`` has (doc_id, domain); ``targets`` the weight of each domain.

    Returns (doc_id, tokens, posterior, rate) of every row, then the classifier,
    the steps and the domains' names, with which ``rates_of`` rates other texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = sorted(targets)
    number = F.array_position(F.lit(names), F.col("domain")) - 1
    models = ngram_svm.fit(docs, labels.where(F.col("domain").isin(names)).select("doc_id", number.alias("class")), len(names))
    members = docs.select("doc_id", token_count("text").alias("tokens"), posterior_column(models, "text").alias("posterior")).checkpoint()
    present = np.array([m.slope != 0 or m.offset > 0 for m in models], float)
    weights = np.array([max(float(targets[n]), 0.0) for n in names]) * present
    slopes = fit_slopes(members, weights / weights.sum(), max_rate) if weights.sum() else []
    return members.withColumn("rate", rate_column("posterior", slopes, len(names), max_rate)), models, slopes, names


def draw_mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], max_rate: float = inf) -> DataFrame:
    """``docs`` with a column copies: how often to use each row, its rate rounded up or down by a hash of its text.

    Rows with no copies are left out. A column of ``docs`` named copies is replaced.
    """
    _, models, slopes, names = mix(docs, labels, targets, max_rate)
    rate = rate_column(posterior_column(models, "text"), slopes, len(names), max_rate)
    chance = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return docs.withColumn("copies", F.floor(rate + chance).cast("int")).where("copies > 0")
