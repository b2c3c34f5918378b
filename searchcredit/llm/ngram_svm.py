"""Naive Bayes support vectors: a linear text classifier on n-gram indicators.

Every text is the set of its byte n-grams, hashed to a fixed number of buckets.
Indicators are scaled by the log ratio of how often the two classes have them,
and a linear hinge-loss model is fitted to the scaled, length-normalised rows by
dual coordinate descent. A logistic curve through margins of rows that the fitted
model did not see, weighted by the classes' true sizes, turns margins into
probabilities. The model learns from a sample of labelled documents of bounded
size, drawn by a hash of their ids; it scores all.

Defined results: null and empty texts have no n-grams and get the score of the
intercept; labels that are null, or whose document is missing, are ignored; if
only one class is labelled every score is that class's (0.5 if there is none).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.llm.text import utf8_rows

BUCKETS = 1 << 17


@dataclass(frozen=True)
class SvmSettings:
    """sample_per_class bounds the labelled documents of each class that the model learns from."""

    sample_per_class: int = 1500
    cost: float = 4.0
    epochs: int = 8
    smoothing: float = 1.0
    seed: int = 5


@dataclass
class Svm:
    weight: np.ndarray  # per bucket, of the scaled indicator
    square: np.ndarray  # per bucket, the scaled indicator's square, for a row's length
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, grams: np.ndarray) -> float:
        length = np.sqrt(self.square[grams].sum())
        return float(self.weight[grams].sum() / length + self.bias) if length > 0 else self.bias

    def probability(self, grams: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(grams) + self.offset, -30, 30))))


def ngrams(text: bytes | None, seen: np.ndarray) -> np.ndarray:
    """Sorted buckets of the text's 3- and 4-byte n-grams; ``seen`` is a cleared boolean scratch array of BUCKETS."""
    if not text or len(text) < 3:
        return np.empty(0, np.int32)
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    three = b[:-2] | b[1:-1] << 8 | b[2:] << 16
    four = three[:-1] | b[3:] << 24
    seen[three * np.uint32(2654435761) >> 15] = True
    seen[(four ^ four >> 15) * np.uint32(2246822519) >> 15] = True
    found = np.flatnonzero(seen).astype(np.int32)
    seen[found] = False
    return found


def sample(docs: DataFrame, labels: DataFrame, classes: int, s: SvmSettings) -> list[tuple[int, np.ndarray]]:
    """(class, n-grams) of the documents that at most ``sample_per_class`` labels of each class name."""

    @F.arrow_udf(T.BinaryType())
    def packed(text: pa.Array) -> pa.Array:
        seen = np.zeros(BUCKETS, bool)
        return pa.array([ngrams(t, seen).astype("<i4").tobytes() for t in utf8_rows(text)], pa.binary())

    order = F.xxhash64("doc_id", F.lit(s.seed)), "doc_id"
    chosen = [labels.where(F.col("class") == k).orderBy(*order).limit(s.sample_per_class) for k in range(classes)]
    # The chosen labels are few by construction, so the texts stay where they are.
    found = docs.select("doc_id", "text").join(F.broadcast(reduce(DataFrame.union, chosen)), "doc_id")
    rows = found.select("class", packed("text").alias("grams"), F.xxhash64("doc_id", "text").alias("at")).toArrow().sort_by("at")
    return [(k, np.frombuffer(g, "<i4")) for k, g in zip(rows["class"].to_pylist(), rows["grams"].to_pylist(), strict=True)]


def _descend(rows: list[np.ndarray], y: np.ndarray, ratio: np.ndarray, s: SvmSettings) -> Svm:
    """Dual coordinate descent for the hinge loss over rows of scaled, normalised indicators."""
    values = [ratio[r] / max(np.sqrt((ratio[r] ** 2).sum()), 1e-12) for r in rows]
    w, bias, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(s.seed)
    for _ in range(s.epochs):
        for i in rng.permutation(len(rows)):
            slack = y[i] * (w[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - slack / 2, 0.0), s.cost)  # rows have length 1, the intercept adds 1
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return Svm((w * ratio).astype(np.float32), (ratio**2).astype(np.float32), float(bias))


def _logistic(margin: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic curve, by Newton's method with a small ridge."""
    x, p = np.stack([margin, np.ones_like(margin)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(x @ p, -30, 30)))
        grad = x.T @ (weight * (q - y)) + 1e-3 * p
        step = np.linalg.solve((x * (weight * q * (1 - q))[:, None]).T @ x + 1e-3 * np.eye(2), grad)
        p = p - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(p[0], 0.0)), float(p[1])


def fit(docs: DataFrame, labels: DataFrame, classes: int, settings: SvmSettings = SvmSettings()) -> list[Svm]:
    """One model for each class against the rest; ``labels`` has (doc_id, class), classes counted from 0."""
    s = settings
    known = labels.where("doc_id is not null and class is not null").groupBy("doc_id").agg(F.min("class").cast("int").alias("class"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")  # labels of missing documents say nothing about these
    sizes = np.zeros(classes)
    for k, n in known.groupBy("class").count().collect():
        sizes[k] = n
    drawn = sample(docs, known, classes, s)
    grams, kinds = [g for _, g in drawn], np.array([k for k, _ in drawn], int)
    sizes[np.bincount(kinds, minlength=classes) == 0] = 0  # labels without documents teach nothing
    counts = np.stack([np.bincount(np.concatenate([g for k, g in drawn if k == c] or [[]]).astype(int), minlength=BUCKETS) for c in range(classes)], 1)
    models: list[Svm] = []
    for k in range(classes):
        if models and classes == 2:  # the other side of the same model
            m = models[0]
            models.append(Svm(-m.weight, m.square, -m.bias, m.slope, -m.offset))
            continue
        if not 0 < sizes[k] < sizes.sum():
            known = 20.0 if sizes[k] else -20.0
            models.append(Svm(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0, known if sizes.sum() else 0.0))
            continue
        own, rest = counts[:, k] + s.smoothing, counts.sum(1) - counts[:, k] + s.smoothing
        ratio = np.log(own / own.sum()) - np.log(rest / rest.sum())
        ratio[counts.sum(1) == 0] = 0
        y = np.where(kinds == k, 1.0, -1.0)
        margins = np.zeros(len(y))
        for fold in (0, 1):
            held = np.arange(len(y)) % 2 == fold
            half = _descend([g for g, h in zip(grams, held, strict=True) if not h], y[~held], ratio, s)
            margins[held] = [half.margin(g) for g, h in zip(grams, held, strict=True) if h]
        share = np.array([sizes[c] / max((kinds == c).sum(), 1) for c in range(classes)])  # rows that a drawn row stands for
        model = _descend(grams, y, ratio, s)
        model.slope, model.offset = _logistic(margins, (y > 0).astype(float), share[kinds] / share.max())
        models.append(model)
    return models


def probabilities(models: list[Svm], text: str | Column) -> Column:
    """Array column: each model's probability for the text."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def of(text: pa.Array) -> pa.Array:
        seen = np.zeros(BUCKETS, bool)
        grams = (ngrams(t, seen) for t in utf8_rows(text))
        return pa.array([[m.probability(g) for m in models] for g in grams], pa.list_(pa.float64()))

    return of(text)
