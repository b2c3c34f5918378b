"""Whitening embeddings: their leading principal components by a Jacobi-Davidson method.

The covariance matrix is never formed. Spark multiplies it with a few vectors at
a time, centring every embedding before it multiplies, and the driver works with
those products alone. It keeps a growing search space, takes the best
approximations of the leading components from it (Rayleigh-Ritz) and widens it
by corrections. A correction solves the eigenvector's own equation projected off
what is already found, by a few steps of MINRES; the corrections of all open
components advance together, so that one pass over the data serves each step. A
component whose residual has reached double precision is locked.

Entries become whole numbers first, so counts, sums and squared deviations are
exact however the rows are spread.

Defined results: vectors that are null, or hold null or non-finite entries, are
left out, and so are those of another length than most; repeated rows each count.
Directions in which the vectors do not vary have no whitened values (null) and
explain 0. An entry or squared deviation beyond 64 bits is an error or null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.llm.vectors import matrix, usable
from searchcredit.sources.tables import ensure_checkpoint_dir

SCALE, SHIFT = 1024, 100_000
INNER_STEPS = 4
MAX_ROUNDS = 60
# A residual of this share of the largest eigenvalue is what rounding leaves.
PRECISION = 1e-13

Product = Callable[[np.ndarray], np.ndarray]


def whole_numbers(vectors: DataFrame, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """(vec_id, x): usable embeddings with every entry c as floor(scale * c) + shift."""
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + shift)
    return vectors.where(usable(vectors)).select("vec_id", whole.alias("x"))


@dataclass(frozen=True)
class Components:
    """Unit eigenvectors of the covariance in columns, largest eigenvalue first; count and sums of the embeddings behind them."""

    vectors: np.ndarray
    values: np.ndarray
    total: float
    n: int
    sums: np.ndarray


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all x of ``part`` (rows of x in, array of ``width`` out), added up within tasks first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            if batch.num_rows:
                total += part(matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], names=["i", "y"])

    found = rows.select("x").mapInArrow(add, "i bigint, y double").groupBy("i").agg(F.sum("y").alias("y")).toArrow()
    out = np.zeros(width)
    out[found["i"].to_numpy()] = found["y"].to_numpy()
    return out


def fit(rows: DataFrame, most: int = 8) -> Components:
    """The leading components of ``rows`` (column x), ``most`` at the most."""
    totals = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s"), F.count("*").alias("n")).orderBy("pos").collect()
    if not totals:
        return Components(np.zeros((0, 0)), np.zeros(0), 0.0, 0, np.zeros(0, np.int64))
    n, sums = totals[0]["n"], np.array([t["s"] for t in totals])
    mean, size = sums / n, len(sums)

    def covariance_times(y: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ y)).ravel()

        return summed(rows, part, y.size).reshape(y.shape) / n

    total = summed(rows, lambda x: np.array([((x - mean) ** 2).sum()]), 1)[0] / n
    vectors, values = leading_eigenvectors(covariance_times, size, min(most, size))
    return Components(vectors, values, total, n, sums)


def leading_eigenvectors(times: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors of a symmetric, positive semidefinite operator with the ``wanted`` largest eigenvalues.

    ``times`` multiplies it with the columns of a matrix.
    """
    space, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, wanted + 2))))
    image = times(space)
    for _ in range(MAX_ROUNDS):
        small = space.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz, ritz_image = space @ turn[:, :wanted], image @ turn[:, :wanted]
        residual = ritz_image - ritz * values[:wanted]
        open_ = np.linalg.norm(residual, axis=0) > PRECISION * max(values[0], 1e-300)
        if not open_.any() or space.shape[1] == size:
            return ritz, np.maximum(values[:wanted], 0)
        if space.shape[1] + open_.sum() > max(4 * wanted, 40) and size > max(4 * wanted, 40):
            # Restart from the best part of the search space.
            keep = turn[:, : 2 * wanted]
            space, image = space @ keep, image @ keep
        correction = _corrections(times, ritz, values[:wanted], residual, open_)
        for _ in range(2):  # once more, as the first subtraction leaves rounding errors
            correction -= space @ (space.T @ correction)
            correction /= np.maximum(np.linalg.norm(correction, axis=0), 1e-300)
        added, weight, _ = np.linalg.svd(correction, full_matrices=False)
        added = added[:, weight > 1e-8][:, : size - space.shape[1]]
        added -= space @ (space.T @ added)
        added, _ = np.linalg.qr(added)
        space, image = np.hstack([space, added]), np.hstack([image, times(added)])
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def _corrections(times: Product, ritz: np.ndarray, values: np.ndarray, residual: np.ndarray, open_: np.ndarray) -> np.ndarray:
    """Approximate solutions t of (I - QQ')(A - value)(I - QQ') t = -residual for every open component, by MINRES side by side.

    Q holds all current approximations, the locked ones included.
    """
    off = lambda y: y - ritz @ (ritz.T @ y)
    shift, v = values[open_], off(-residual[:, open_])
    beta = np.linalg.norm(v, axis=0)
    v = v / beta
    solution, before = np.zeros_like(v), np.zeros_like(v)
    d1, d2 = np.zeros_like(v), np.zeros_like(v)
    cos, sin, cos_before, sin_before = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    rest, last = beta.copy(), np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        # One Lanczos step, then Givens rotations that keep the tridiagonal system triangular.
        w = off(times(v) - v * shift) - before * last
        alpha = (v * w).sum(0)
        w -= v * alpha
        following = np.linalg.norm(w, axis=0)
        upper2, middle = sin_before * last, cos_before * last
        upper1, diagonal = cos * middle + sin * alpha, cos * alpha - sin * middle
        length = np.maximum(np.hypot(diagonal, following), 1e-300)
        cos_before, sin_before, cos, sin = cos, sin, diagonal / length, following / length
        direction = (v - d1 * upper1 - d2 * upper2) / length
        solution += direction * (cos * rest)
        rest = -sin * rest
        d1, d2, before, last = direction, d1, v, following
        if (following < 1e-14 * values[0]).all():
            break
        v = w / np.maximum(following, 1e-300)
    return off(solution)


WHITENED = "vec_id bigint, deviation bigint, whitened array<double>"


def whiten(rows: DataFrame, found: Components) -> DataFrame:
    """(vec_id, deviation, whitened) of every row: its exact squared distance from the sums, (n x - sums)^2, and its value on each component."""
    mean = found.sums / max(found.n, 1)
    varies = found.values > PRECISION * max(found.total, 1e-300)
    turn = found.vectors[:, varies] / np.sqrt(found.values[varies])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1)) if batch.num_rows else np.zeros((0, len(mean)), np.int64)
            values = np.full((len(x), len(varies)), np.nan)
            values[:, varies] = (x - mean) @ turn
            listed = pa.array(values.ravel(), mask=np.isnan(values.ravel()))
            whitened = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(varies), pa.int32()), listed)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_squares(found.n * x - found.sums), pa.int64()), whitened], names=["vec_id", "deviation", "whitened"])

    return rows.select(F.col("vec_id").cast("bigint"), "x").mapInArrow(project, WHITENED)


def _squares(d: np.ndarray) -> list[int | None]:
    """The exact sum of squares of each row; None where 64 bits can't hold it."""
    rough = (d.astype(float) ** 2).sum(1)
    sums = (d * d).sum(1).tolist()  # right where nothing can have overflowed
    for i in np.flatnonzero(rough > 2.0**62).tolist():
        exact = sum(c * c for c in d[i].tolist()) if rough[i] < 2.0**64 else 1 << 64
        sums[i] = exact if exact < 1 << 63 else None
    return sums


def identity_error(whitened: DataFrame, n: int) -> float:
    """How far the covariance of whitened values is from the identity, at most in any entry; directions without values don't count."""
    rows = whitened.select(F.filter("whitened", lambda v: v.isNotNull()).alias("x"))
    width = rows.select(F.size("x")).first()
    if not width or not width[0]:
        return 0.0
    k = width[0]
    mean = summed(rows, lambda x: x.sum(0), k) / n
    return float(np.abs(summed(rows, lambda x: ((x - mean).T @ (x - mean)).ravel(), k * k).reshape(k, k) / n - np.eye(k)).max())


def whiten_embeddings(vectors: DataFrame, most: int = 8) -> DataFrame:
    """One row per usable vector and component: vec_id, component, n, deviation, whitened, explained, identity_error."""
    ensure_checkpoint_dir(vectors.sparkSession)
    # Every product reads the rows again: from memory where they fit, from the checkpoint where an executor is lost.
    rows = whole_numbers(vectors).checkpoint().persist(StorageLevel.MEMORY_AND_DISK)
    found = fit(rows, most)
    whitened = whiten(rows, found).checkpoint()
    error = identity_error(whitened, found.n)
    rows.unpersist()
    explained = F.array(*[F.lit(float(v / found.total) if found.total else 0.0) for v in found.values]).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(found.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("i")).alias("explained"), F.lit(error).alias("identity_error"),
    )
