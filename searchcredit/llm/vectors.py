"""Embeddings as the operators here read them: column ``embedding``, an array of numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> Column:
    """Whether a row's embedding holds finite numbers only and is as long as most (the longer of equally frequent lengths)."""
    finite = F.col("embedding").isNotNull() & F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c))
    usual = vectors.where(finite).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return F.coalesce(finite & (F.size("embedding") == (usual["size"] if usual else 0)), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)
