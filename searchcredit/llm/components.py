"""Connected components of a graph given as edges, by alternating star contractions.

Each round points every node's larger neighbours at its smallest one, then every
node at its smallest smaller one, until nothing changes; the number of rounds
grows with the logarithm of the longest chain. Before the first round each task
replaces its edges by a spanning forest, so that dense groups shrink to one edge
per node and task. Edges are sorted for that, so a repeated task gives the same
forest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.sources.tables import ensure_checkpoint_dir

CHUNK_EDGES = 1_000_000


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b) edges in, (node, smallest node reached) out, for every chunk of a task's edges."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while root.setdefault(top, top) != top:
            top = root[top]
        while root[x] != top:
            root[x], x = top, root[x]
        return top

    def flush() -> pa.RecordBatch:
        found = [(x, find(x)) for x in list(root)]
        found = np.array([p for p in found if p[0] != p[1]], np.int64).reshape(-1, 2)
        root.clear()
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    seen = 0
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = find(a), find(b)
            if a != b:
                root[max(a, b)] = min(a, b)
        seen += batch.num_rows
        if seen >= CHUNK_EDGES:
            seen = 0
            yield flush()
    yield flush()


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``edges`` (two bigint columns, not null); component is its smallest node."""
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    stars = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).sortWithinPartitions("a", "b")
    stars = stars.mapInArrow(_forest, "a bigint, b bigint").distinct().checkpoint()
    mark = None
    for _ in range(max_rounds):
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        stars = (
            small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        )
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct()
    )
