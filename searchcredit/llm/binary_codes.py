"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned from a sample makes the signs of the rotated, centred unit
vectors a code that is balanced and loses little. Two vectors whose cosine is
``min_cosine`` differ in about 1 of pi / acos(min_cosine) bits. The code is cut
into segments so short that such a pair agrees on a whole one with a set
probability; every vector is filed under each of its segments, and vectors that
meet there are compared by their original entries. A pair that meets in several
segments counts in the first.

Equal vectors are merged beforehand. A crowded bucket is cut into blocks, and
each two of them meet in a task of their own, so no bucket is gathered whole;
tasks report link counts and one edge per vector, never pairs.

Defined results: vectors link only where their labels are equal and not null;
null, zero or non-finite ones, and those of another length than most, link with
nothing; repeated rows link with each other.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import acos, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.functions.skew import join_splitting_hot_keys
from searchcredit.llm.components import connected_components
from searchcredit.llm.vectors import matrix, usable
from searchcredit.sources.tables import ensure_checkpoint_dir

MAX_BITS = 64
SAMPLE_ROWS = 20_000
ROWS_PER_BLOCK = 2048
ROWS_PER_SPLIT = 200_000
MAX_CROWDED = 100_000
SLICE = 512


@dataclass(frozen=True)
class Quantiser:
    """Centre and rotation (in columns) that turn a unit vector into bits, and how many bits each segment has."""

    centre: np.ndarray
    rotation: np.ndarray
    segments: tuple[int, ...]

    def codes(self, unit: np.ndarray) -> np.ndarray:
        bits = (unit - self.centre) @ self.rotation > 0
        return (bits.astype(np.uint64) << np.arange(bits.shape[1], dtype=np.uint64)).sum(1, dtype=np.uint64)

    def masks(self) -> list[int]:
        ends = np.cumsum(self.segments).tolist()
        return [(1 << end) - (1 << end - width) for end, width in zip(ends, self.segments, strict=True)]


def unit_rows(x: np.ndarray) -> np.ndarray:
    x = x.astype(float)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def learn(sample: np.ndarray, min_cosine: float, recall: float = 0.9999, rounds: int = 50) -> Quantiser:
    """The rotation that brings unit vectors closest to their own signs, found by turns: signs, then rotation.

    ``recall`` is the wanted share of pairs just at ``min_cosine`` that meet in a segment.
    """
    centre = sample.mean(0)
    x = sample - centre
    _, axes = np.linalg.eigh(x.T @ x)
    axes = axes[:, ::-1][:, :MAX_BITS]
    x, bits = x @ axes, axes.shape[1]
    turn, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((bits, bits)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(x @ turn > 0, 1.0, -1.0).T @ x)
        turn = (left @ right).T
    same = 1 - acos(min_cosine) / pi
    missed = lambda parts: (1 - same ** (bits / parts)) ** parts
    parts = next((p for p in range(1, bits) if missed(p) <= 1 - recall), bits)
    edges = [bits * i // parts for i in range(parts + 1)]
    return Quantiser(centre, axes @ turn, tuple(b - a for a, b in zip(edges, edges[1:])))


FOUND = "node bigint, links bigint, near bigint"


def _links(found: pa.Table, masks: list[int], min_cosine: float) -> pa.Table:
    """Link counts of the vectors that meet in one bucket, or in two blocks of it, and the first vector that each reaches there."""
    column = lambda name: found[name].combine_chunks()
    unit, node, copies = unit_rows(matrix(column("embedding"))), column("node").to_numpy(), column("n").to_numpy()
    code, block = column("code").to_numpy().view(np.uint64), column("block").to_numpy()
    segment, crossing = found["segment"][0].as_py(), len(np.unique(block)) > 1 or found["first"][0] != found["second"][0]
    linked, links = np.zeros((len(node), len(node)), bool), np.zeros(len(node), np.int64)
    for at in range(0, len(node), SLICE):
        linked[at : at + SLICE] = unit[at : at + SLICE] @ unit.T >= min_cosine
        one, other = np.nonzero(linked[at : at + SLICE])
        one += at
        differ = code[one] ^ code[other]
        here = one != other
        if crossing:  # pairs within a block have a task of their own
            here &= block[one] != block[other]
        for mask in masks[:segment]:
            here &= differ & np.uint64(mask) != 0
        links += np.bincount(one[here], copies[other[here]], len(node)).astype(np.int64)
    near = np.arange(len(node))
    left = linked.sum(1) > 1
    for start in range(len(node)):
        reached = np.array([start]) if left[start] else np.empty(0, np.int64)
        while len(reached):
            left[reached], near[reached] = False, start
            reached = np.flatnonzero(linked[reached].any(0) & left)
    some = (links > 0) | (near != np.arange(len(node)))
    return pa.table({"node": node[some], "links": links[some], "near": node[near[some]]})


def link_vectors(groups: DataFrame, quantiser: Quantiser, min_cosine: float, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """(node, links, near) for ``groups`` (node, label, embedding, n): partial link counts and edges, to be added up by node."""
    masks = quantiser.masks()

    @F.arrow_udf(T.LongType())
    def code(embedding: pa.Array) -> pa.Array:
        return pa.array(quantiser.codes(unit_rows(matrix(embedding))).view(np.int64) if len(embedding) else [], pa.int64())

    keys = ["label", "segment", "value"]
    filed = F.array(*[F.struct(F.lit(i).alias("segment"), F.col("code").bitwiseAND(F.lit(m if m < 1 << 63 else m - (1 << 64))).alias("value")) for i, m in enumerate(masks)])
    coded = groups.withColumn("code", code("embedding")).checkpoint()
    counts = coded.select("label", F.inline(filed)).groupBy(*keys).count().checkpoint()
    while counts.where(F.col("count") > rows_per_block).limit(MAX_CROWDED + 1).count() > MAX_CROWDED:
        rows_per_block *= 2  # the list of crowded buckets stays short enough for every task
    crowded = counts.where(F.col("count") > rows_per_block).select(*keys, F.ceil(F.col("count") / rows_per_block).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    met = (
        coded.select("node", "label", "embedding", "n", "code", F.inline(filed)).join(F.broadcast(crowded), keys, "left")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("first", F.least("block", "with")).withColumn("second", F.greatest("block", "with")).drop("blocks", "with")
    )
    return met.groupBy(*keys, "first", "second").applyInArrow(lambda found: _links(found, masks, min_cosine), FOUND)


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of ``vectors`` (vec_id, embedding, label)."""
    ensure_checkpoint_dir(vectors.sparkSession)
    linkable = usable(vectors) & F.col("label").isNotNull() & F.exists("embedding", lambda c: c != 0)
    rows = vectors.select("vec_id", "label", "embedding", linkable.alias("linkable"))
    groups = rows.where("linkable").groupBy("label", "embedding").agg(F.count("*").alias("n"), F.min("vec_id").alias("first"))
    groups = groups.withColumn("node", F.monotonically_increasing_id()).checkpoint()  # which fixes the numbers
    sample = groups.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE_ROWS).toArrow()["embedding"].combine_chunks()
    alone = rows.where("not linkable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not len(sample):
        return alone
    found = link_vectors(groups.drop("first"), learn(unit_rows(matrix(sample)), min_cosine), min_cosine, rows_per_block).checkpoint()
    parts = connected_components(found.where("node <> near").select("node", "near"))
    placed = (
        groups.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(parts, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    per_vector = placed.join(smallest, "component").select(
        "label", "embedding", "n", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id"
    )
    linked = join_splitting_hot_keys(rows.where("linkable"), per_vector, ["label", "embedding"], "n", ["vec_id"], ROWS_PER_SPLIT)
    return linked.select("vec_id", "n_links", "component_id").union(alone)
