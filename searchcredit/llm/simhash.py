"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A text's 64-bit fingerprint has a bit set where more than half of the hashes of
its word shingles have it. Texts are linked when their fingerprints differ in at
most ``max_distance`` bits. To find links without comparing all pairs, the
fingerprint is cut into segments: two fingerprints that close agree, in one
segment at least, up to a single bit. Every fingerprint is filed under its
segments and looked up under the small Hamming ball round each, and the
candidates met there are checked over all 64 bits. Equal fingerprints are
merged first, so copies cost nothing however many there are.

Defined results: a null or empty text, or one of white space only, has
fingerprint zero and is linked like any other; a group's id is the smallest
doc_id in it, null only if all are null; repeated rows stay separate rows of
one group.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.functions.skew import join_splitting_hot_keys
from searchcredit.llm.components import connected_components
from searchcredit.llm.text import utf8_rows
from searchcredit.sources.tables import ensure_checkpoint_dir

BITS = 64
SEED = 42
ROWS_PER_SPLIT = 200_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of one UTF-8 text as a signed 64-bit number."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[min(shingle, len(words)) :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends, strict=False)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint_column(text: str | Column, shingle: int = 3) -> Column:
    @F.arrow_udf(T.LongType())
    def of(text: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in utf8_rows(text)], pa.int64())

    return of(text)


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """(a, b): pairs of different fingerprints in ``prints`` (distinct, column fp) at most ``max_distance`` bits apart.

    With m segments and a distance of at most r = m*q + s bits, one of the first
    s + 1 segments differs in at most q bits or one of the others in at most
    q - 1. m is chosen so that q is 0 or 1: balls hold a segment's value and,
    where q is 1, the values with one more bit set; of two values one bit apart
    exactly one finds the other that way.
    """
    m = max_distance // 2 + 1
    q, s = divmod(max_distance, m)
    edges = [BITS * i // m for i in range(m + 1)]
    segments = [
        (i, edges[i + 1] - edges[i], F.shiftrightunsigned("fp", edges[i]).bitwiseAND(F.lit((1 << (edges[i + 1] - edges[i])) - 1 if m > 1 else -1)))
        for i in range(m)
    ]
    filed = F.array(*[F.struct(F.lit(i).alias("segment"), value.alias("key")) for i, _, value in segments])
    table = prints.select(F.col("fp").alias("b"), F.inline(filed))
    balls = []
    for i, width, value in segments:
        balls.append(F.struct(F.lit(i).alias("segment"), value.alias("key"), F.lit(True).alias("same")))
        if q == 1 and i <= s:
            balls += [
                F.when(
                    value.bitwiseAND(one) == 0,
                    F.struct(F.lit(i).alias("segment"), value.bitwiseOR(one).alias("key"), F.lit(False).alias("same")),
                )
                for one in (F.lit(1 << bit if bit < BITS - 1 else -(1 << bit)) for bit in range(width))
            ]
    probes = prints.select(F.col("fp").alias("a"), F.inline(F.array_compact(F.array(*balls))))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return probes.join(table, ["segment", "key"]).where(near & (~F.col("same") | (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fp, component_id) of every row of ``docs``, linked directly or through others."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint_column("text", shingle).alias("fp")).checkpoint()
    prints = marked.groupBy("fp").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).checkpoint()
    groups = connected_components(close_fingerprints(prints.select("fp"), max_distance))
    rooted = prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    per_print = rooted.join(smallest, "component").select("fp", "n", "component_id")
    return join_splitting_hot_keys(marked, per_print, ["fp"], "n", ["doc_id"], ROWS_PER_SPLIT, how="left").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest doc_id.

    Rows without a doc_id stay, as nothing tells them apart; of rows that repeat
    a kept doc_id all stay.
    """
    found = near_duplicates(docs, shingle, max_distance).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
