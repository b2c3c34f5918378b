"""Benchmark passages in documents, by a prefix-filtered join of shingle sets.

Each benchmark item is cut into windows of ``width`` consecutive words (a shorter
item is one window). A document holds a window only if it holds all of the
window's two-word shingles, so it is enough to look for the one that is rarest
over all documents: shingles are ordered by their count there, the rarest of each
window is its prefix, and only documents and places with a prefix shingle are
looked at. Where one is met, its place in the window gives the only possible
start, which must leave room for the whole window; then all words are compared.

The benchmark travels to the documents in blocks of bounded size, so documents
are never shuffled, however often a passage occurs.

Defined results: null and empty texts have no words and no hits; repeated items
count once; an item without an id marks words but is not named; an empty
benchmark hits nothing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.llm.text import utf8_rows
from searchcredit.sources.tables import ensure_checkpoint_dir

BLOCK_BYTES = 8_000_000  # of benchmark text sent to the executors at once
_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes(b if b in _LETTERS or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.LongType())),
])


def folded_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, ASCII letters in lower case."""
    return text.translate(_FOLD).split() if text else []


def _shingles(words: list[bytes]) -> Iterator[tuple[bytes, ...]]:
    return zip(words, words[1:], strict=False)


Windows = dict[tuple[bytes, ...], set[str]]


def windows_of(items: list[tuple[str | None, str | None]], width: int) -> Windows:
    """The different windows of some items, each with the items that have it."""
    found: Windows = defaultdict(set)
    for item, text in items:
        words = folded_words(text.encode() if text else None)
        for i in range(max(len(words) - width, 0) + 1 if words else 0):
            found[tuple(words[i : i + width])].update([item] if item is not None else [])
    return dict(found)


def shingle_counts(docs: DataFrame, windows: Windows) -> dict[tuple[bytes, ...], int]:
    """How often all documents have each shingle of the windows."""
    wanted = {s: i for i, s in enumerate({s for w in windows for s in _shingles(list(w))})}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[tuple[bytes, ...]] = Counter()
        for batch in batches:
            for text in utf8_rows(batch.column(0)):
                total.update(filter(wanted.__contains__, _shingles(folded_words(text))))
        yield pa.RecordBatch.from_arrays(
            [pa.array([wanted[s] for s in total], pa.int64()), pa.array(list(total.values()), pa.int64())], names=["shingle", "n"]
        )

    summed = dict(docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n")).collect())
    return {s: summed.get(i, 0) for s, i in wanted.items()}


def _prefixes(windows: Windows, counts: dict[tuple[bytes, ...], int]) -> dict:
    """Rarest shingle -> (its place, window, items) of the windows it stands for; single words stand for themselves."""
    index = defaultdict(list)
    for window, items in windows.items():
        if len(window) == 1:
            index[window[0]].append((0, list(window), items))
            continue
        shingles = list(_shingles(list(window)))
        at = min(range(len(shingles)), key=lambda i: (counts[shingles[i]], shingles[i], i))
        if counts[shingles[at]]:
            index[shingles[at]].append((at, list(window), items))
    return dict(index)


def _match(text: bytes | None, index: dict, single: bool, old: dict | None) -> dict:
    words = folded_words(text)
    items = set(old["items"]) if old else set()
    spans = list(zip(old["spans"][::2], old["spans"][1::2], strict=True)) if old else []
    places = [(i, s) for i, s in enumerate(_shingles(words)) if s in index]
    if single:
        places += [(i, w) for i, w in enumerate(words) if w in index]
    for i, key in places:
        for at, window, names in index[key]:
            start = i - at
            if 0 <= start <= len(words) - len(window) and words[start : start + len(window)] == window:
                spans.append((start, start + len(window)))
                items |= names
    merged: list[int] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1]:
            merged[-1] = max(merged[-1], b)
        else:
            merged += [a, b]
    return {"n_words": len(words), "n_hit": sum(merged[1::2]) - sum(merged[::2]), "items": sorted(items), "spans": merged}


def _match_column(index: dict, text: str, old: str | None) -> Column:
    single = any(isinstance(k, bytes) for k in index)

    def rows(text: pa.Array, old: list) -> pa.Array:
        found = [_match(t, index, single, o) for t, o in zip(utf8_rows(text), old, strict=True)]
        kinds = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.int64()))])
        return pa.array(found, kinds)

    @F.arrow_udf(FOUND)
    def first(text: pa.Array) -> pa.Array:
        return rows(text, [None] * len(text))

    @F.arrow_udf(FOUND)
    def more(text: pa.Array, old: pa.Array) -> pa.Array:
        return rows(text, old.to_pylist())

    return more(text, old) if old else first(text)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` as a struct column doc, with found: words, hit words, items and hit word spans (start, end, ...)."""
    ensure_checkpoint_dir(docs.sparkSession)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / block_bytes))
    out = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("text").alias("text"))
    for k in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).select(F.col("item_id").cast("string"), "text")
        windows = windows_of([tuple(r) for r in own.distinct().collect()], width)
        index = _prefixes(windows, shingle_counts(docs, windows))
        out = out.withColumn("found", _match_column(index, "text", "found" if k else None))
        if k < blocks - 1:
            out = out.checkpoint()
    return out.drop("text")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``docs`` without any benchmark window."""
    return find_benchmark(docs, benchmark, width).where("found.n_hit = 0").select("doc.*")
