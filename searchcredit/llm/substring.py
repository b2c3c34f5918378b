"""Removal of word passages that occur more than once, by super-k-mer partitioning.

A window is ``width`` consecutive words. Its minimiser is the ``SEED``-word run in
it with the smallest hash; neighbouring windows mostly share one, and such a
run of windows, a super-k-mer, travels as one packed string to the bucket of its
minimiser. Equal windows have equal minimisers, so a bucket sees all copies of
its windows; there the windows are sorted and counted by their words.

Two things keep the traffic small. First only the minimisers' hashes are counted:
a super-k-mer whose minimiser occurs once holds no repeated window and is never
sent. And each task settles the windows that it meets twice itself, sending one
copy of them for the others to see, so a passage shared by a third of all
documents reaches its bucket once per task and not once per document.

A phrase shorter than a window that stands in very many texts, each with other
words around it, would still bring all of them to one bucket. Such crowded
minimisers are found on a sample of the texts; their windows travel singly, each
to the bucket of its own hash. Windows are compared by their words there too, so
the sample decides where they meet and never what is found.

Defined results: null, empty and short texts have no windows and stay whole; of
repeated rows every window occurs elsewhere, so all of them lose it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.llm.text import utf8_rows

SEED = 6
PLACE_BITS = 24
CHUNK_BYTES = 48 << 20
SAMPLED = 16  # one text in so many is looked at for crowded minimisers
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

# A packed run of windows: (row, first word's place, words joined by spaces, copies it stands for).
Run = tuple[int, int, bytes, int]


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _window_hashes(h: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the windows that start at ``at``, from the hashes of the words."""
    code = h[at]
    for k in range(1, width):
        code = code * _FACTOR + h[at + k]
    return (code ^ code >> np.uint64(29)) * _FACTOR


def super_kmers(words: list[bytes], width: int, crowded: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First windows of the super-k-mers of a text, with the number of windows appended; and their minimisers' hashes.

    Each window of a minimiser in ``crowded`` (sorted hashes) stands alone, with the hash of all its words.
    """
    n = len(words) - width + 1
    if n < 1:
        return np.zeros(1, np.int64), np.empty(0, np.int64)
    h = _word_hashes(words)
    seeds = h[: len(h) - SEED + 1].copy()
    for k in range(1, SEED):
        seeds *= _FACTOR
        seeds += h[k : len(h) - SEED + 1 + k]
    seeds ^= seeds >> np.uint64(29)
    seeds *= _FACTOR
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = seeds & ~low | np.arange(len(seeds), dtype=np.uint64) & low
    span, want = 1, width - SEED + 1
    while span * 2 <= want:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if want > span:
        least = np.minimum(least[: span - want], least[want - span :])
    firsts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    # Places beyond 2**PLACE_BITS words wrap; the window that holds the seed tells which turn is meant.
    at = (least[firsts] & low).astype(np.int64)
    at += (firsts - at + (1 << PLACE_BITS) - 1 >> PLACE_BITS) << PLACE_BITS
    own = seeds[at].view(np.int64)
    if crowded is not None and len(crowded):
        alone = crowded[np.minimum(np.searchsorted(crowded, own), len(crowded) - 1)] == own
        if alone.any():
            sizes = np.diff(np.append(firsts, n))
            own, alone = np.repeat(own, sizes), np.repeat(alone, sizes)
            single = np.flatnonzero(alone)
            own[single] = _window_hashes(h, single, width).view(np.int64)
            alone[firsts] = True
            firsts = np.flatnonzero(alone)
            own = own[firsts]
    return np.append(firsts, n), own


def crowded_minimisers(docs: DataFrame, width: int, most_runs: int) -> np.ndarray:
    """Sorted hashes of the minimisers with more than about ``most_runs`` different super-k-mers in ``docs`` (row, text).

    There are at most as many as all super-k-mers divided by ``most_runs``.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            for text in utf8_rows(batch.column(0)):
                words = text.split() if text else []
                firsts, seeds = super_kmers(words, width)
                if len(seeds):
                    # The first and the last window overlap, so together they tell all words of the run.
                    h = _word_hashes(words)
                    ends = _window_hashes(h, firsts[:-1], width) * _FACTOR + _window_hashes(h, firsts[1:] - 1, width)
                    found.append(np.stack([seeds, ends.view(np.int64)]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, 1)], names=["seed", "run"])

    sample = docs.where(F.pmod("row", F.lit(SAMPLED)) == 0).select("text").mapInArrow(runs, "seed bigint, run bigint")
    counted = sample.distinct().groupBy("seed").count().where(F.col("count") * SAMPLED > most_runs)
    return np.sort(counted.select("seed").toArrow()["seed"].to_numpy())


def repeated_windows(runs: list[Run], width: int) -> tuple[list[tuple[int, int, int]], list[Run]]:
    """Sort and count the windows of runs that share a minimiser.

    Returns the spans (row, first word, end) of windows that occur at least
    twice, and runs that tell other tasks: the windows still alone, as they
    were, and one copy of each repeated one, standing for two and belonging to
    no row.
    """
    spans: list[tuple[int, int, int]] = []
    by_words: dict[bytes, list[Run]] = {}
    for run in runs:
        by_words.setdefault(run[2], []).append(run)
    told: list[Run] = []
    alone: list[Run] = []
    for words, same in by_words.items():
        copies = sum(r[3] for r in same)
        if copies > 1:
            size = words.count(b" ") + 1
            spans += [(r[0], r[1], r[1] + size) for r in same if r[3] == 1]
            alone.append((0, 0, words, 2))
        else:
            alone.append(same[0])
    if len(alone) == 1:
        return spans, alone
    windows: list[tuple[bytes, int, int]] = []
    edges: list[list[int]] = []
    for i, (_, _, words, _) in enumerate(alone):
        marks = [-1]
        while (cut := words.find(b" ", marks[-1] + 1)) >= 0:
            marks.append(cut)
        marks.append(len(words))
        edges.append(marks)
        windows += [(words[marks[k] + 1 : marks[k + width]], i, k) for k in range(len(marks) - width)]
    windows.sort()
    twice = [bytearray(len(m) - width) for m in edges]
    extra: list[tuple[int, int]] = []
    a = 0
    while a < len(windows):
        b = a + 1
        while b < len(windows) and windows[b][0] == windows[a][0]:
            b += 1
        if b - a > 1:
            known = any(alone[windows[x][1]][3] > 1 for x in range(a, b))
            for x in range(a, b):
                twice[windows[x][1]][windows[x][2]] = 1
            if not known:
                extra.append(windows[a][1:])
        a = b
    show = [set() for _ in alone]
    for i, k in extra:
        show[i].add(k)
    for i, (row, first, words, copies) in enumerate(alone):
        if copies > 1:
            told.append(alone[i])
            continue
        cut = lambda k, end, i=i, words=words: words[edges[i][k] + 1 : edges[i][end + width - 1]]
        states = [2 if k in show[i] else int(t) for k, t in enumerate(twice[i])]
        k = 0
        while k < len(states):
            end = k + 1
            while end < len(states) and states[end] == states[k]:
                end += 1
            if states[k]:
                spans.append((row, first + k, first + end + width - 1))
            if states[k] == 2:
                told.append((0, 0, cut(k, end), 2))
            elif not states[k]:
                told.append((row, first + k, cut(k, end), 1))
            k = end
    return spans, told


_SENT = pa.schema([("bucket", pa.int64()), ("row", pa.int64()), ("first", pa.int64()), ("end", pa.int64()), ("words", pa.binary()), ("copies", pa.int32())])
_SENT_DDL = "bucket bigint, row bigint, first bigint, end bigint, words binary, copies int"


def _sent(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(_SENT)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SENT.types, strict=True)], schema=_SENT)


def _joined(spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """The spans with those of a row that touch or overlap made one."""
    last = None
    for row, first, end in sorted(spans):
        if last and last[0] == row and first <= last[2]:
            last = (row, last[1], max(end, last[2]))
        else:
            if last:
                yield last
            last = (row, first, end)
    if last:
        yield last


def _settle(buckets: dict[int, list[Run]], width: int) -> Iterator[pa.RecordBatch]:
    """A task's own runs: spans it can settle (their words are null), and what it must send."""
    rows: list[tuple] = []
    settled: list[tuple[int, int, int]] = []
    size = 0
    for bucket, runs in buckets.items():
        spans, told = repeated_windows(runs, width) if len(runs) > 1 else ([], runs)
        settled += spans
        rows += [(bucket, row, first, 0, words, copies) for row, first, words, copies in told]
        size += sum(len(r[2]) for r in told)
        if len(rows) > 50_000 or size > 8 << 20:
            yield _sent(rows)
            rows, size = [], 0
    for row, first, end in _joined(settled):
        rows.append((row, row, first, end, None, 0))
        if len(rows) > 50_000:
            yield _sent(rows)
            rows = []
    yield _sent(rows)


def _minimisers(docs: DataFrame, width: int, crowded: np.ndarray) -> DataFrame:
    """(row, found): the minimisers of each row that occur at least twice in all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [(r, super_kmers(t.split(), width, crowded)[1]) for r, t in zip(batch.column(0).to_numpy(), utf8_rows(batch.column(1)), strict=True) if t]
            seeds = np.concatenate([s for _, s in own] or [np.empty(0, np.int64)])
            rows = np.repeat(np.array([r for r, _ in own], np.int64), [len(s) for _, s in own])
            order = np.argsort(seeds, kind="stable")
            seeds, rows = seeds[order], rows[order]
            first = np.concatenate([[True], seeds[1:] != seeds[:-1]])[: len(seeds)]
            runs = np.diff(np.append(np.flatnonzero(first), len(seeds)))
            known = np.repeat(runs > 1, runs)
            # Known repeats go straight to their row; one row a minimiser tells the other tasks.
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([seeds[first], rows[known]])),
                pa.array(np.concatenate([seeds[first], seeds[known]])),
                pa.array(np.concatenate([rows[first], rows[known]])),
                pa.array(np.concatenate([runs, np.zeros(known.sum(), np.int64)]).astype(np.int32)),
            ], names=["bucket", "seed", "row", "n"])

    seen = docs.mapInArrow(count, "bucket bigint, seed bigint, row bigint, n int")
    counted = seen.withColumn("total", F.expr("sum(n) over (partition by bucket)")).where("n = 0 or n = 1 and total > 1")
    return counted.groupBy("row").agg(F.collect_set("seed").alias("found"))


def repeated_spans(docs: DataFrame, width: int, crowded: np.ndarray) -> DataFrame:
    """(row, spans): word spans [first, end, ...] covered by repeated windows; ``docs`` has (row, text, ...)."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets: dict[int, list[Run]] = {}
        size = 0
        for batch in batches:
            for row, text, found in zip(batch.column(0).to_pylist(), utf8_rows(batch.column(1)), batch.column(2), strict=True):
                if not text or not found.is_valid:
                    continue
                words = text.split()
                firsts, seeds = super_kmers(words, width, crowded)
                for k in np.flatnonzero(np.isin(seeds, found.values.to_numpy())).tolist():
                    packed = b" ".join(words[firsts[k] : firsts[k + 1] + width - 1])
                    buckets.setdefault(int(seeds[k]), []).append((row, int(firsts[k]), packed, 1))
                    size += len(packed)
                if size > CHUNK_BYTES:
                    yield from _settle(buckets, width)
                    buckets, size = {}, 0
        yield from _settle(buckets, width)

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(rows: Iterable[tuple[int, int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows, strict=True)) or [()] * 3], names=["row", "first", "end"])

        bucket, runs, size, limit, out = None, [], 0, CHUNK_BYTES, []
        for batch in batches:
            for b, row, first, end, words, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if words is None:
                    out.append((row, first, end))
                    continue
                if b != bucket:
                    out += repeated_windows(runs, width)[0] if len(runs) > 1 else []
                    bucket, runs, size, limit = b, [], 0, CHUNK_BYTES
                runs.append((row, first, words, copies))
                size += len(words)
                if size > limit:  # one copy of what is known to be repeated is enough for the runs to come
                    known, runs = repeated_windows(runs, width)
                    out += known
                    size = sum(len(r[2]) for r in runs)
                    limit = max(CHUNK_BYTES, 2 * size)
            if out:
                yield spans(out)
                out = []
        out += repeated_windows(runs, width)[0] if len(runs) > 1 else []
        yield spans(out)

    chosen = docs.join(_minimisers(docs, width, crowded), "row", "left").select("row", "text", "found", *docs.columns[2:])
    sent = chosen.mapInArrow(send, _SENT_DDL)
    found = sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(receive, "row bigint, first bigint, end bigint")
    return found.groupBy("row").agg(F.flatten(F.sort_array(F.collect_set(F.array("first", "end")))).alias("spans"))


CUT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])


@F.arrow_udf(CUT)
def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    counts, removed, kept = [], [], []
    for t, s in zip(utf8_rows(text), spans.to_pylist(), strict=True):
        words = t.split() if t else []
        parts, at, gone = [], 0, 0
        for first, end in zip((s or [])[::2], (s or [])[1::2], strict=True):
            first = max(first, at)
            if end > first:
                parts += words[at:first]
                gone, at = gone + end - first, end
        counts.append(len(words))
        removed.append(gone)
        kept.append(b" ".join(parts + words[at:]))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=CUT.names)


def remove_repeats(docs: DataFrame, width: int = 35, most_runs: int = 10_000) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every row of ``docs``: kept are the words in no repeated window, joined by spaces.

    ``most_runs`` bounds the different super-k-mers that meet in one bucket; the result does not depend on it.
    """
    # Rows are known by a hash of id and text: rows that share it are equal and have equal results.
    row: Column = F.xxhash64("doc_id", F.col("text").isNull(), "text")
    # Sorted rows reach tasks in the same batches whenever a lost task is repeated. All three readers take all
    # columns, so that Spark shuffles the texts once.
    rows = docs.select(row.alias("row"), "text", "doc_id")
    crowded = crowded_minimisers(rows, width, most_runs)
    keyed = rows.repartition("row").sortWithinPartitions("row")
    found = keyed.join(repeated_spans(keyed, width, crowded), "row", "left")
    return found.select("doc_id", _cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
