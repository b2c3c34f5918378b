"""Aligning the tokens that two tokenizers give for the same text.

Both tokenizers cut a text's bytes into tokens. Where tokens of both end at the
same byte, the text falls into groups; within a group tokens overlap without a
common end. Most groups are one token against one of the same bytes, in long
stretches. These are jumped: at the current shift between the two lists of
token ends, slices of doubling length are compared, then halved ones up to the
first difference. There the group is closed by moving along both lists in turn,
and the shift follows from where it closes.

Token pairs that overlap are linked. Counted over the corpus by the number of
texts that link them, they tell which token of one vocabulary stands for one of
the other: a start for carrying embeddings over to a new tokenizer.

Tokenizers come as file contents, so that executors need no files. Defined
results: texts that are null, empty or not given back byte for byte by both
tokenizers have no tokens, groups or links; repeated rows each get their own
results and each count as a text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.llm.text import most_frequent
from searchcredit.sources.tables import ensure_checkpoint_dir

# How the byte-level vocabulary's texts are split into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"
CHUNK_BYTES = 1 << 20
NEAR = 8  # tokens compared one by one before whole slices are
ID_BITS = 21  # token ids are smaller than this many bits, and so is the number of texts aligned at once
FREQUENT_PAIRS = 1_000_000


@dataclass(frozen=True)
class TokenizerPair:
    """Contents of a byte-level BPE file (JSON) and of a sentence-piece model."""

    byte_bpe: bytes
    pieces: bytes

    @classmethod
    def from_files(cls, byte_bpe: str, pieces: str) -> TokenizerPair:
        with open(byte_bpe, "rb") as a, open(pieces, "rb") as b:
            return cls(a.read(), b.read())


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both tokenizers, ready to align texts."""

    def __init__(self, files: TokenizerPair) -> None:
        stored = json.loads(files.byte_bpe)
        special = {t["content"] for t in stored["added_tokens"]}
        letters = _byte_of_letter()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("first", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.length_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length_a[list(ranks.values())] = list(map(len, ranks))
        self.second = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        piece = self.second.id_to_piece
        self.bytes_b = [bytes([int(piece(i)[3:5], 16)]) if self.second.is_byte(i) else piece(i).replace(SPACE, " ").encode() for i in range(self.second.get_piece_size())]
        self.length_b = np.array(list(map(len, self.bytes_b)))
        self.numbers = pa.array([f"{i}{mark}" for i in range(max(len(self.length_a), len(self.length_b))) for mark in (",", "|", ";", "")])

    def encode(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[int]]]:
        """Token ids of each text from both tokenizers; none if either loses bytes of it."""
        encoded = iter(self.second.encode([t for t in texts if t], num_threads=1))
        for text in texts:
            if not text:
                yield [], []
                continue
            text = " " + text
            a, b = self.first.encode_ordinary(text), next(encoded)
            text = text.encode()
            same = b"".join(map(self.bytes_b.__getitem__, b)) == text and self.first.decode_bytes(a) == text
            yield (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Columns over texts: token counts of both tokenizers, group count, groups as text, linked pairs, their frequencies."""
        tokens = list(self.encode(texts))
        (a, ends_a, cuts_a), (b, ends_b, cuts_b) = (self._joined([t[side] for t in tokens], lengths) for side, lengths in enumerate((self.length_a, self.length_b)))
        starts_a, starts_b = group_starts(ends_a, ends_b)
        pair, text, times = links(a, b, ends_a, ends_b, np.repeat(np.arange(len(texts)), np.diff(cuts_a)))
        cuts = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
        listed = [pa.ListArray.from_arrays(cuts, pa.array(c)) for c in (pair, times.astype(np.int32))]
        counts = [np.diff(cuts_a), np.diff(cuts_b), np.diff(np.searchsorted(starts_a, cuts_a))]
        return [*map(pa.array, counts), self._written(a, b, starts_a, starts_b, cuts_a + cuts_b), *listed]

    def _joined(self, tokens: list[list[int]], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens one after another, the byte at which each ends, and where each text's tokens start."""
        ids = np.fromiter(chain.from_iterable(tokens), np.int64)
        return ids, np.cumsum(lengths[ids]), np.cumsum([0, *map(len, tokens)])

    def _written(self, a: np.ndarray, b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray, cuts: np.ndarray) -> pa.Array:
        """The groups of each text: commas within a side, | between the sides, ; between groups."""
        after_a, after_b = np.append(starts_a[1:], len(a)), np.append(starts_b[1:], len(b))
        comma, bar, semicolon, nothing = range(4)
        mark_a, mark_b = np.full(len(a), comma), np.full(len(b), comma)
        mark_a[after_a - 1], mark_b[after_b - 1] = bar, semicolon
        # A token stands behind all earlier tokens of its own side and the other side's tokens of earlier groups, or also of its own.
        place_a = np.arange(len(a)) + np.repeat(starts_b, after_a - starts_a)
        place_b = np.arange(len(b)) + np.repeat(after_a, after_b - starts_b)
        order = np.empty(len(a) + len(b), np.int64)
        order[place_a], order[place_b] = 4 * a + mark_a, 4 * b + mark_b
        last = cuts[1:][np.diff(cuts) > 0] - 1
        order[last] += nothing - semicolon
        text = self.numbers.take(pa.array(order))
        offsets = np.frombuffer(text.buffers()[1], np.int32, len(order) + 1) if len(order) else np.zeros(1, np.int32)
        return pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(offsets[cuts].tobytes()), text.buffers()[2])


def group_starts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first token of every group on either side."""
    first_a, first_b = bytearray(b"\1") * len(ends_a), bytearray(b"\1") * len(ends_b)
    for i, next_i, j, next_j in irregular_groups(ends_a.tolist(), ends_b.tolist()):
        if next_i - i > 1:
            first_a[i + 1 : next_i] = bytes(next_i - i - 1)
        if next_j - j > 1:
            first_b[j + 1 : next_j] = bytes(next_j - j - 1)
    return np.flatnonzero(np.frombuffer(first_a, np.uint8)), np.flatnonzero(np.frombuffer(first_b, np.uint8))


def irregular_groups(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """(start, end in a, start, end in b) of each group that is not one value against an equal one.

    The lists ascend and their last values agree, so neither ends before the other.
    """
    i = j = 0
    while True:
        near = min(i + NEAR, len(a))
        while i < near and a[i] == b[j]:
            i += 1
            j += 1
        if i == near:  # no end of the stretch so far: probe further and further ahead, then back to where it ends
            step = NEAR
            while i < len(a) and a[i : i + step] == b[j : j + step]:
                i, j, step = i + step, j + step, 2 * step
            if i >= len(a):
                return
            while step > 1:
                step //= 2
                if a[i : i + step] == b[j : j + step]:
                    i, j = i + step, j + step
        start_i, start_j, x, y = i, j, a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        i, j = i + 1, j + 1
        yield start_i, i, start_j, j


def links(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of overlapping tokens (a's id above b's in one number), their text and how often they occur in it, by text; ``text`` has each token of a's."""
    if not len(a):
        return a, a, a
    marks = np.zeros((2, ends_a[-1] + 1), np.int8)
    marks[0, ends_a] = marks[1, ends_b] = 1
    # Between two neighbouring ends of either kind lies one overlap.
    ends = np.flatnonzero(marks[0] | marks[1])
    in_a, in_b = (np.cumsum(m, dtype=np.int64) - m for m in marks[:, ends])
    found = np.sort(text[in_a] << 2 * ID_BITS | a[in_a] << ID_BITS | b[in_b])
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    times = np.diff(np.append(first, len(found)))
    return found[first] & (1 << 2 * ID_BITS) - 1, found[first] >> 2 * ID_BITS, times


ALIGNED = "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, times array<int>"
_ALIGNED = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32())),
])


def align_texts(docs: DataFrame, files: TokenizerPair) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its token counts, groups as text, and linked token pairs with their frequency in it."""
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(shared.value)
        for batch in batches:
            at = 0
            texts = batch.column(2)
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            while at < len(texts):  # results are several times as large as texts, so few are held at once
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHUNK_BYTES)))
                found = aligner.align(texts.slice(at, end - at).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(c).slice(at, end - at) for c in (0, 1)] + found, schema=_ALIGNED)
                at = end

    return docs.select(F.monotonically_increasing_id(), F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(align, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """(pair, texts, best): how many texts link each pair, and whether no pair with the same first token has more."""
    pairs = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts"))
    pairs = pairs.withColumn("a", F.shiftright("pair", ID_BITS)).checkpoint()
    most = pairs.groupBy("a").agg(F.max("texts").alias("most"))
    return pairs.join(most, "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("best")).checkpoint()


def weigh_links(aligned: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` without its pairs but with n_links, n_best (links by a first token's most usual pair) and count_sum (texts that have each link, summed).

    It reads ``aligned`` more than once, so give it a stored table. The most
    usual pairs, ``frequent`` at most, are looked up in the tasks; all others
    are joined.
    """
    ensure_checkpoint_dir(aligned.sparkSession)
    counted = count_links(aligned)
    listed = most_frequent(counted, "texts", frequent).orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast([listed[c].to_numpy() for c in ("pair", "texts", "best")])

    @F.arrow_udf("struct<n_links bigint, n_best bigint, count_sum bigint, rare array<struct<pair bigint, n int>>>")
    def weigh(pairs: pa.Array, times: pa.Array) -> pa.Array:
        known, texts, best = shared.value
        owner = np.repeat(np.arange(len(pairs)), pc.list_value_length(pairs).to_numpy(zero_copy_only=False))
        pair, n = pairs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        at = np.searchsorted(known, pair)
        found = np.append(known, -1)[at] == pair
        sums = [np.zeros(len(pairs), np.int64) for _ in range(3)]
        np.add.at(sums[0], owner, n)
        np.add.at(sums[1], owner[found], (n * np.append(best, False)[at])[found])
        np.add.at(sums[2], owner[found], (n * np.append(texts, 0)[at])[found])
        missed = np.flatnonzero(~found)
        rare = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(owner[missed], np.arange(len(pairs) + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(pair[missed]), pa.array(n[missed], pa.int32())], ["pair", "n"]),
        )
        return pa.StructArray.from_arrays([*map(pa.array, sums), rare], ["n_links", "n_best", "count_sum", "rare"])

    weighed = aligned.withColumn("w", weigh("pairs", "times")).drop("pairs", "times").checkpoint()
    rare = weighed.select("row", F.inline("w.rare")).join(counted, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("texts")).alias("more_texts")
    )
    more = lambda known, rest: (F.col(f"w.{known}") + F.coalesce(rest, F.lit(0))).alias(known)
    return weighed.join(rare, "row", "left").select(
        *[c for c in weighed.columns if c != "w"], "w.n_links", more("n_best", "more_best"), more("count_sum", "more_texts")
    )
