"""Scoring texts with a probabilistic suffix tree.

The tree predicts each byte of a text from the longest suffix of the bytes before
it that it keeps as a context. All byte runs of the training texts are counted by
Spark. A context is tested if it occurs often enough, and kept if its next-byte
distribution diverges enough from that of its own longest kept suffix. Short
contexts are tested first; the tasks test all longer ones against those, so that
only kept ones reach the driver.
Distributions are smoothed with those of the shorter context. For scoring, the
tree becomes an automaton whose states are the kept contexts, and many stretches
of text run through it side by side.

The count that a context needs rises more slowly than the corpus, so the tree
keeps growing. The tasks hold it whole: of each length at most ``contexts`` times
the fourth root of the corpus in megabytes are tested, 100 times as many for 100
TB as for 1 MB, and a kept one takes about 180 bytes.

Beside the tree's score every text gets a plain word-frequency score. Frequent
words, a list of bounded size, are looked up in the tasks; the counts of all
others, of which there is no bound, are joined.

Words are folded to ASCII lower case; a text ends with one end token. Defined
results: null and empty texts are the end token alone; repeated rows each get
their own scores; with no training texts every byte is as likely as any other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.llm.text import most_frequent, utf8_rows
from searchcredit.sources.tables import ensure_checkpoint_dir

END = b"\n"  # no word holds it, so it serves as the end token and the end symbol
START = 1  # stands before a text; folded texts do not hold it
CHUNK_BYTES = 4 << 20
SEGMENT = 256
TAG = 56  # a context's length stands above its up to seven bytes
TAIL = 4  # contexts of up to so many bytes are tested first; longer ones where their last bytes send them
RANGE_POSITIONS = 4_000_000
PACKED_RUNS = 4_096


@dataclass(frozen=True)
class TreeSettings:
    """At most contexts * (positions / 1e6) ** growth contexts of each length are tested; min_gain is in nats over all of a context's positions."""

    depth: int = 7  # 4 to 7: a context and the byte after it fill a bigint
    contexts: float = 500_000
    growth: float = 0.25
    min_gain: float = 8.0
    smoothing: float = 2.0
    frequent_words: int = 200_000
    word_smoothing: float = 0.1


def fold(text: bytes | None) -> list[bytes]:
    """Words in lower case."""
    return text.lower().split() if text else []


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over the column text, counted within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        send = lambda: pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in utf8_rows(batch.column(0)):
                total.update(fold(text))
                total[END] += 1
            if len(total) > 500_000:
                yield send()
                total.clear()
        yield send()

    # A task has combined its words, so nothing is left to combine before they are dealt out.
    return texts.select("text").mapInArrow(count, "word binary, n bigint").repartition("word").groupBy("word").agg(F.sum("n").alias("n"))


def _stream(texts: list[bytes], depth: int) -> np.ndarray:
    """Texts of folded words one after another, each between START and END."""
    start = bytes([START]) * depth
    return np.frombuffer(b"".join(start + t.replace(b"\x01", b"\x02") + END for t in texts), np.uint8)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in ascending order, and the sum of each one's counts."""
    if not len(keys):
        return keys, n
    order = np.argsort(keys, kind="stable")  # quick on stretches in order
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(n, first)


def _runs(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every run of depth + 1 bytes with its count, in a few ascending arrays.

    The bytes of a run's context stand from the highest of eight down, the latest
    first, and the byte after it is the lowest. Runs in ascending order thus have
    all contexts with the same ending side by side.
    """

    def chunk(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        b = _stream(texts, depth)
        run = b[depth:].astype(np.uint64)
        for k in range(1, depth + 1):
            run |= b[depth - k : len(b) - k].astype(np.uint64) << np.uint64(8 * (8 - k))
        run = run[b[depth:] != START]
        run.sort()
        first = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
        return run[first], np.diff(np.append(first, len(run)))

    def merged() -> tuple[np.ndarray, np.ndarray]:
        runs, n = map(np.concatenate, zip(*chunks, strict=True))
        chunks.clear()  # their memory is needed here
        return _summed(runs, n)

    chunks, held, size = [], [], 0
    for batch in batches:
        for text in utf8_rows(batch.column(0)):
            held.append(b" ".join(fold(text)))
            size += len(held[-1])
            if size > CHUNK_BYTES // 2:
                chunks.append(chunk(held))
                held, size = [], 0
                if sum(len(runs) for runs, _ in chunks) > 4_000_000:
                    chunks.append(merged())
                    if len(chunks[0][0]) > 3_000_000:
                        yield chunks.pop()
    if held:
        chunks.append(chunk(held))
    if chunks:
        yield merged()


def count_short_contexts(texts: DataFrame, least: float) -> DataFrame:
    """(cell, n): how often each byte follows each context of up to TAIL bytes that occurs ``least`` times or more.

    A cell is a run whose second lowest byte tells the length of its context.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, n in _runs(batches, TAIL):
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(n)], names=["run", "n"])

    runs = texts.select("text").mapInArrow(count, "run bigint, n bigint").repartition("run").groupBy("run").agg(F.sum("n").alias("n"))
    mask = [(-1 << 8 * (8 - k) if k else 0) | 255 for k in range(TAIL + 1)]
    cells = F.array(*[F.col("run").bitwiseAND(F.lit(m)).bitwiseOR(F.lit(k << 8)) for k, m in enumerate(mask)])
    cells = runs.select(F.explode(cells).alias("cell"), "n").groupBy("cell").agg(F.sum("n").alias("n"))
    return cells.groupBy(F.shiftright("cell", 8).alias("context")).agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("cell", "n")).alias("cells")  # at most 256
    ).where((F.col("total") >= least) | (F.col("context") == 0)).select(F.inline("cells"))


@dataclass
class Level:
    """Contexts of one length: what is kept of them, and the probabilities that longer ones are tested against.

    A cell is a context, latest byte first, and the byte after it. ``p`` is
    the probability of each cell by the longest kept suffix of its context, and
    ``kept`` tells whether that is the context itself.
    """

    length: int
    cells: np.ndarray
    p: np.ndarray
    total: np.ndarray
    kept: np.ndarray

    def rows(self) -> pa.Table:
        """(context, total, next, p) of each kept context, the last two with one entry for each byte seen after it."""
        cells, p, total = self.cells[self.kept], self.p[self.kept].astype(np.float32), self.total[self.kept]
        context = cells >> np.uint64(8)
        first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])[: len(cells)])
        ends = np.append(first, len(cells)).astype(np.int32)
        packed = lambda data, width: pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(width * ends), pa.py_buffer(data.tobytes())])
        # The highest of the context's bytes is its latest, which comes to stand lowest.
        latest_low = (context[first] << np.uint64(8 * (8 - self.length)) if self.length else context[first]).byteswap().view(np.int64)
        return pa.table([pa.array(latest_low | self.length << TAG), pa.array(total[first]), packed(cells.astype(np.uint8), 1), packed(p, 4)], names=["context", "total", "next", "p"])


def _root(n: np.ndarray, s: TreeSettings) -> Level:
    """The empty context, with a cell for every byte, so that any text can be scored."""
    total = n.sum()
    p = (n + s.smoothing / 255) / (total + s.smoothing)
    p[START] = 1.0  # never predicted, so the other 255 bytes share all probability
    return Level(0, np.arange(256, dtype=np.uint64), p, np.full(256, total), np.full(256, True))


def _longer(shorter: Level, cells: np.ndarray, n: np.ndarray, s: TreeSettings) -> Level:
    """The contexts one byte longer, each tested against its longest kept suffix."""
    context = cells >> np.uint64(8)
    which = np.cumsum(np.concatenate([[False], context[1:] != context[:-1]])[: len(cells)])
    total = np.bincount(which, n)
    # A byte seen after a context was seen after each of its suffixes, and those occur as often or more.
    before = shorter.p[np.searchsorted(shorter.cells, context >> np.uint64(8) << np.uint64(8) | cells & np.uint64(255))]
    now = (n + s.smoothing * before) / (total[which] + s.smoothing)
    unseen, share = 1 - np.bincount(which, before), s.smoothing / (total + s.smoothing)
    gain = np.bincount(which, now * np.log(now / before)) + share * np.log(share) * np.maximum(unseen, 0)
    kept = (total * gain >= s.min_gain)[which]
    return Level(shorter.length + 1, cells, np.where(kept, now, before), total[which].astype(np.int64), kept)


def _pack(runs: np.ndarray, n: np.ndarray) -> bytes:
    """Ascending runs and their counts, as compressed differences."""
    steps = np.diff(runs, prepend=np.uint64(0))
    return pa.compress(np.concatenate([steps, n.astype(np.uint64)]).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    raw = pa.decompress(packed, 16 * size, "zstd", asbytes=True)
    values = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(values[:size], dtype=np.uint64), values[size:].astype(np.int64)


def keep_long_contexts(texts: DataFrame, short: Level, least: float, s: TreeSettings) -> pa.Table:
    """The rows of all kept contexts longer than TAIL bytes.

    Runs meet where the last TAIL bytes of their contexts send them, packed into
    strings. Those endings are dealt into ranges of about as many positions, by
    the counts in ``short``; endings that are too rare are not sent. A task holds
    the different runs of one range at a time.
    """
    ending, first = np.unique(short.cells >> np.uint64(8), return_index=True)
    begun = np.cumsum(short.total[first]) - short.total[first]
    # Packing pays while a string holds many runs, so there are no more than 50,000 ranges.
    part = begun // max(RANGE_POSITIONS, begun[-1] // 50_000 + 1)
    cuts = ending[np.flatnonzero(np.diff(part)) + 1] << np.uint64(8 * (8 - TAIL))
    shared = texts.sparkSession.sparkContext.broadcast((ending, cuts, short))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ending, cuts, _ = shared.value
        for runs, n in _runs(batches, s.depth):
            use = _find(runs >> np.uint64(8 * (8 - TAIL)), ending) >= 0
            runs, n = runs[use], n[use]
            bounds = np.concatenate([[0], np.searchsorted(runs, cuts), [len(runs)]])
            pieces = [(r, at, min(at + PACKED_RUNS, end)) for r, (begin, end) in enumerate(zip(bounds, bounds[1:], strict=False)) for at in range(begin, end, PACKED_RUNS)]
            for i in range(0, len(pieces), 1_000):
                part, begin, end = zip(*pieces[i : i + 1_000], strict=True)
                packed = [_pack(runs[a:b], n[a:b]) for a, b in zip(begin, end, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(np.subtract(end, begin), pa.int32()), pa.array(packed, pa.binary())], names=["part", "size", "runs"])

    def grow(runs: np.ndarray, n: np.ndarray, level: Level) -> Iterator[pa.RecordBatch]:
        for k in range(TAIL + 1, s.depth + 1):
            context = runs >> np.uint64(8 * (8 - k))
            group = np.cumsum(np.concatenate([[False], context[1:] != context[:-1]]))
            # What is too rare here is too rare with more bytes before it.
            use = np.bincount(group, n)[group] >= least
            runs, n = runs[use], n[use]
            if not len(runs):
                return
            level = _longer(level, *_summed(context[use] << np.uint64(8) | runs & np.uint64(255), n), s)
            yield from level.rows().to_batches()

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = shared.value[2]
        now, held, size = None, [], 0
        join = lambda: _summed(*map(np.concatenate, zip(*held, strict=True)))
        for batch in batches:
            for part, n, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != now and held:
                    yield from grow(*join(), short)
                    held, size = [], 0
                now = part
                held.append(_unpack(packed, n))
                size += n
                if size > 4_000_000 and size > 2 * len(held[0][0]):
                    held = [join()]
                    size = len(held[0][0])
        if held:
            yield from grow(*join(), short)

    sent = texts.select("text").mapInArrow(send, "part int, size int, runs binary")
    kept = sent.repartition("part").sortWithinPartitions("part").mapInArrow(receive, "context bigint, total bigint, next binary, p binary").toArrow()
    shared.unpersist()
    return kept


@dataclass
class Automaton:
    """The tree as states, each with cells for the bytes seen after it only.

    A byte without a cell is scored and followed by ``shorter``, the longest
    suffix of the state, at the price ``backoff``; the root has all bytes. Bit b
    of a state's four words in ``seen`` tells whether it has a cell for b, and
    ``first`` where each word's cells begin.
    """

    seen: np.ndarray
    first: np.ndarray
    logp: np.ndarray
    step: np.ndarray
    shorter: np.ndarray
    backoff: np.ndarray
    depth: int

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """log10 probability of each text of folded words, end included."""
        out = np.zeros(len(texts))
        at = 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size < CHUNK_BYTES):
                size += len(texts[end])
                end += 1
            out[at:end] = self._scores(texts[at:end])
            at = end
        return out

    def _read(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log10 probability, next state) of one byte after each state."""
        worth, cell = np.zeros(len(state)), np.empty(len(state), np.int64)
        word, bit = (byte >> 6).astype(np.int64), (byte & 63).astype(np.uint64)
        left = None  # rows still without a cell; at first all
        while True:
            at = 4 * state + word
            bits = self.seen[at]
            found = (bits >> bit & np.uint64(1)).astype(bool)
            place = self.first[at] + np.bitwise_count(bits & ((np.uint64(1) << bit) - np.uint64(1)))
            if left is None:
                cell[:], left = place, np.flatnonzero(~found)
                rest = left
            else:
                cell[left] = place
                rest = np.flatnonzero(~found)
                left = left[rest]
            if not len(left):
                return worth + self.logp[cell], self.step[cell]
            worth[left] += self.backoff[state[rest]]
            state, word, bit = self.shorter[state[rest]], word[rest], bit[rest]

    def _scores(self, texts: list[bytes]) -> np.ndarray:
        stream = _stream(texts, self.depth)
        ends = np.flatnonzero(stream == END[0]) + 1
        begins = np.concatenate([[0], ends[:-1]]) + self.depth
        pieces = -(-(ends - begins) // SEGMENT)
        owner = np.repeat(np.arange(len(texts)), pieces)
        first = begins[owner] + SEGMENT * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(ends[owner] - first, SEGMENT)
        order = np.argsort(-length, kind="stable")
        owner, first, length = owner[order], first[order], length[order]
        state, total = np.zeros(len(owner), np.int64), np.zeros(len(owner))
        for k in range(-self.depth, 0):  # a segment's state follows from the bytes just before it
            state = self._read(state, stream[first + k])[1]
        active = np.searchsorted(-length, -np.arange(SEGMENT), side="left")  # segments longer than k
        for k in range(SEGMENT):
            n = active[k]
            if not n:
                break
            worth, state = self._read(state[:n], stream[first[:n] + k])
            total[:n] += worth
        return np.bincount(owner, total, len(texts))


def least_count(total: int, settings: TreeSettings) -> float:
    """How often a context must occur among ``total`` positions to be tested."""
    return max(2.0, total / (settings.contexts * (total / 1e6) ** settings.growth)) if total else 2.0


def grow_tree(texts: DataFrame, positions: int, settings: TreeSettings = TreeSettings()) -> Automaton:
    """The automaton of the suffix tree over the column text, which has about so many bytes to predict."""
    return _automaton(keep_contexts(texts, least_count(positions, settings), settings), settings)


def keep_contexts(texts: DataFrame, least: float, s: TreeSettings) -> pa.Table:
    """The rows of all kept contexts."""
    counted = count_short_contexts(texts, least).toArrow()
    cells, n = counted["cell"].to_numpy().view(np.uint64), counted["n"].to_numpy()
    length = cells >> np.uint64(8) & np.uint64(255)
    root = np.zeros(256, np.int64)
    root[cells[length == 0].astype(np.uint8)] = n[length == 0]
    levels = [_root(root, s)]
    for k in range(1, TAIL + 1):
        here = length == k
        levels.append(_longer(levels[-1], *_summed(cells[here] >> np.uint64(8 * (8 - k)) << np.uint64(8) | cells[here] & np.uint64(255), n[here]), s))
    kept = pa.concat_tables([level.rows() for level in levels])
    if s.depth > TAIL and len(levels[-1].cells):
        kept = pa.concat_tables([kept, keep_long_contexts(texts, levels[-1], least, s).cast(kept.schema)])
    return kept


def _size(context: np.ndarray) -> np.ndarray:
    return context >> TAG


def _last(context: np.ndarray, k: np.ndarray | int) -> np.ndarray:
    """The last k bytes of each context, as a context."""
    return context & ((1 << 8 * k) - 1) | k << TAG


def _without_last(context: np.ndarray) -> np.ndarray:
    k = _size(context) - 1
    return (context & (1 << TAG) - 1) >> 8 | k << TAG


def _find(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Each value's place in the sorted array ``among``, -1 where it is missing."""
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[at] == values, at, -1)


def _longest(wanted: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The place in ``among`` of each context's longest suffix there."""
    found = _find(wanted, among)
    while len(left := np.flatnonzero(found < 0)):
        wanted = wanted.copy()
        wanted[left] = _last(wanted[left], _size(wanted[left]) - 1)
        found[left] = _find(wanted[left], among)
    return found


def _automaton(kept: pa.Table, s: TreeSettings) -> Automaton:
    """The automaton of the kept contexts."""
    kept = kept.sort_by("context")
    contexts, totals = kept["context"].to_numpy(), kept["total"].to_numpy()
    count = pc.binary_length(kept["next"]).to_numpy()
    following, p = (np.frombuffer(b"".join(c.as_buffer() for c in kept[name]), kind) for name, kind in (("next", np.uint8), ("p", np.float32)))
    del kept

    # Beginnings of kept contexts are states too, or the automaton would forget them half way.
    states = grown = contexts
    while len(grown := np.unique(_without_last(grown[_size(grown) > 0]))):
        states = np.union1d(states, grown)
    number = _find(contexts, states)
    shorter = np.zeros(len(states), np.int64)
    shorter[1:] = _longest(_last(states[1:], _size(states[1:]) - 1), states)
    backoff = np.zeros(len(states))
    backoff[number] = np.log10(s.smoothing / (totals + s.smoothing))

    keys = np.repeat(number, count)  # ascending, as all keys here
    keys <<= 8
    keys |= following
    # A state that is no kept context needs cells only where a longer state follows.
    bridge, byte = _find(_without_last(states[1:]), states), states[1:] & 255
    use = ~np.isin(bridge, number)
    bridge, byte = bridge[use], byte[use]
    bridge_p = p[np.searchsorted(keys, number[_longest(states[bridge], contexts)] << 8 | byte)]
    bridge = bridge << 8 | byte
    at = np.searchsorted(keys, bridge)
    keys, p = np.insert(keys, at, bridge), np.log10(np.insert(p, at, bridge_p))
    seen, step = np.zeros(4 * len(states), np.uint64), np.empty(len(keys), np.int32)
    for at in range(0, len(keys), 1 << 18):  # a few cells at a time, for the sake of memory
        cell = keys[at : at + (1 << 18)]
        np.bitwise_or.at(seen, cell >> 6, np.uint64(1) << (cell & 63).astype(np.uint64))
        context = states[cell >> 8]
        deeper = np.minimum(_size(context) + 1, s.depth)
        after = ((context & (1 << 8 * (s.depth - 1)) - 1) << 8 | cell & 255) & (1 << 8 * deeper) - 1 | deeper << TAG
        step[at : at + (1 << 18)] = _longest(after, states)
    count = np.bitwise_count(seen).astype(np.int64)
    return Automaton(seen, (np.cumsum(count) - count).astype(np.int32), p, step, shorter.astype(np.int32), backoff.astype(np.float32), s.depth)


def score_texts(docs: DataFrame, training: Column, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    ``training`` tells which rows to learn from. base_score is the sum over
    tokens of log10((c + a) / (N + a (V + 1))), c being the token's count, N the
    count of all tokens, V of different ones, in the training rows.
    """
    s = settings
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where(training)
    words = count_words(texts).checkpoint()
    different, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    below = log10(total + s.word_smoothing * (different + 1))
    # Each word is followed by one byte, a space or the end.
    positions = words.where(F.col("word") != F.lit(END)).agg(F.sum(F.col("n") * (F.octet_length("word") + 1))).first()[0] or 0
    tree = grow_tree(texts, positions, s)
    frequent = most_frequent(words.where(F.octet_length("word") <= 64), "n", s.frequent_words).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((frequent, tree))
    del tree
    kinds = pa.schema([
        ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("sum", pa.float64()), ("score", pa.float64()),
        ("rare", pa.list_(pa.binary())),
    ])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, tree = shared.value
        worth = {w: log10(n + s.word_smoothing) for w, n in zip(*(c.to_pylist() for c in frequent.columns), strict=True)}
        for batch in batches:
            texts, rows = [], []
            for text in utf8_rows(batch.column(1)):
                words = fold(text)
                texts.append(b" ".join(words))
                tokens = [*words, END]
                found = list(map(worth.get, tokens))
                rare = []
                if None in found:
                    rare = [t for t, w in zip(tokens, found, strict=True) if w is None]
                    found = [w for w in found if w is not None]
                rows.append((len(tokens), len(found), sum(found), rare))
            n, known, sums, rare = zip(*rows, strict=True) if rows else ((),) * 4
            columns = [batch.column(0), n, known, sums, tree.scores(texts), rare]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, kinds.types, strict=True)], schema=kinds)

    scored = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, n_tokens bigint, n_known bigint, sum double, score double, rare array<binary>")
    # The checkpoint fixes the rows, so that their numbers can be joined on.
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + s.word_smoothing)).alias("worth")
    )
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("sum") + F.coalesce("worth", F.lit(0.0)) - F.col("n_tokens") * below).alias("base_score"), "score",
    )
