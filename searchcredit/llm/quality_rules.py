"""Quality rules with an isolation forest over the statistics the rules read.

Fixed rules reject texts that are too short or that repeat themselves. What
they let through is scored by an isolation forest: trees of random splits, each
grown on a small random sample of all documents, set apart unusual documents
after few splits. The mean path length gives a score between 0 and 1, and the
score above which a document is rejected is the one that best separates the
labelled rows while it costs at most a set share of the good ones.

Defined results: a null or empty text has no words and fails the base rules;
documents with equal texts get equal verdicts; labels that are null or belong to
no document are ignored; without labelled rows of both kinds, or with no
documents, only the fixed rules reject.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.llm.text import WHITE, utf8_rows, word_ids
from searchcredit.sources.tables import ensure_checkpoint_dir

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# What ordinary texts have at most; the forest sees only what goes beyond it.
SENTENCE_CASE = 0.2  # capitals per word, from sentences and names
REPEATED_LINES = 0.15  # share of the lines, from headings and list items
REPEATED_WORDS = 0.1  # share of the words, from set phrases
WORD_LENGTH = 6  # mean characters
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_capitals", "n_lines",
)
STATS_TYPE = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])
WINDOW = 5


@dataclass(frozen=True)
class ForestSettings:
    """trees x sample rows are drawn from all documents to grow the forest; max_good_loss bounds the good rows lost."""

    trees: int = 128
    sample: int = 64
    seed: int = 17
    max_good_loss: float = 0.005
    bins: int = 2000
    min_words: int = 10
    max_repeat_percent: int = 20


@dataclass
class Forest:
    """Trees as arrays: inner nodes have a feature and a cut; leaves have the path length they stand for."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    length: np.ndarray
    depth: int
    norm: float
    threshold: float = field(default=2.0)

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for t in range(len(self.feature)):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                f = self.feature[t, node]
                right = x[rows, np.maximum(f, 0)] >= self.cut[t, node]
                node = np.where(f < 0, node, self.child[t, node] + right)
            total += self.length[t, node]
        return np.exp2(-total / max(len(self.feature), 1) / self.norm)


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words inside windows of ``width`` words that occur at least twice in the text, exactly."""
    if len(words) <= width:
        return 0
    ids, distinct = word_ids(words)
    if distinct == len(words):
        return 0
    code, size = ids[: len(ids) - width + 1], distinct
    for k in range(1, width):
        if size * distinct >= 2**62:  # renumber, so that codes stay exact
            kinds, code = np.unique(code, return_inverse=True)
            size = len(kinds)
        code = code * distinct + ids[k : len(ids) - width + 1 + k]
        size *= distinct
    ordered = np.sort(code)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.searchsorted(twice, code)
    starts = twice[np.minimum(at, len(twice) - 1)] == code
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k : k + len(starts)] |= starts
    return int(covered.sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one UTF-8 text."""
    if not text:
        return (0,) * len(COUNTS)
    words = text.split()
    solid = text.translate(None, WHITE)
    lines = [x for x in text.split(b"\n") if x.strip()]
    without = lambda some: len(solid) - len(solid.translate(None, some))
    return (
        len(words), len(solid.decode("utf-8", "replace")), without(SYMBOLS), len(lines) - len(set(lines)),
        repeated_words(words), without(CAPITALS), len(lines),
    )


@F.arrow_udf(STATS_TYPE)
def rule_counts(text: pa.Array) -> pa.Array:
    """Column of rule statistics for a text column."""
    rows = np.array([text_counts(t) for t in utf8_rows(text)], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(COUNTS))], names=list(COUNTS))


def features(n: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest splits on, a column each.

    Symbols per word; capitals beyond sentence case per character; the shares of
    repeated lines and of repeated words, and the logarithm of the mean word length,
    each as far as it is beyond the ordinary. All are damped by a constant so that a
    short text's few characters weigh little.
    """
    symbols = np.minimum(n["n_symbols"] / (n["n_words"] + 20), 1)
    capitals = np.maximum(n["n_capitals"] - SENTENCE_CASE * n["n_words"], 0) / (n["word_chars"] + 100)
    lines = np.maximum(n["n_dup_lines"] / (n["n_lines"] + 5) - REPEATED_LINES, 0)
    repeats = np.maximum(n["n_repeat_words"] / (n["n_words"] + 20) - REPEATED_WORDS, 0)
    length = np.log(np.maximum((n["word_chars"] + 100) / (n["n_words"] + 20) / WORD_LENGTH, 1))
    return np.stack([symbols, capitals, lines, repeats, length], 1)


def _columns(stats: pa.Array) -> dict[str, np.ndarray]:
    return {c: stats.field(c).to_numpy(zero_copy_only=False) for c in COUNTS}


def _mean_length(n: int) -> float:
    """Mean path length of an unsuccessful search among ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow(x: np.ndarray, s: ForestSettings) -> Forest:
    """A forest over random samples of the rows of ``x``, already in random order."""
    rng = np.random.default_rng(s.seed)
    size = min(s.sample, len(x))
    depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
    nodes = 2 ** (depth + 1)
    feature, child = np.full((s.trees, nodes), -1), np.zeros((s.trees, nodes), np.int64)
    cut, length = np.zeros((s.trees, nodes)), np.zeros((s.trees, nodes))
    for t in range(s.trees):
        own = x[(np.arange(size) + t * size) % len(x)]
        free, todo = 1, [(0, own, 0)]
        while todo:
            node, rows, level = todo.pop()
            spread = np.flatnonzero(rows.max(0) > rows.min(0)) if len(rows) > 1 else []
            if level == depth or not len(spread):
                length[t, node] = level + _mean_length(len(rows))
                continue
            f = rng.choice(spread)
            at = rng.uniform(rows[:, f].min(), rows[:, f].max())
            at = at if at > rows[:, f].min() else rows[:, f].max()
            feature[t, node], cut[t, node], child[t, node] = f, at, free
            right = rows[:, f] >= at
            todo += [(free, rows[~right], level + 1), (free + 1, rows[right], level + 1)]
            free += 2
    return Forest(feature, cut, child, length, depth, max(_mean_length(size), 1e-9))


def base_failed(stats: Column, s: ForestSettings) -> Column:
    """The fixed rules: too few words, or too many of them in repeated windows."""
    n = stats["n_words"]
    return (n < s.min_words) | (100 * stats["n_repeat_words"] > s.max_repeat_percent * n)


def score_column(forest: Forest, stats: Column) -> Column:
    @F.arrow_udf("double")
    def score(stats: pa.Array) -> pa.Array:
        return pa.array(forest.scores(features(_columns(stats))))

    return score(stats)


def fit(stats: DataFrame, labels: DataFrame, settings: ForestSettings = ForestSettings()) -> Forest:
    """Grow the forest and set its threshold.

    ``stats`` has (doc_id, stats) of all documents, ``labels`` (doc_id, quality).
    Documents that fail the fixed rules take no part. Only the forest's sample
    and a histogram of scores reach the driver.
    """
    s = settings
    passed = stats.where(~base_failed(F.col("stats"), s))
    drawn = passed.orderBy(F.xxhash64("doc_id", F.lit(s.seed)), "doc_id").limit(s.trees * s.sample).select("stats.*").toArrow()
    if not drawn.num_rows:
        return grow(np.zeros((1, 5)), s)
    x = features({c: drawn[c].to_numpy() for c in COUNTS})
    forest = grow(x[np.random.default_rng(s.seed).permutation(len(x))], s)
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    bin_of = F.least(F.floor(score_column(forest, F.col("stats")) * s.bins), F.lit(s.bins - 1)).cast("int")
    counted = passed.join(known, "doc_id").groupBy(bin_of.alias("bin"), (F.col("quality") > 0).alias("good")).count().collect()
    seen = np.zeros((2, s.bins + 1))
    for r in counted:
        seen[int(r["good"]), r["bin"]] += r["count"]
    above = seen[:, ::-1].cumsum(1)[:, ::-1]  # labelled rows in this bin or a higher one
    if above[0, 0] and above[1, 0]:
        gain = above[0] / above[0, 0] - above[1] / above[1, 0]
        gain[above[1] > s.max_good_loss * above[1, 0]] = -1
        forest.threshold = float(np.argmax(gain) / s.bins)
    return forest


def statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) of every document, computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select("doc_id", rule_counts("text").alias("stats")).checkpoint()


def with_verdicts(stats: DataFrame, forest: Forest, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """``stats`` (a struct column of that name) with base_failed, anomaly and kept."""
    failed = base_failed(F.col("stats"), settings)
    return stats.withColumns({"base_failed": failed, "anomaly": score_column(forest, F.col("stats"))}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") < forest.threshold)
    )


def keep_good(docs: DataFrame, labels: DataFrame, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """The rows of ``docs`` that pass the fixed rules and the forest, with their columns unchanged."""
    forest = fit(statistics(docs), labels, settings)
    judged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), rule_counts("text").alias("stats"))
    return with_verdicts(judged, forest, settings).where("kept").select("doc.*")
