"""Personal data and secrets in text, by weakly supervised labelers and a span classifier.

Four kinds have exact rules: email, ip, card and phone. Everything else that
holds a digit is a candidate for a fifth kind, secret: access keys, tokens and
the like, for which there is no exact rule and no labelled data. Four labelers
vote on every span, each for, against or not at all: its shape (patterns), known
beginnings and neighbours (a gazetteer), the words before it (context), and its
mix of characters. Expectation-maximisation over all documents' vote patterns
estimates how reliable each labeler is, and from that how likely each pattern
means a secret; a logistic classifier then learns from these soft labels to
judge spans by their own traits. Only counts of vote patterns and traits reach
the driver, which have a fixed number of values.

Defined results: null and empty texts have no spans; spans are code points, end
exclusive; spans of different exact kinds may overlap, a secret overlaps none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.sources.tables import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "secret")
EXACT = len(KINDS) - 1

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only: from within it nothing else could match.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TOKEN = re.compile(r"[A-Za-z0-9_+/=.@-]*[A-Za-z0-9_+/=@]")

_KEY_SHAPES = re.compile(r"[A-Z]{4}[A-Z0-9]{16}|[0-9a-fA-F]{32,}|[A-Za-z0-9_]{2,6}[-_][A-Za-z0-9_-]{20,}|eyJ[A-Za-z0-9_.-]{20,}")
_PLAIN_NUMBER = re.compile(r"[0-9]{1,6}(?:[.,/-][0-9]{1,4})*[A-Za-z]{0,3}")
# Beginnings of access keys that providers publish, and words that stand before numbers of no interest.
_KEY_STARTS = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "github_pat_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "eyJ")
_NUMBER_WORDS = re.compile(r"(?:version|license|licence|chapter|section|page|no|nr|by|by-nc|by-sa|cc)[\s.,:]*\Z", re.I)
_SECRET_WORDS = re.compile(r"\b(?:token|secret|password|passwd|pwd|key|apikey|auth|bearer|credential)s?\b[^\w]*\Z", re.I)


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local@domain.tld, found from each @, so that long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the kinds with exact rules, ordered by start, then kind."""
    spans = [(0, a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (q.lstrip("0") for q in m.group().split(".")))]
        for m in _CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, *m.span()))
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m.group())) <= 15]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def _other_spans(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Tokens with a digit that touch no exact span."""
    at, k = 0, 0
    taken = sorted((a, b) for _, a, b in taken)
    while digit := _DIGIT.search(text, at):
        start = digit.start()
        while start > at and _TOKEN.fullmatch(text[start - 1]):
            start -= 1
        end = _TOKEN.match(text, start).end()
        at = end
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if not any(a < end and b > start for a, b in taken[k : k + 8]):
            yield EXACT, start, end


def votes(text: str, kind: int, start: int, end: int) -> list[int]:
    """What each labeler says of a span: 2 for, 0 against, 1 nothing."""
    span, before = text[start:end], text[max(0, start - 32) : start]
    plain = _PLAIN_NUMBER.fullmatch(span)
    shape = 2 if kind < EXACT or _KEY_SHAPES.fullmatch(span) else 0 if plain else 1
    known = 2 if span.startswith(_KEY_STARTS) else 0 if _NUMBER_WORDS.search(before) else 1
    context = 2 if _SECRET_WORDS.search(before) else 0 if plain and len(span) < 6 else 1
    different = len(set(span))
    return [shape, known, context, 2 if different >= 9 else 0 if different <= 4 else 1]


def traits(text: str, start: int, end: int) -> list[int]:
    """What the classifier sees of a span, each a small number."""
    span = text[start:end]
    n = len(span)
    share = lambda test: round(4 * sum(map(test, span)) / n)
    return [
        min(n // 4, 10), share(str.isdigit), share(str.isupper), share(str.islower), min(len(set(span)) // 3, 6),
        int(any(c in span for c in "@. ()")), int(text[max(0, start - 1) : start] in ("'", '"')),
    ]


FOUND = T.ArrayType(T.StructType([
    T.StructField("kind", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("votes", T.ArrayType(T.IntegerType())), T.StructField("traits", T.ArrayType(T.IntegerType())),
]))
_FOUND = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("votes", pa.list_(pa.int32())), ("traits", pa.list_(pa.int32()))]))


def candidates(text: str | None) -> list[dict]:
    if not text:
        return []
    spans = exact_spans(text)
    spans += _other_spans(text, spans)
    return [
        {"kind": k, "start": a, "end": b, "votes": votes(text, k, a, b), "traits": traits(text, a, b)}
        for k, a, b in sorted(spans, key=lambda s: (s[1], s[0]))
    ]


@F.arrow_udf(FOUND)
def candidate_column(text: pa.Array) -> pa.Array:
    return pa.array([candidates(t) for t in text.to_pylist()], _FOUND)


def estimate_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that each vote pattern means personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth; the start is the share of votes for.
    """
    p = np.clip(patterns.mean(1) / 2, 0.05, 0.95)
    for _ in range(rounds):
        sides = []
        for w in (counts * (1 - p), counts * p):
            says = np.stack([np.bincount(v, w, 3) for v in patterns.T]) + 0.5
            says /= says.sum(1, keepdims=True)
            sides.append(np.log(w.sum() + 1) + sum(np.log(says[j][patterns[:, j]]) for j in range(patterns.shape[1])))
        new = 1 / (1 + np.exp(np.clip(sides[0] - sides[1], -50, 50)))
        if np.abs(new - p).max() < 1e-9:
            break
        p = new
    return p


def _inputs(rows: np.ndarray) -> np.ndarray:
    scale = np.array([10, 4, 4, 4, 6, 1, 1])
    x = rows / scale
    return np.concatenate([np.ones((len(x), 1)), x, x**2], 1)


def fit_classifier(found: DataFrame) -> np.ndarray:
    """Weights of a logistic model of span traits, learned from the votes on all spans; ``found`` has the candidate column."""
    spans = found.select(F.inline("found"))
    seen = spans.groupBy("votes", "traits").count().toArrow()
    if not seen.num_rows:
        return np.zeros(15)
    n = seen["count"].to_numpy().astype(float)
    patterns, which = np.unique(np.array(seen["votes"].to_pylist()), axis=0, return_inverse=True)
    truth = estimate_reliability(patterns, np.bincount(which, n))[which]
    x, w = _inputs(np.array(seen["traits"].to_pylist())), np.zeros(15)
    for _ in range(100):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (n * q * (1 - q))[:, None]).T @ x + np.eye(15), x.T @ (n * (q - truth)) + w)
        w -= np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return w


def _accepted(found: list[dict] | None, weights: np.ndarray) -> list[tuple[int, int, int]]:
    found = found or []
    if not any(s["kind"] == EXACT for s in found):
        return [(s["kind"], s["start"], s["end"]) for s in found]
    sure = _inputs(np.array([s["traits"] for s in found])) @ weights > 0
    return [(s["kind"], s["start"], s["end"]) for s, ok in zip(found, sure, strict=True) if ok or s["kind"] < EXACT]


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def span_column(weights: np.ndarray, found: str | Column) -> Column:
    """Accepted spans (kind, start, end) of a candidate column, ordered by start, then kind."""

    @F.arrow_udf(SPANS)
    def spans(found: pa.Array) -> pa.Array:
        rows = [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in _accepted(f, weights)] for f in found.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return spans(found)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every row of ``docs``."""
    ensure_checkpoint_dir(docs.sparkSession)
    found = docs.select("doc_id", candidate_column("text").alias("found")).checkpoint()
    return found.select("doc_id", span_column(fit_classifier(found), "found").alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in its text replaced by its kind in brackets; overlapping spans become one."""
    weights = fit_classifier(docs.select(candidate_column("text").alias("found")))

    @F.arrow_udf(T.StringType())
    def masked(text: pa.Array) -> pa.Array:
        out = []
        for t in text.to_pylist():
            parts, at = [], 0
            for kind, a, b in _accepted(candidates(t), weights):
                if a >= at:
                    parts += [t[at:a], f"[{KINDS[kind].upper()}]"]
                at = max(at, b)
            out.append("".join([*parts, t[at:]]) if parts else t)
        return pa.array(out, pa.string())

    return docs.withColumn("text", masked("text"))
