"""Token alignment against a search over all token pairs; all texts here are made up for the tests."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from searchcredit.llm import align

TEXTS = [
    "The lamplighter's unhurried walk", "  two  spaces\n\nand lines \t", "déjà vu — naïve façade 中文 текст 🙂🙂", "", None, "x",
    "an odd ▁ mark that one tokenizer reads as a space", "a<|endoftext|>b </s> <s> <0x41>", "\x00\x01 control", "1234567890 " * 40,
    "aaaa" * 700, "The lamplighter's unhurried walk", "unhurried " * 300, " " * 200,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def spans(tokens):
    out, at = [], 0
    for i, text in tokens:
        out.append((i, at, at + len(text)))
        at += len(text)
    return out


def brute_force(text, first, second):
    """Groups as text, and every overlapping pair of tokens."""
    if not text:
        return "", [], [], []
    encoded = first.encode(" " + text, add_special_tokens=False)
    a = spans(zip(encoded.ids, encoded.tokens, strict=True))  # one letter a byte
    pieces = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
    if b"".join(p for _, p in pieces) != (" " + text).encode():
        return "", [], [], []
    b = spans(pieces)
    groups, start = [], 0
    for end in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
        start = end
    return ";".join(groups), a, b, [(i, j) for i, s, e in a for j, t, u in b if s < u and t < e]


def test_groups_links_and_counts_match_all_pairs(spark, files):
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    want = [brute_force(t, first, second) for t in TEXTS]
    texts = Counter(pair for *_, links in want for pair in set(links))
    most = Counter()
    for (a, _), n in texts.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").withColumn("groups", F.lit("own")).repartition(3)
    aligned = align.align_texts(docs, align.TokenizerPair.from_files(*files)).checkpoint()
    for frequent in (1_000_000, 20):  # looked up in the tasks, and mostly joined
        found = {r.doc_id: r for r in align.weigh_links(aligned, frequent).collect()}
        for i, (groups, a, b, links) in enumerate(want):
            row = found[i]
            assert (row.groups, row.n_a, row.n_b, row.n_links) == (groups, len(a), len(b), len(links)), TEXTS[i]
            assert row.n_groups == (groups.count(";") + 1 if groups else 0)
            assert row.n_best == sum(texts[p] == most[p[0]] for p in links)
            assert row.count_sum == sum(texts[p] for p in links)
    assert found[6].n_a == 0 and found[7].n_a > 0


def test_runs_are_skipped_to_where_they_end():
    rnd = random.Random(1)
    for _ in range(3000):
        n, rare = rnd.randint(1, 90), rnd.choice([0.01, 0.2, 0.7])
        a = [k for k in range(n) if rnd.random() > rare] + [n]
        b = [k for k in range(n) if rnd.random() > rare * rnd.random()] + [n]
        want, i, j = [], 0, 0
        for end in sorted(set(a) & set(b)):
            p, q = a.index(end) + 1, b.index(end) + 1
            if (p - i, q - j) != (1, 1):
                want.append((i, p, j, q))
            i, j = p, q
        assert [g for g in align.irregular_groups(a, b) if (g[1] - g[0], g[3] - g[2]) != (1, 1)] == want


def test_no_texts(spark, files):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert align.weigh_links(align.align_texts(none, align.TokenizerPair.from_files(*files)).checkpoint()).count() == 0
