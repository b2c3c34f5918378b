"""The columns that the corpus jobs return, against plain versions on small tables; all texts are made up for the test."""

import hashlib
import random
import zlib
from collections import Counter

import pytest
import xxhash

from searchcredit.llm import jobs

WORDS = "tree lamp river stone the of and cloud paper green mill song road far near wind".split()


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    prose = lambda n: " ".join(rnd.choice(WORDS) for _ in range(n))
    shared = prose(50)
    texts = [prose(rnd.randint(1, 90)) for _ in range(20)] + [f"{prose(9)} {shared}\n{prose(7)}" for _ in range(4)]
    return list(enumerate([*texts, texts[2], None, "", " \t\n", "Ünï Code", "a " * 80]))


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{path}/documents.parquet")
    return path


def words(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_digest_of_the_words_left_after_removing_repeats(spark, rows, folder):
    seen = Counter(tuple(words(t)[i : i + 35]) for _, t in rows for i in range(len(words(t)) - 34))
    want = set()
    for doc_id, text in rows:
        w = words(text)
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        want.add((doc_id, len(w), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    got = jobs.unrepeated_text(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_fingerprints_are_sixteen_hex_digits_and_groups_have_their_smallest_id(spark, rows, folder):
    prints = {}
    for doc_id, text in rows:
        w = [x.encode().lower().decode() for x in words(text)]
        shingles = [" ".join(w[i : i + 3]) for i in range(max(len(w) - 2, min(len(w), 1)))]
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    got = jobs.near_duplicate_groups(spark, folder).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_held_out_texts_are_not_learned_from(spark, rows, folder):
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows}
    got = jobs.text_likelihoods(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in got} == held_out
    assert {r.train_tokens for r in got} == {sum(len(words(t)) + 1 for i, t in rows if not held_out[i])}
