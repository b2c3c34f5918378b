"""The corpus operators against brute-force results on small tables; all texts here are made up for the tests."""

import base64
import hashlib
import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from searchcredit.llm import chat, decontaminate, mixing, ngram_svm, pii, quality_rules, simhash, substring, suffix_tree, warc

WORDS = "tree lamp river stone the of and cloud paper green mill song road far near wind".split()


def prose(rnd, n):
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "", "s", "ing"]) for _ in range(n))


def texts():
    rnd = random.Random(7)
    shared = prose(rnd, 60)
    rows = [prose(rnd, rnd.randint(1, 120)) for _ in range(40)]
    rows += [f"{prose(rnd, 12)} {shared}\n{prose(rnd, 9)}" for _ in range(8)]
    rows += [rows[3], rows[3], rows[5] + " end", None, "", " \n\t ", "Ünï côde x", "a " * 90, prose(rnd, 4000)]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark):
    rows = texts()
    # An odd row: no id, and a text that others have.
    return spark.createDataFrame([*rows, (None, rows[3][1])], "doc_id bigint, text string").withColumn("kept", F.lit("own")).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_repeated_passages_go_and_the_rest_stays(docs, empty):
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    seen = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = []
    for i, w in rows:
        gone = {k for s in range(len(w) - 34) if seen[tuple(w[s : s + 35])] > 1 for k in range(s, s + 35)}
        want.append((str(i), len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    got = [(str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in substring.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want)
    assert substring.remove_repeats(empty).count() == 0


def test_a_short_phrase_of_many_texts_does_not_gather_them_in_one_bucket(spark):
    rnd = random.Random(3)
    word = lambda: f"{rnd.choice(WORDS)}{rnd.randrange(10**6)}"
    phrase = [f"shared{k}" for k in range(20)]
    lists = [[word() for _ in range(40)] + phrase + [word() for _ in range(40)] for _ in range(1500)]
    lists += [lists[0][5:90], lists[1][20:56], lists[2]]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(lists)], "doc_id bigint, text string")
    crowded = substring.crowded_minimisers(rows.withColumn("row", F.xxhash64("doc_id", "text")), 35, 320)
    met = Counter(s for w in lists for s in substring.super_kmers([x.encode() for x in w], 35, crowded)[1].tolist())
    assert max(met.values()) < 320
    seen = Counter(tuple(w[i : i + 35]) for w in lists for i in range(len(w) - 34))
    want = {i: len({k for s in range(len(w) - 34) if seen[tuple(w[s : s + 35])] > 1 for k in range(s, s + 35)}) for i, w in enumerate(lists)}
    assert {r.doc_id: r.n_removed for r in substring.remove_repeats(rows, 35, 320).collect()} == want
    assert sum(want.values()) == 2 * (85 + 36 + 100)


def test_near_duplicate_groups_match_all_pairs(docs, empty):
    def mark(text):
        w = (text or "").encode().lower().split()
        h = [xxhash.xxh64(b" ".join(w[i : i + 3]), seed=42).intdigest() for i in range(max(len(w) - 2, min(len(w), 1)))]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    rows = [(r.doc_id, mark(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (rows[a][1] ^ rows[b][1]).bit_count() <= 2:
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: min(i for (i, _), k in zip(rows, group, strict=True) if k == g and i is not None) for g in set(group)}
    want = sorted((str(i), m, first[g]) for (i, m), g in zip(rows, group, strict=True))
    got = sorted((str(r.doc_id), r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == want
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_one_of_each(docs).columns == docs.columns


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_close_fingerprints_lose_no_pair(spark, distance):
    rnd = random.Random(distance)
    prints = {0, 2**64 - 1}
    while len(prints) < 120:
        base = rnd.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 6))) for _ in range(5)}
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    pairs = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp bigint"), distance).collect()
    want = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) % 2**64).bit_count() <= distance}
    assert {frozenset(p) for p in pairs} == want


def test_benchmark_windows_match_a_plain_search(spark, docs, empty):
    own = {r.doc_id: decontaminate.folded_words((r.text or "").encode()) for r in docs.where("doc_id is not null").collect()}
    long = b" ".join(own[2 + max(range(30), key=lambda i: len(own[i + 2]))][:14]).decode()
    items = [(1, long), (1, long), (2, "River"), (3, None), (4, "no such words at all"), (None, "lamp stone")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    windows = decontaminate.windows_of([(None if i is None else str(i), t) for i, t in items], 10)
    for block in (10**6, 40):
        got = {r.doc.doc_id: r.found for r in decontaminate.find_benchmark(docs, bench, 10, block).collect()}
        for i, w in own.items():
            hits, names = set(), set()
            for window, of in windows.items():
                for s in range(len(w) - len(window) + 1):
                    if tuple(w[s : s + len(window)]) == window:
                        hits |= set(range(s, s + len(window)))
                        names |= of
            assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hits), sorted(names))
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == docs.count()
    assert decontaminate.find_benchmark(empty, bench).count() == 0


def test_rule_statistics_and_verdicts(spark, docs, empty):
    for text in [t for _, t in texts()]:
        w = (text or "").encode().split()
        five = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {k for i in range(len(w) - 4) if five[tuple(w[i : i + 5])] > 1 for k in range(i, i + 5)}
        assert quality_rules.text_counts(text.encode() if text else None)[4] == len(covered)
    rnd = random.Random(1)
    rows = [(i, prose(rnd, 60) if i % 9 else "*** ".join(WORDS), int(i % 9 > 0)) for i in range(600)]
    known = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good(known.drop("quality"), known.select("doc_id", "quality")).collect()}
    assert kept == {i for i, _, good in rows if good}
    labels = known.select("doc_id", "quality")
    assert quality_rules.keep_good(docs, labels.limit(0)).columns == docs.columns
    assert quality_rules.keep_good(empty, labels).count() == 0


def test_forest_rejects_repeated_lines_and_unbroken_strings(spark):
    rnd = random.Random(5)
    word = lambda: rnd.choice(WORDS) + rnd.choice("abcdefghijklmnopqrstuvwxyz")
    lines = lambda n: [" ".join(word() for _ in range(8)) for _ in range(n)]
    odd = {
        0: lambda: lines(20) + ["read more"] * 12,  # under the fixed rule: a seventh of the words repeat
        1: lambda: lines(5) + ["x" * 3000],
        2: lambda: [*lines(12), "### $$$ %%% " * 2, *lines(12)],
    }
    rows = [(i, "\n".join(odd[i // 20 % 3]() if i % 20 == 0 else lines(25)), int(i % 20 > 0)) for i in range(1200)]
    known = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    stats = quality_rules.statistics(known)
    forest = quality_rules.fit(stats, known.select("doc_id", "quality"))
    got = quality_rules.with_verdicts(stats, forest).collect()
    assert not any(r.base_failed for r in got)
    assert {r.doc_id for r in got if r.kept} == {i for i, _, good in rows if good}


def test_classifier_and_mix_on_unseen_rows(spark, empty):
    rnd = random.Random(2)
    kinds = {"calm": "", "loud": "!!", "odd": "$$"}
    rows = [(i, prose(rnd, 30).replace(" ", list(kinds.values())[i % 3] + " "), list(kinds)[i % 3]) for i in range(900)]
    known = spark.createDataFrame(rows, "doc_id bigint, text string, domain string")
    loud = known.select("doc_id", (F.col("domain") == "loud").cast("int").alias("class"))
    models = ngram_svm.fit(known, loud.where("doc_id < 600"), 2)
    scored = known.where("doc_id >= 600").select("domain", ngram_svm.probabilities(models, "text")[1].alias("p")).collect()
    assert np.mean([(r.p > 0.5) == (r.domain == "loud") for r in scored]) > 0.98
    targets = {"calm": 0.5, "loud": 0.3, "odd": 0.2}
    rated, _, _, names = mixing.mix(known, known.select("doc_id", "domain"), targets)
    got = np.sum([np.array(r.posterior) * r.rate * r.tokens for r in rated.collect()], 0)
    assert np.allclose(got / sum(r.tokens for r in rated.collect()), [targets[n] for n in names], atol=0.01)
    rare = known.where("domain <> 'odd' or doc_id < 12")  # four documents cannot fill a fifth of the mix
    rates = mixing.mix(rare, rare.select("doc_id", "domain"), targets, 4.0)[0].join(rare, "doc_id").groupBy("domain").agg(F.min("rate"), F.max("rate")).collect()
    assert all(0.5 < low and high <= 4 for _, low, high in rates)
    assert mixing.draw_mix(known.select("doc_id", "text"), known.select("doc_id", "domain").limit(0), targets).count() == 900
    assert mixing.draw_mix(empty, known.select("doc_id", "domain"), targets).count() == 0


def test_word_scores_are_exact_and_the_tree_follows_longest_suffixes(docs, empty):
    settings = suffix_tree.TreeSettings(frequent_words=12, contexts=1_000)
    train = F.coalesce(F.col("doc_id") % 4 != 0, F.lit(False))
    tokens = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    seen = Counter(w for r in docs.where(train).collect() for w in tokens(r.text))
    n, v = seen.total(), len(seen)
    want = sorted((len(tokens(r.text)), sum(w in seen for w in tokens(r.text)), round(sum(log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens(r.text)), 6)) for r in docs.collect())
    got = suffix_tree.score_texts(docs, train, settings).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert all(r.train_tokens == n and r.score < 0 for r in got)
    assert suffix_tree.score_texts(empty, train, settings).count() == 0


@pytest.mark.parametrize("contexts", [10, 1_000, 500_000])
def test_suffix_tree_scores_match_a_plain_tree(docs, contexts):
    settings = suffix_tree.TreeSettings(contexts=contexts)
    depth, smoothing = settings.depth, settings.smoothing
    fold = lambda t: b" ".join((t or "").encode().lower().split())
    follow, total = {}, 0
    for r in docs.collect():
        line = b"\x01" * depth + fold(r.text) + b"\n"
        for i in range(depth, len(line)):
            total += 1
            for k in range(depth + 1):
                follow.setdefault(line[i - k : i], Counter())[line[i]] += 1
    others = [b for b in range(256) if b != 1]
    kept = {b"": np.array([(follow[b""][b] + smoothing / 255) / (total + smoothing) for b in others])}
    longest = lambda c: next(c[i:] for i in range(len(c) + 1) if c[i:] in kept)
    for c in sorted(follow, key=len)[1:]:
        n = follow[c].total()
        if n >= suffix_tree.least_count(total, settings):
            before = kept[longest(c)]
            p = (np.array([follow[c][b] for b in others]) + smoothing * before) / (n + smoothing)
            if n * (p * np.log(p / before)).sum() >= settings.min_gain:
                kept[c] = p
    assert (max(map(len, kept)) == depth or contexts == 10) and all(p.sum() == pytest.approx(1) for p in kept.values())

    tree = suffix_tree.grow_tree(docs, total, settings)
    # The last of these is longer than a segment; the others hold bytes and contexts that were never seen.
    asked = [b"", b"zebra ~ qq", b"the river \xff\x80 the", b"stone", fold(texts()[-1][1])]
    for text, score in zip(asked, tree.scores(asked), strict=True):
        line = b"\x01" * depth + text + b"\n"
        want = sum(log10(kept[longest(line[i - depth : i])][others.index(line[i])]) for i in range(depth, len(line)))
        assert score == pytest.approx(want, rel=1e-5)


def test_suffix_tree_grows_with_the_corpus():
    sizes = [10.0**k for k in range(7, 15)]
    tested = [n / suffix_tree.least_count(n, suffix_tree.TreeSettings()) for n in sizes]
    assert all(1.5 < b / a < 2 for a, b in zip(tested, tested[1:], strict=False))


def test_personal_data_is_found_and_masked(spark, docs, empty):
    # Made-up addresses, numbers and keys.
    text = "Mail É a.b@x.example.org or +1 (555) 010-0199, 10.0.0.255, 999.1.1.1, 4111 1111 1111 1111."
    kinds = [(pii.KINDS[k], text[a:b]) for k, a, b in pii.exact_spans(text)]
    assert kinds == [("email", "a.b@x.example.org"), ("phone", "+1 (555) 010-0199"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert pii.exact_spans("1" * 200_000 + "a" * 200_000) == []
    rnd = random.Random(4)
    key = lambda: "".join(rnd.choice("0123456789abcdef") for _ in range(40))
    rows = [(i, f'{prose(rnd, 8)} token = "{key()}" {prose(rnd, 3)} version {i % 9}.{i % 5}') for i in range(200)]
    found = pii.mask_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert all('token = "[SECRET]"' in r.text and "version " + r.text.split()[-1] in r.text for r in found)
    assert pii.find_personal_data(docs).count() == docs.count()
    assert pii.mask_personal_data(empty).count() == 0


def test_exact_kinds_follow_their_plain_patterns():
    """Against the patterns applied as they stand, on random text that is made up for the test."""
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+(?:\.[0-9]+){3}", r"[0-9](?:[\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]

    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    valid = [
        lambda m: True, lambda m: all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m.split(".")),
        lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m)), lambda m: 9 <= len(digits(m)) <= 15,
    ]
    rnd = random.Random(8)
    rows = ["".join(rnd.choice("0123456789012.. -+()@a") for _ in range(rnd.randint(1, 80))) for _ in range(20_000)]
    rows += ["0" * 5000 + ".1.1.1", "9" * 5000 + ".1.1.1", "1.1.1." + "0" * 5000]
    for text in rows:
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid[k](m.group()))
        assert [(a, k, b) for k, a, b in pii.exact_spans(text)] == want, text[:100]


def test_only_longest_conversations_are_rendered(spark):
    talk = [("user", "hi"), ("assistant", None), ("user", "bye <|im_end|>"), (None, "x")]
    rows = [(c, t, *talk[t]) for c, n in ((5, 4), (1, 2), (2, 3), (9, 4)) for t in range(n)]
    rows += [(7, 0, "user", "other"), (7, 0, "user", "other"), (None, 0, "user", "lost")]
    schema = "conv_id bigint, turn bigint, role string, text string"
    for part_turns in (1000, 3):
        got = chat.format_chats(spark.createDataFrame(rows, schema).repartition(4), part_turns).orderBy("conv_id", "part").collect()
        assert {(r.conv_id, r.turns, r.copies) for r in got} == {(5, 4, 2), (7, 1, 1)}
        whole = "".join(r.text for r in got if r.conv_id == 5)
        assert whole.count("<|im_end|>") == 4 and whole.endswith("<|im_start|>unknown\nx<|im_end|>\n")
    assert chat.format_chats(spark.createDataFrame([], schema)).count() == 0


def test_archives_round_trip_and_do_not_depend_on_partitions(spark, tmp_path):
    rows = [(i, f"http://site.example/{i}", f"<p>{i % 7}</p>" * (i % 7 * 50)) for i in range(60)] + [(90, None, None), (None, "u", "<p>1</p>" * 50)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    names = []
    for parts in (1, 6):
        folder = str(tmp_path / f"run{parts}")
        warc.write_archives(pages.repartition(parts), folder, shard_bytes=2000)
        names.append({p.name: p.read_bytes() for p in (tmp_path / f"run{parts}").glob("*.gz")})
    assert len(names[0]) > 3 and names[0] == names[1]
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    for i, _, html in rows:
        payload = (html or "").encode()
        same = min(k for k, _, h in rows if k is not None and (h or "") == (html or ""))
        want = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if i == same else "revisit", None if i == same else same)
        assert tuple(got[i])[1:] == want
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
