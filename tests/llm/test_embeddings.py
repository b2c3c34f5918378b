"""Whitening and near-duplicate embeddings against plain matrix algebra; all vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest

from searchcredit.llm import binary_codes, whiten

SCHEMA = "vec_id bigint, label int, embedding array<float>, component int"


def vectors():
    """A crowded group of near copies, pairs just above and below the bound, exact copies, and odd rows."""
    rnd = np.random.default_rng(3)
    unit = lambda v: v / np.linalg.norm(v)
    centre = unit(rnd.standard_normal(24))
    rows = [unit(centre + 0.028 * rnd.standard_normal(24)) for _ in range(150)]
    rows += [unit(rnd.standard_normal(24)) * rnd.uniform(0.5, 3) for _ in range(100)]
    for cosine in (0.981, 0.979, 0.9801, 0.9799):
        a = unit(rnd.standard_normal(24))
        b = rnd.standard_normal(24)
        rows += [a, cosine * a + math.sqrt(1 - cosine**2) * unit(b - b @ a * a)]
    rows = [r.astype(np.float32).tolist() for r in rows]
    rows += [rows[0], rows[0], rows[160], None, [0.0] * 24, [math.nan] * 24, [math.inf] + [0.0] * 23, [None] * 24, [1.0, 2.0], []]
    table = [(i, i % 2 if i > 149 else 1, r, 7) for i, r in enumerate(rows)]
    return [*table, (len(table), None, rows[0], 7), (None, 1, rows[1], 7), (3, 1, rows[3], 7)]


@pytest.fixture(scope="module")
def rows():
    return vectors()


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def usable(r):
    return r is not None and len(r) == 24 and all(c is not None and math.isfinite(c) for c in r)


@pytest.mark.parametrize("rows_per_block", [2048, 16])
def test_near_duplicate_vectors_match_all_pairs(table, rows, rows_per_block):
    ok = [usable(r[2]) and any(r[2]) and r[1] is not None for r in rows]
    x = np.array([r[2] if k else [0.0] * 24 for r, k in zip(rows, ok, strict=True)])
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-30)
    label = np.array([-1 if r[1] is None else r[1] for r in rows])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = list(range(len(rows)))
    for a, b in np.argwhere(linked):
        group = [group[b] if g == group[a] else g for g in group]
    first = {g: min((r[0] for r, k in zip(rows, group, strict=True) if k == g and r[0] is not None), default=None) for g in set(group)}
    want = sorted((str(r[0]), int(n), str(first[g])) for r, n, g in zip(rows, linked.sum(1), group, strict=True))
    found = binary_codes.near_duplicate_vectors(table, 0.98, rows_per_block).collect()
    assert sorted((str(r.vec_id), r.n_links, str(r.component_id)) for r in found) == want


def test_codes_are_balanced_and_close_vectors_share_a_segment():
    rnd = np.random.default_rng(5)
    x = binary_codes.unit_rows(rnd.standard_normal((4000, 64)) + 0.5)
    q = binary_codes.learn(x[:2000], 0.98)
    assert sum(q.segments) == 64
    bits = np.unpackbits(q.codes(x).view(np.uint8).reshape(-1, 8), axis=1).mean(0)
    assert abs(bits - 0.5).max() < 0.1
    noise = rnd.standard_normal(x.shape)
    noise -= (noise * x).sum(1, keepdims=True) * x
    other = 0.98 * x + math.sqrt(1 - 0.98**2) * binary_codes.unit_rows(noise)
    differ = q.codes(x) ^ q.codes(other)
    met = np.any([differ & np.uint64(m) == 0 for m in q.masks()], axis=0)
    assert met.mean() > 0.999


def test_whitened_values_match_an_eigendecomposition(table, rows):
    kept = [(r[0], r[2]) for r in rows if usable(r[2])]
    x = np.floor(1024 * np.array([v for _, v in kept])).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    e, v = np.linalg.eigh(centred.T @ centred / n)
    e, v = e[::-1][:8], v[:, ::-1][:, :8]
    values = np.abs(centred @ v / np.sqrt(e))
    deviation = ((n * x - sums) ** 2).sum(1)
    want = sorted((str(i), k + 1, int(d), round(float(w[k]), 6)) for (i, _), d, w in zip(kept, deviation, values, strict=True) for k in range(8))
    found = whiten.whiten_embeddings(table, 8).collect()
    got = sorted((str(r.vec_id), r.component, r.deviation, round(abs(r.whitened), 6)) for r in found)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], atol=1e-5)
    assert {r.n for r in found} == {n} and found[0].identity_error < 1e-9
    assert np.allclose([r.explained for r in found], [e[r.component - 1] / (centred**2).sum() * n for r in found], rtol=1e-9)


def test_directions_without_spread_have_no_values(spark):
    flat = spark.createDataFrame([(1, [1.0, 0.0, 2.0]), (2, [2.0, 0.0, 2.0]), (3, [4.0, 0.0, 2.0])], "vec_id bigint, embedding array<float>")
    found = {(r.vec_id, r.component): r for r in whiten.whiten_embeddings(flat).collect()}
    assert len(found) == 9 and found[1, 1].explained == pytest.approx(1)
    assert found[1, 2].whitened is None and found[3, 3].explained == pytest.approx(0)
    assert found[2, 1].identity_error < 1e-9


def test_squared_deviations_are_exact_up_to_64_bits():
    rnd = random.Random(2)
    d = np.array([[rnd.randrange(-top, top) for _ in range(5)] for top in (10, 2**30, 2**31, 2**32, 2**40)])
    exact = [sum(c * c for c in row) for row in d.tolist()]
    assert whiten._squares(d) == [v if v < 2**63 else None for v in exact]


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert binary_codes.near_duplicate_vectors(none).count() == 0
    assert whiten.whiten_embeddings(none).count() == 0
