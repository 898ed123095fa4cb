"""Operators on vectors against brute-force versions, on small rows made up for the tests."""

import math
import random

import numpy as np
import pytest

from retention.llm import topk
from retention.llm.codebooks import compress, hilbert_places, nearest, shortlist
from retention.llm.topk import build_index, search
from retention.llm.vectors import integer_vectors, widest
from retention.llm.whitening import count_above, leading_eigenpairs, whiten

TABLE = "vec_id long, embedding array<float>, label int, x string, row int, score string"


def _frame(spark, rows):
    """Vectors with other columns, some of which have the names of columns that the operators make."""
    return spark.createDataFrame([(i, v, label, "other", 3, None) for i, v, label in rows], TABLE).repartition(3)


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors with copies, a repeated id, and vectors that are null, have a hole or aren't finite."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    out = [(i, (centres[i % 6] + 0.4 * rng.normal(size=12)).astype(np.float32).tolist(), [None, 1, 2, 3][i % 4]) for i in range(900)]
    out += [(1000 + i, out[50][1], 2) for i in range(120)]
    out += [(700, out[3][1], 1), (700, out[700][1], 1), (5000, [0.5] * 7, None)]
    hole, nan, inf = ([0.1] * 5 + [v] + [0.1] * 6 for v in (None, math.nan, -math.inf))
    return out + [(2000, None, 1), (2050, hole, 2), (2100, nan, None), (2150, inf, 3)]


def _kept(rows, scale):
    good = [(i, v, label) for i, v, label in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    width = max(len(v) for v in (r[1] for r in rows) if v)
    return [(i, [math.floor(np.float64(np.float32(c)) * scale) for c in v] + [0] * (width - len(v)), label) for i, v, label in good]


@pytest.mark.parametrize("per_block, per_group", [(16_384, 1_024), (100, 7)])
def test_search_equals_brute_force(spark, rows, monkeypatch, per_block, per_group):
    monkeypatch.setattr(topk, "PER_BLOCK", per_block)
    monkeypatch.setattr(topk, "PER_GROUP", per_group)
    table = _frame(spark, rows)
    vectors = integer_vectors(table, 256, widest(table, "embedding")[1])
    got = search(build_index(vectors), vectors.where("vec_id % 10 = 0"), 5).collect()
    kept = _kept(rows, 256)
    want = set()
    for q in {i for i, _, _ in kept if i % 10 == 0}:
        query = min(v for i, v, _ in kept if i == q)
        scored = sorted((-int(np.dot(query, v)), i) for i, v, _ in kept if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got} == want
    assert [f for f in ("query_id", "rank", "vec_id", "score")] == list(got[0].asDict())


def test_search_of_few_or_no_vectors(spark):
    few = _frame(spark, [(0, [1.0, 0.0], 1), (1, [0.5, -0.5], 1), (2, [0.0, 0.0], 1), (3, [], 1)])
    vectors = integer_vectors(few, 256, 2)
    got = search(build_index(vectors), vectors.where("vec_id in (0, 2)"), 5).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got) == [
        (0, 1, 1, 32768), (0, 2, 2, 0), (0, 3, 3, 0), (2, 1, 0, 0), (2, 2, 1, 0), (2, 3, 3, 0)]
    none = vectors.where("vec_id > 10")
    assert search(build_index(none), vectors, 5).count() == 0
    assert search(build_index(vectors), none, 5).count() == 0


def test_a_search_stops_before_all_postings_are_read():
    """Members that point away from the query are left out by their bounds alone."""
    rng = np.random.default_rng(1)
    x = rng.integers(-100, 100, size=(4000, 16))
    x[:40] = 90 + rng.integers(0, 9, size=(40, 16))
    order = np.ascontiguousarray(np.argsort(-x, axis=0, kind="stable").T)
    block = topk.Block(order, np.take_along_axis(x.T, order, 1), np.arange(4000))
    scored = []
    exact = block._exact
    block._exact = lambda rows, query, k: scored.append(len(rows)) or exact(rows, query, k)
    best, scores = block.best(0, x[0], 5)
    truth = x[1:] @ x[0]
    assert scores.tolist() == sorted(truth.tolist(), reverse=True)[:5] and scored[0] <= 1000


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_the_curve_visits_every_cell_by_single_steps(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij"), -1).reshape(-1, axes)
    places = hilbert_places(cells, bits)
    assert sorted(places.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_a_shortlist_holds_every_nearest_entry():
    rng = np.random.default_rng(2)
    book = rng.integers(-50, 50, size=(40, 3))
    for _ in range(50):
        corner = rng.integers(-60, 60, size=3)
        x = corner + rng.integers(0, 12, size=(30, 3))
        entries = shortlist(x.min(axis=0), x.max(axis=0), book)
        chosen, error = nearest(x, book, entries)
        distance = ((x[:, None] - book) ** 2).sum(axis=2)
        assert (chosen == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()
        assert len(entries) < 40


def test_codes_equal_brute_force(spark, rows):
    kept = sorted(_kept(rows, 1024), key=lambda r: (r[0], r[1]))
    x = np.array([v for _, v, _ in kept], dtype=np.int64)
    parts = x.reshape(len(x), 4, -1)
    books = parts[:256].transpose(1, 0, 2).copy()
    for turn in range(5):
        distance = ((parts[:, :, None] - books) ** 2).sum(axis=3)
        codes = distance.argmin(axis=2)
        if turn < 4:
            for p in range(4):
                for e in set(codes[:, p].tolist()):
                    own = parts[codes[:, p] == e, p]
                    books[p, e] = own.sum(axis=0) // len(own)
    found, got = compress(_frame(spark, rows), 1024)
    assert (got == books).all()
    want = [(i, label, c.tolist(), int(d)) for (i, _, label), c, d in zip(kept, codes, distance.min(axis=2).sum(axis=1))]
    key = lambda r: (r[0], r[2], r[3], str(r[1]))
    assert sorted(((r["vec_id"], r["label"], r["codes"], r["error"]) for r in found.collect()), key=key) == sorted(want, key=key)


def test_codes_of_few_or_no_vectors(spark):
    """Fewer vectors than entries are their own codebook; five components are filled up to eight."""
    found, books = compress(_frame(spark, [(9, [1.0, 2.0, 3.0, 4.0, 5.0], None), (4, [1.0, 2.0, 0.0, 0.0, 0.0], 1)]), 1)
    assert books.tolist() == [[[1, 2], [1, 2]], [[0, 0], [3, 4]], [[0, 0], [5, 0]], [[0, 0], [0, 0]]]
    assert sorted((r["vec_id"], r["codes"], r["error"]) for r in found.collect()) == [(4, [0, 0, 0, 0], 0), (9, [0, 1, 1, 0], 0)]
    found, books = compress(_frame(spark, [(1, None, 1)]), 1024)
    assert found.count() == 0 and books.size == 0


def test_counts_and_eigenpairs():
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.normal(size=(20, 20)))[0]
    for spectrum in (np.arange(20.0), np.repeat([9.0, 4.0, 4.0 - 1e-9, 0.0], 5), np.geomspace(1e-9, 1e9, 20), np.zeros(20)):
        matrix = (turn * spectrum) @ turn.T
        matrix = (matrix + matrix.T) / 2
        truth = np.linalg.eigvalsh(matrix)[::-1]
        for shift in (-1.0, 0.5, 3.9, 5.5, 1e5):
            assert count_above(matrix, shift) == (truth > shift).sum()
        values, vectors = leading_eigenpairs(matrix, 8)
        scale = max(1e-300, truth[0])
        assert np.allclose(values, truth[:8], rtol=0, atol=1e-12 * scale)
        assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-10)
        assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-11 * scale)
    # Both pivots of this matrix are zero; only a block of two finds its eigenvalues 1 and -1.
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_whitened_vectors(spark, rows):
    kept = _kept(rows, 64)
    x = np.array([v for _, v, _ in kept], dtype=np.int64)
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = centred @ axes / np.sqrt(values)
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    got = whiten(_frame(spark, rows), 64, 5).toPandas()
    assert len(got) == 5 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9 and got["identity_error"].nunique() == 1
    seen = {i: k for k, (i, _, _) in enumerate(kept) if i != 700}
    for component, part in got[got["vec_id"] != 700].groupby("component"):
        order = part["vec_id"].map(seen).to_numpy()
        assert part["deviation"].astype("int64").tolist() == deviation[order].tolist()
        expected = want[order, component - 1]
        sign = np.sign(expected @ part["whitened"].to_numpy())
        assert np.allclose(part["whitened"], sign * expected, atol=1e-9)
        assert np.allclose(part["explained"], values[component - 1] / values.sum(), rtol=1e-10)


def test_whitening_without_variance(spark):
    assert whiten(_frame(spark, [(1, None, 1)]), 64, 3).count() == 0
    assert whiten(_frame(spark, [(i, [0.25, 0.5], 1) for i in range(4)]), 64, 3).count() == 0
    one_way = whiten(_frame(spark, [(i, [float(i), 0.5], 1) for i in range(4)]), 64, 3).collect()
    assert sorted((r["vec_id"], r["component"]) for r in one_way) == [(i, 1) for i in range(4)]
