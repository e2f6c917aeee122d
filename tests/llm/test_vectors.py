"""Whitening and hard negatives against plain numpy, over small tables with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import negatives, whitening

NAN = float("nan")


@pytest.mark.parametrize("matrix", [
    np.diag([1.0, 2.0, 3.0]), np.eye(4), np.zeros((3, 3)), np.ones((5, 5)), np.diag([1e8, 1, 1, 1e-3]), np.array([[2.0]]),
    np.diag([5.0, 5, 5, 1, 1]), np.cov(np.random.default_rng(1).standard_normal((40, 300))),
    np.diag([1.0, 1 + 1e-13, 2])])
def test_components_equal_eigenvectors(matrix):
    values, vectors = whitening.leading_components(matrix, 8)
    scale = max(np.abs(matrix).max(), 1)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=0, atol=1e-13 * scale)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_whitening_of_integers_far_from_zero(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)) * 50) + 10 ** 9
    rows = [(i, [int(v) for v in r], "own") for i, r in enumerate(x)]
    odd = [(900, None, "own"), (901, [], "own"), (902, [1, 2], "own"), (903, [None] + [1] * 5, "own"), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, values string").repartition(3)
    usable = whitening.usable_vectors(table)
    found = whitening.fit(usable, 4)
    result = whitening.whiten(usable, found)
    got = sorted((r.id, r.whitened) for r in result.collect())
    assert [i for i, _ in got] == sorted([*range(400), 0])  # repeated rows count and stay
    x = np.vstack([x[:1], x])
    assert found.n == 401 and found.sums == tuple(int(v) for v in x.sum(axis=0))
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 401)
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = np.array([w for _, w in got])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-6)
    assert np.allclose(found.explained, values[::-1][:4] / values.sum())
    assert whitening.identity_error(result, found) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [NAN, 1.0])], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    usable = whitening.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = whitening.fit(usable, 3)
    result = whitening.whiten(usable, found)
    assert [r.whitened for r in result.collect()] == [[] for r in rows if r[1][0] == 2.0]
    assert whitening.identity_error(result, found) == 0.0


def test_bounds_hold():
    rng = np.random.default_rng(3)
    for width in (1, 3, 64, 100):
        vectors = np.vstack([rng.integers(-300, 300, (200, width)), np.zeros((1, width), int)])
        codes = negatives.Codes(vectors)
        for query in (vectors[0], vectors[-1], rng.integers(-9, 9, width)):
            lower, upper = codes.bounds(query)
            assert (lower <= vectors @ query).all() and (vectors @ query <= upper).all()


def plain_negatives(rows, anchors, k=5):
    rows = [r for r in rows if None not in r and None not in r[2]]
    out = []
    for a in sorted(anchors):
        own = min((r[1:] for r in rows if r[0] == a), default=None)
        if own is None:
            continue
        others = sorted((-int(np.dot(v, own[1])), i, label) for i, label, v in rows if i != a and len(v) == len(own[1]))
        for place, (p, i, _) in enumerate([o for o in others if o[2] == own[0]][:k], 1):
            fits = [o for o in others if o[2] != own[0] and 4 * -p <= 5 * -o[0] and -o[0] <= -p][:k]
            out += [(a, place, i, -p, rank, j, -s) for rank, (s, j, _) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 7)
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(3)), rng.integers(-6, 9, 5).tolist()) for i in range(300)]
    rows += [rows[3], (10, 2, [1, 1, 1, 1, 1]), (400, None, [1] * 5), (401, 1, None), (402, 1, [None] * 5), (403, 1, [5, 5]),
             (404, 2, [5, 4]), (405, 1, [5, 5]), (None, 1, [1] * 5), (406, 9, [3] * 5), (407, 0, [0] * 5), (408, 1, [])]
    table = spark.createDataFrame(rows, "id long, label int, values array<long>").withColumn("score", F.lit("own"))
    asked = [*range(0, 300, 9), 3, 10, 400, 401, 403, 406, 407, 408, 999]
    found = negatives.hard_negatives(table.repartition(3), spark.createDataFrame([(i,) for i in asked], "id long"))
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, set(asked))


def test_hard_negatives_of_no_rows(spark):
    empty = spark.createDataFrame([], "id long, label int, values array<long>")
    assert negatives.hard_negatives(empty, empty.select("id")).collect() == []
