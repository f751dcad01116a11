"""Whitened vectors against numpy on all rows at once.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from cardlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, ids long, part int, width string"


def table(spark, vectors, parts=5):
    rows = [(i, v if v is None else [x if x is None else float(x) for x in v], 1, 2, "w") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def whole(vectors):
    return np.floor(np.array(vectors, dtype=np.float32).astype(float) * 64).astype(np.int64)


@pytest.fixture(scope="module")
def vectors():
    """Correlated vectors, a third of them equal."""
    draw = np.random.default_rng(1)
    mixed = draw.normal(size=(900, 24)) @ draw.normal(size=(24, 24)) * 0.3 + draw.normal(size=24)
    mixed[::3] = mixed[0]
    return mixed.astype(np.float32).tolist()


def check(found, usable, width, components=16):
    x = whole(list(usable.values()))
    distinct = np.unique(x, axis=0)
    n = len(distinct)
    centred = distinct - distinct.mean(axis=0)
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values)[: min(width, components)]
    expected = (x - distinct.mean(axis=0)) @ directions[:, order] / np.sqrt(values[order])
    rows = {(r.vec_id, r.component): r for r in found}
    assert len(rows) == len(found) == len(usable) * len(order)
    got = np.array([[rows[i, k + 1].whitened for k in range(len(order))] for i in usable])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got * signs, expected, atol=1e-7)
    for at, i in enumerate(usable):
        assert rows[i, 1].deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[at], distinct.sum(axis=0)))
    assert {r.n for r in found} == {n}
    assert all(np.isclose(rows[i, k + 1].explained, values[c] / np.trace(covariance)) for i in usable for k, c in enumerate(order))
    assert len({r.identity_error for r in found}) == 1 and 0 <= found[0].identity_error < 1e-8


def test_whitened_vectors_match_numpy(spark, vectors):
    check(whitening.whiten(table(spark, vectors), block_rows=50).collect(), dict(enumerate(vectors)), 24)


def test_unusable_vectors_take_no_part(spark, vectors):
    odd = [None, [], [None] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [1.0] * 7]
    found = whitening.whiten(table(spark, vectors[:60] + odd)).collect()
    check(found, dict(enumerate(vectors[:60])), 24)


def test_directions_without_variance_are_left_out(spark):
    found = whitening.whiten(table(spark, [[1, 2, 0], [2, 4, 0], [3, 6, 0], [3, 6, 0]])).collect()
    assert sorted((r.vec_id, r.component) for r in found) == [(0, 1), (1, 1), (2, 1), (3, 1)]
    assert np.isclose(abs(found[0].explained), 1)


def test_equal_vectors_and_empty_tables_give_no_rows(spark):
    assert whitening.whiten(table(spark, [[1, 2], [1, 2]])).collect() == []
    assert whitening.whiten(table(spark, [None, [None]])).collect() == []
    assert whitening.whiten(table(spark, [[1.0]]).limit(0)).collect() == []


def test_huge_components(spark):
    found = whitening.whiten(table(spark, [[3e38, 0], [-3e38, 1], [0, 2], [5, 2]])).collect()
    assert {r.vec_id for r in found} == {0, 1, 2, 3} and all(np.isfinite(r.whitened) for r in found)
    assert all(r.deviation is None for r in found if r.vec_id < 2)
