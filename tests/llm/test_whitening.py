"""Contour integration and whitening against numpy's solver for whole matrices."""

from __future__ import annotations

import numpy as np
import pytest

from loanscope.llm import whitening

VECTORS = "vec_id bigint, vector array<bigint>, whitened string, n string"


@pytest.mark.parametrize("values", [
    [9, 7, 4, 2, 1, 0.5, 0.1], [5, 5, 5, 5, 1, 1], [3, 0, 0, 0], [2, 2], [1e6, 1, 1e-3, 1e-4], [4], [0, 0]])
def test_leading_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values),) * 2))[0]
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_eigenpairs(matrix, 3)
    expected = [v for v in values if v > 0][:3]
    assert np.allclose(found, expected, atol=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * max(values))


def test_inertia_counts_eigenvalues():
    rng = np.random.default_rng(3)
    a = rng.standard_normal((20, 20))
    a += a.T
    values = np.linalg.eigvalsh(a)
    for bound in np.append((values[1:] + values[:-1]) / 2, [-99, 0, 99]):
        assert whitening.eigenvalues_above(a, bound) == (values > bound).sum()
    assert whitening.eigenvalues_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


def whitened(spark, vectors, k):
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], VECTORS)
    model, distinct = whitening.fit(table, k)
    rows = whitening.transform(table.where("vector is not null"), model).collect()
    return model, whitening.identity_error(distinct, model), {r.vec_id: r.whitened for r in rows}


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 6)) * [50, 40, 30, 20, 10, 5] + 1000).astype(int).tolist()
    copies = [vectors[0]] * 500  # count once
    model, error, rows = whitened(spark, vectors + copies + [None], 3)
    assert error < 1e-12 and len(rows) == 800
    distinct = np.unique(vectors, axis=0)
    assert model.n == len(distinct) and model.sums.tolist() == distinct.sum(axis=0).tolist()
    values, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:3]) and np.isclose(model.total_variance, values.sum())
    expected = (vectors - distinct.mean(axis=0)) @ components[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(np.abs([rows[i] for i in range(300)]), np.abs(expected))
    assert all(rows[i] == rows[0] for i in range(300, 800))


def test_vectors_without_variance(spark):
    assert whitened(spark, [], 2)[1:] == (0, {})
    assert whitened(spark, [None], 2)[2] == {}
    assert whitened(spark, [[3, 4], [3, 4]], 2)[2] == {0: [], 1: []}
    model, error, rows = whitened(spark, [[0, 4], [2], [2, 0], [4, 4]], 4)  # [2] counts as [2, 0]
    assert len(model.variances) == 2 and set(map(len, rows.values())) == {2} and rows[1] == rows[2]
