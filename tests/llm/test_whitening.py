"""Whitening against dense linear algebra, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from visitscore.llm.whitening import (bidiagonal, decompose, fit_whitening, squared_singular_values, whiten)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 40])
def test_singular_values_and_directions(size):
    rng = np.random.default_rng(size)
    matrix = rng.normal(size=(size, size)) * np.logspace(0, -6, size)
    diagonal, upper, right = bidiagonal(matrix)
    assert np.allclose(right.T @ right, np.eye(size))
    values = np.linalg.svd(matrix)[1]
    assert np.allclose(np.sqrt(squared_singular_values(diagonal, upper)), values, rtol=1e-8, atol=1e-15)
    directions, found, total = decompose(matrix, 4)
    assert total == pytest.approx((values ** 2).sum())
    assert np.allclose(directions @ directions.T, np.eye(len(found)))
    assert np.allclose(np.linalg.norm(matrix @ directions.T, axis=0), values[:4])


def test_small_singular_values_keep_their_digits():
    """The inverse of a bidiagonal matrix is exact, and so is its largest singular value."""
    diagonal, upper = np.array([1.0, 1e-5, 1e-9, 1e-12]), np.array([1.0, 1e-5, 1e-9])
    inverse = np.linalg.inv(np.diag(diagonal) + np.diag(upper, 1))
    exact = 1 / np.linalg.norm(inverse, 2)
    assert np.sqrt(squared_singular_values(diagonal, upper)[-1]) == pytest.approx(exact, rel=1e-10)


def test_equal_values_get_orthogonal_directions():
    directions, values, _ = decompose(np.diag([2.0, 2.0, 2.0, 1.0]), 3)
    assert np.allclose(values, 4) and np.allclose(directions @ directions.T, np.eye(3))


def test_whitened_vectors_far_from_zero(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) + 1e6
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id int, embedding array<double>")
    fit = fit_whitening(docs.repartition(7), components=5)
    got = np.array([r.whitened for r in whiten(docs, fit).orderBy("vec_id").collect()])
    assert np.abs(np.cov(got.T, bias=True) - np.eye(5)).max() < 1e-8
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert np.allclose(fit.variances, values[::-1][:5]) and fit.total_variance == pytest.approx(values.sum())
    plain = (vectors - vectors.mean(axis=0)) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs(got), np.abs(plain), atol=1e-6)


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 1.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, []), (8, [1.0, 2.0, 3.0]), (None, [2.0, 7.0])]
    table = spark.createDataFrame([(*r, "kept") for r in rows], "vec_id int, embedding array<double>, v string")
    fit = fit_whitening(table)
    got = whiten(table, fit).collect()
    assert fit.rows == 4 and sorted(str(r.vec_id) for r in got) == ["1", "1", "2", "None"]
    assert all(len(r.whitened) == 2 and r.v == "kept" for r in got)
    equal = table.where("vec_id = 1")
    assert [r.whitened for r in whiten(equal, fit_whitening(equal)).collect()] == [[], []]
    assert fit_whitening(table.limit(0)) is None and whiten(table, None).count() == 0
