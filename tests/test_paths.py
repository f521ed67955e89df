"""Shared-pass logistic fits, backward elimination and logit statistics on small made-up designs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector, Vectors
from visitscore.operators.blocks import block_sums, sparse_rows, spread


def design(spark, x, y, fold=None):
    """Rows of a design, every other one as a sparse vector."""
    fold = np.ones(len(x), int) if fold is None else fold
    rows = [(Vectors.dense(v) if i % 2 else SparseVector(len(v), {j: float(u) for j, u in enumerate(v) if u}),
             float(label), int(f)) for i, (v, label, f) in enumerate(zip(x, y, fold))]
    return spark.createDataFrame(rows, ["features", "label", "fold"]).repartition(4)


def singular(seed=1, n=400):
    """A numeric column, its copy, indicators that add up to 1, and labels that depend on them."""
    rng = np.random.default_rng(seed)
    number, kind = rng.normal(size=n), rng.integers(0, 4, n)
    x = np.column_stack([number, number, np.eye(4)[kind], rng.normal(size=(n, 3))])
    y = rng.random(n) < 1 / (1 + np.exp(2 - 1.5 * number - (kind == 2)))
    return x, y.astype(float), rng.integers(1, 4, n)


def objective(path, C, weights, x, y, fold):
    w = C * np.where(y == 1, path.class1_weight, path.class0_weight) * (fold != path.holdout)
    z = x @ weights[:-1] + weights[-1]
    size = np.abs(weights[:-1]).sum() if path.penalty == "l1" else (weights[:-1] ** 2).sum() / 2
    return (w * (np.logaddexp(0, z) - y * z)).sum() + size


def test_sums_over_many_partitions_count_every_row(spark):
    x, y, _ = singular(8)
    rows = sparse_rows(design(spark, x, y).repartition(70))
    total, = block_sums(rows, lambda blocks: ([np.array([len(b.label), b.label.sum()])] for b in blocks), [2], True)
    assert total.tolist() == [len(x), y.sum()]
    empty, = block_sums(rows.where("label > 1"), lambda blocks: ([np.ones(2)] for _ in blocks), [2], True)
    assert empty.tolist() == [0, 0]


def plain_elimination(x, y, names, keep):
    """Every fit from zero, on a dense matrix."""
    left, removed = list(range(x.shape[1])), []
    while len(left) > keep:
        a = np.column_stack([x[:, left], np.ones(len(x))])
        ridge, w = np.diag([1.0] * len(left) + [0.0]), np.zeros(len(left) + 1)
        for _ in range(50):
            p = 1 / (1 + np.exp(-a @ w))
            w = w - np.linalg.solve((a.T * (p * (1 - p))) @ a + ridge, a.T @ (p - y) + ridge @ w)
        size = np.abs(w[:-1])
        gone = max((j for j, s in zip(left, size) if s <= size.min() + 1e-7), key=lambda j: names[j])
        left.remove(gone)
        removed.append(gone)
    return removed


def test_fits_pass_over_stored_rows_with_all_cores(spark, tmp_path):
    x, y, fold = singular(6)
    sparse_rows(design(spark, x, y, fold)).coalesce(1).write.parquet(str(tmp_path / "rows"))
    kept = spread(spark.read.parquet(str(tmp_path / "rows")))
    assert kept.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism and kept.count() == len(x)
    kept.unpersist()
