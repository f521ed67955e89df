"""Whitening of vectors through the singular values of their centred rows.

The covariance matrix is never formed, since that would square the rows and lose the
digits of its small eigenvalues. Tasks reduce blocks of centred rows to triangular
factors, and pairs of factors are reduced to one until a single small factor is left.
Householder reflections turn it into a bidiagonal matrix. The differential quotient-difference
algorithm with shifts (dqds) finds that matrix's squared singular values, which are the
variances, and a twisted factorisation for each of them gives its direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.blocks import partial_sums

COMPONENTS = 8
BLOCK_ROWS = 2048
NEGLIGIBLE = (100 * np.finfo(float).eps) ** 2  # squared entries below this share of their neighbours are zero
LEAST_VARIANCE = 1e-24  # of the largest; below it a direction holds rounding errors only


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``U' A V`` for a square ``A``, and ``V``."""
    a, n = matrix.astype(float).copy(), len(matrix)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection maps ``x`` to a multiple of the first axis."""
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length > 0 else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2.0 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2.0 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2.0 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """One dqds transform, and its auxiliary values; none if the shift passes the least value."""
    new_q, new_e, between = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        between[i] = d
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] > 0 else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    if d < 0:
        return None
    between[-1] = new_q[-1] = d
    return new_q, new_e, between


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, the largest first.

    Without a shift, the reciprocals of a step's auxiliary values add up to those of all
    squared singular values. So the reciprocal of that sum lies below the least one, and
    it serves as the next shift. Values are positive throughout, which keeps small ones accurate.
    """
    found, open_blocks = [], [(diagonal ** 2, upper ** 2, 0.0)]
    while open_blocks:
        q, e, moved = open_blocks.pop()
        while len(q) > 1:
            cut = np.flatnonzero(e <= NEGLIGIBLE * (moved + np.minimum(q[:-1], q[1:])))
            if len(cut):
                k = int(cut[-1]) + 1
                open_blocks.append((q[:k], e[:k - 1], moved))
                q, e = q[k:], e[k:]
                continue
            q, e, between = _qd_step(q, e, 0.0)
            if between.min() <= 0:
                continue
            shift = 1.0 / (1.0 / between).sum()
            while shift > np.finfo(float).eps * moved:
                if (step := _qd_step(q, e, shift)) is not None:
                    q, e, moved = step[0], step[1], moved + shift
                    break
                shift *= 0.5  # Rounding has carried the bound past the value.
        found.append(q[0] + moved)
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """Right singular vector for a squared singular value, orthogonal to ``others``.

    A factorisation from the top and one from the bottom meet where the matrix is closest
    to singular; from there the vector follows by multiplications alone. Should it lie
    among the others, as with equal values of separate parts, the next best place is taken.
    """
    n, tiny = len(diagonal), np.finfo(float).eps ** 2 * max((diagonal ** 2).max(), np.finfo(float).tiny)
    q, e, both = diagonal ** 2, upper ** 2, diagonal[:-1] * upper
    down, up, s, p = np.empty(n - 1), np.empty(n - 1), np.empty(n), np.empty(n)
    s[0], p[-1] = -value, q[-1] - value
    for i in range(n - 1):
        pivot = s[i] + q[i] or tiny
        down[i] = both[i] / pivot
        s[i + 1] = e[i] * (s[i] / pivot) - value
    for i in range(n - 2, -1, -1):
        pivot = e[i] + p[i + 1] or tiny
        up[i] = both[i] / pivot
        p[i] = q[i] * (p[i + 1] / pivot) - value
    best, length = np.zeros(n), 0.0
    for k in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(n)
        z[k] = 1.0
        for i in range(k - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        for other in [*others, *others]:
            z = z - (other @ z) * other
        if np.linalg.norm(z) > length:
            best, length = z, np.linalg.norm(z)
        if length > 0.5:
            break
    return best / length


@dataclass(frozen=True)
class Whitening:
    """Mean, leading directions (a row each) with their variances, and the sum of all variances."""

    rows: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.directions.T / np.sqrt(self.variances)


def decompose(factor: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Leading right singular vectors, squared singular values, and the sum of all of these."""
    diagonal, upper, right = bidiagonal(factor)
    values = squared_singular_values(diagonal, upper)
    kept = values[:components][values[:components] > LEAST_VARIANCE * values[0]]
    found: list[np.ndarray] = []
    for value in kept:
        found.append(twisted_vector(diagonal, upper, value, found))
    directions = np.array(found).reshape(-1, len(factor)) @ right.T
    largest = np.abs(directions).argmax(axis=1)
    signs = np.sign(directions[np.arange(len(directions)), largest])
    return directions * signs[:, None], kept, float(values.sum())


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all of its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                               & (F.abs(x) < float("inf"))), F.lit(False)) & (F.size(vector) > 0)


def usable_rows(vectors: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows with complete vectors of the most frequent length (of two, the longer), and that length."""
    complete = vectors.where(is_complete(F.col(vector)))
    widths = complete.groupBy(F.size(vector).alias("width")).count()
    first = widths.orderBy(F.desc("count"), F.desc("width")).first()
    width = first.width if first else 0
    return complete.where(F.size(vector) == width), width


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all rows with usable vectors; none without such rows."""
    rows, width = usable_rows(vectors, vector)
    if not width:
        return None
    entries = rows.select(F.col(vector).cast("array<double>").alias("v"))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                yield np.stack(batch["v"].iloc[start:start + BLOCK_ROWS].to_list())

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[list[np.ndarray]]:
        total = np.zeros(width + 1)
        for block in blocks(batches):
            total += [*block.sum(axis=0), len(block)]
        yield [total]

    total, = partial_sums(entries, sums, [width + 1])
    count, mean = int(total[-1]), total[:-1] / total[-1]

    def factor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((width, width))
        for block in blocks(batches):
            r = np.linalg.qr(np.vstack([r, block - mean]), mode="r")
        yield pd.DataFrame({"r": [r.tobytes()]})

    factors = entries.mapInPandas(factor, "r binary").rdd.map(lambda row: np.frombuffer(row.r).reshape(width, width))
    r = factors.treeReduce(lambda a, b: np.linalg.qr(np.vstack([a, b]), mode="r"))
    return Whitening(count, mean, *decompose(r / np.sqrt(count), components))


def whiten(vectors: DataFrame, fit: Whitening | None, vector: str = "embedding", output: str = "whitened") -> DataFrame:
    """Rows with usable vectors, and an array of their whitened components, the widest first.

    Over the rows that ``fit`` comes from, the components are uncorrelated with variance 1.
    Vectors that are missing, hold missing or non-finite entries, or have another length
    than the fitted ones are left out. Directions in which all vectors agree have no
    component, so equal vectors alone give empty arrays. Repeated rows count and are kept
    as often as they occur. A column named like the new one is replaced.
    """
    if fit is None:
        return vectors.limit(0).withColumn(output, F.lit(None).cast("array<double>"))
    shared = vectors.sparkSession.sparkContext.broadcast(fit)

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value(np.stack(column.to_list())))) if len(column) else column

    rows = vectors.where(is_complete(F.col(vector)) & (F.size(vector) == len(fit.mean)))
    return rows.withColumn(output, project(F.col(vector).cast("array<double>")))
