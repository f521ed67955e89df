"""Retraining of logistic weights from where they stand, on designs with very many columns.

Newton's method needs the curvature matrix, with a row and a column for every traffic
source. Conjugate gradients solve for the step with products of that matrix and a vector
only, and each product is one pass over the rows. Most of the curvature lies in few
columns: the numbers and the frequent categories. A small square matrix of these, and the
diagonal for all others, precondition the search, so that a step takes few products. The
driver holds that matrix and a few vectors as long as the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from .blocks import Block, block_sums

SHARES = 0.25 ** np.arange(1, 6)  # of a step that is too long, tried in the same pass
RIDGE = 1e-10  # of the largest curvature, keeps steps finite where the rows decide nothing
EXACT = 1e-4  # squared error of a step, against none taken, that is good enough
SETTLED = 1e-4  # relative gain of a step that ends the search
STEP_PASSES = 12  # conjugate directions in a step
HEAD_COLUMNS = 512  # columns whose curvature is known in full


def _margins(block: Block, weights: np.ndarray) -> np.ndarray:
    return block.values @ weights[block.columns]


def _evaluate(rows: DataFrame, before: np.ndarray, weights: np.ndarray, head: np.ndarray):
    """Loss at the weights and at :data:`SHARES` of the way to them, gradient, and curvature.

    The curvature comes as its diagonal and as the matrix of the ``head`` columns.
    """
    def sums(parts: Iterator[Block]) -> Iterator[list[np.ndarray]]:
        losses, slope = np.zeros(1 + len(SHARES)), np.zeros((2, len(weights)))
        square = np.zeros((len(head), len(head)))
        for block in parts:
            old, new, y = _margins(block, before), _margins(block, weights), block.label
            for i, share in enumerate((1.0, *SHARES)):
                z = old + share * (new - old)
                losses[i] += block.weight @ (np.logaddexp(0.0, z) - y * z)
            p = np.exp(-np.logaddexp(0.0, -new))
            bend = block.weight * p * (1.0 - p)
            slope[0, block.columns] += (block.weight * (p - y)) @ block.values
            slope[1, block.columns] += bend @ block.values ** 2
            own, place = block.among(head)
            part = block.values[:, own]
            square[np.ix_(place, place)] += (part * bend[:, None]).T @ part
        yield [losses, *slope, square.ravel()]

    losses, gradient, diagonal, square = block_sums(
        rows, sums, [1 + len(SHARES), len(weights), len(weights), len(head) ** 2], intercept=True)
    return losses, gradient, (diagonal, square.reshape(len(head), len(head)))


def _curvature_times(rows: DataFrame, weights: np.ndarray, direction: np.ndarray) -> np.ndarray:
    def sums(parts: Iterator[Block]) -> Iterator[list[np.ndarray]]:
        total = np.zeros(len(weights))
        for block in parts:
            p = np.exp(-np.logaddexp(0.0, -_margins(block, weights)))
            total[block.columns] += (block.weight * p * (1.0 - p) * _margins(block, direction)) @ block.values
        yield [total]

    return block_sums(rows, sums, [len(weights)], intercept=True)[0]


def _newton_step(rows: DataFrame, weights: np.ndarray, gradient: np.ndarray,
                 curvature: tuple[np.ndarray, np.ndarray], head: np.ndarray) -> np.ndarray:
    """An approximate solution of ``(curvature + ridge) @ step = -gradient``; always a way down."""
    diagonal, square = curvature
    ridge = RIDGE * max(diagonal.max(), np.finfo(float).tiny)
    known = square + ridge * np.eye(len(head))

    def solve(vector: np.ndarray) -> np.ndarray:
        out = vector / (diagonal + ridge)
        out[head] = np.linalg.solve(known, vector[head])
        return out

    step, rest = np.zeros_like(weights), -gradient
    direction = solve(rest)
    size = first = rest @ direction
    for _ in range(STEP_PASSES):
        product = _curvature_times(rows, weights, direction) + ridge * direction
        bend = direction @ product
        if bend <= 0:
            break
        step = step + size / bend * direction
        rest = rest - size / bend * product
        scaled = solve(rest)
        after = rest @ scaled
        if after <= EXACT * first:
            break
        direction, size = scaled + after / size * direction, after
    return step if step.any() else direction


def refit(rows: DataFrame, start: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights (coefficients, then the intercept) with less weighted log-loss than ``start``.

    ``rows`` are :func:`~visitscore.operators.blocks.sparse_rows`. A step is taken only if
    the loss falls, so the result is never worse than the start.
    """
    now, size = start, 1.0
    _, _, (diagonal, _) = _evaluate(rows, now, now, np.arange(0))
    head = np.sort(np.argsort(-diagonal, kind="stable")[:HEAD_COLUMNS])
    (loss, *_), gradient, curvature = _evaluate(rows, now, now, head)
    for _ in range(steps):
        if not gradient.any():
            break
        step = _newton_step(rows, now, gradient, curvature, head)
        while size * np.abs(step).max() > np.finfo(float).eps * np.abs(now).max():
            trial = now + size * step
            (after, *shorter), new_gradient, new_curvature = _evaluate(rows, now, trial, head)
            if after < loss:
                break
            size *= SHARES[int(np.argmin(shorter))]
        else:
            break
        gain, now, loss, gradient, curvature, size = loss - after, trial, after, new_gradient, new_curvature, 1.0
        if gain <= SETTLED * loss:
            break
    return now
