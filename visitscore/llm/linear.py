"""Logistic regression on bounded samples in memory."""

from __future__ import annotations

import numpy as np


def logit(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Linear scores; the last weight is the intercept."""
    return np.clip(features @ weights[:-1] + weights[-1], -30, 30)


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0,
                 tolerance: float = 1e-6) -> np.ndarray:
    """Weights and intercept of a ridge-penalised logistic model, by Newton's method.

    Without rows all weights are 0.
    """
    width = features.shape[1] + 1
    weights = np.zeros(width)
    ridge = np.full(width, penalty)
    ridge[-1] = 0.01 * penalty

    def blocks():
        """A few rows at a time in double precision, so that no second copy of all is held."""
        for start in range(0, len(features), 1024):
            part = features[start:start + 1024]
            yield np.column_stack([part, np.ones(len(part))]).astype(float), labels[start:start + 1024]

    def loss(w: np.ndarray) -> float:
        return sum(np.logaddexp(0, x @ w).sum() - y @ (x @ w) for x, y in blocks()) + (ridge * w) @ w / 2

    now = loss(weights)
    while len(features):
        gradient, curvature = ridge * weights, np.diag(ridge)
        for x, y in blocks():
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            gradient += x.T @ (p - y)
            curvature += (x.T * (p * (1 - p))) @ x
        step = np.linalg.solve(curvature, gradient)
        size = 1.0
        while (after := loss(weights - size * step)) > now and size > 1e-6:
            size /= 2
        if after >= now - tolerance * (1 + abs(now)):
            break
        weights, now = weights - size * step, after
    return weights
