"""Logistic regression on small matrices."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.1, caution: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights by Newton's method, the intercept first.

    Both classes count alike, however many rows they have; label 0 counts `caution` times as much.
    """
    x = np.concatenate([np.ones((len(features), 1)), features], axis=1)
    share = np.clip(labels.mean() if len(labels) else 0, 1e-9, 1 - 1e-9)
    importance = np.where(labels > 0, 0.5 / share, caution * 0.5 / (1 - share))
    ridge = np.full(x.shape[1], penalty)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (importance * (p - labels)) + ridge * weights
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
