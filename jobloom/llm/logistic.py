"""Logistic regression on a small dataset of aggregated or sampled examples."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    precision: float,
) -> np.ndarray:
    """Fit MAP weights by Newton's method, under a Gaussian prior with mean ``prior`` and the given ``precision``.

    Each row of ``features`` is weighted by its example count in ``counts``, and ``targets`` may be probabilities.
    Returns the prior mean if there are no examples.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return counts @ (
            np.logaddexp(0, logits) - targets * logits
        ) + precision / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + precision * (
            weights - prior
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + precision * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) >= loss(weights):
            if np.abs(step).max() < 1e-9:
                return weights
            step = step / 2
        weights = weights - step
