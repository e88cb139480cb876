"""Logistic regression on a bounded sample."""

import numpy as np

NEWTON_STEPS = 30


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit weights by damped Newton steps under a unit Gaussian prior with mean ``prior``. Return ``prior`` if no rows."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
            + ((weights - prior) ** 2).sum() / 2
        )

    weights = prior.astype(np.float64)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + weights - prior
        step = np.linalg.solve(
            (features.T * (probs * (1 - probs))) @ features + np.eye(len(prior)),
            gradient,
        )
        if gradient @ step < 1e-3:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
