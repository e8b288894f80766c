"""Logistic regression on a bounded sample that fits in memory."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, l2_penalty: float = 1.0
) -> np.ndarray:
    """Fit weights using Newton's method with L2 regularization towards `prior`. Empty input returns the prior."""

    def compute_loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            np.sum(np.logaddexp(0, margins) - labels * margins)
            + l2_penalty * np.sum((weights - prior) ** 2) / 2
        )

    weights = prior.astype(float)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + l2_penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + l2_penalty * (weights - prior)
        )
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
