"""Probability calibration for raw scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEWTON_STEPS = 50
RIDGE_PENALTY = 1e-2


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic regression on one or more raw scores (Platt, 1999)."""

    weights: np.ndarray

    @classmethod
    def fit(cls, labels: np.ndarray, *scores: np.ndarray) -> Calibration:
        """Fit to boolean labels. Label smoothing keeps weights finite on separable, single-class or empty data."""
        n_positive = np.count_nonzero(labels)
        n_negative = np.count_nonzero(~labels)
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        features = np.column_stack([np.ones(len(labels)), *scores])

        def compute_loss(weights: np.ndarray) -> float:
            logits = features @ weights
            return (
                np.sum(np.logaddexp(0, logits) - targets * logits)
                + RIDGE_PENALTY / 2 * weights @ weights
            )

        weights = np.zeros(features.shape[1])
        for _ in range(NEWTON_STEPS):
            probs = sigmoid(features @ weights)
            gradient = features.T @ (probs - targets) + RIDGE_PENALTY * weights
            hessian = features.T * (
                probs * (1 - probs)
            ) @ features + RIDGE_PENALTY * np.eye(len(weights))
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < 1e-9:
                break
            while compute_loss(weights - step) > compute_loss(weights):
                step /= 2
            weights -= step
        return cls(weights)

    def log_odds(self, *scores: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds of the positive class."""
        return self.weights[0] + np.column_stack(scores) @ self.weights[1:]

    def probability(self, *scores: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return sigmoid(self.log_odds(*scores))
