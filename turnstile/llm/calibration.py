"""Calibrate a few raw scores into a probability using logistic regression on a bounded sample."""

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


class Calibration(NamedTuple):
    """A fitted logistic regression: one weight per score, a bias, and the mean training log loss."""

    weights: np.ndarray
    bias: float
    loss: float

    @classmethod
    def fit(
        cls,
        scores: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray | float = 1.0,
    ) -> "Calibration":
        """Fit rows of scores to 0/1 labels. A small L2 penalty keeps the weights finite."""
        features = np.column_stack([scores, np.ones(len(scores))])
        l2_penalty = np.r_[np.full(scores.shape[1], 0.1), 0.001]

        def compute_loss(weights: np.ndarray) -> float:
            logits = features @ weights
            sample_losses = sample_weight * (np.logaddexp(0, logits) - labels * logits)
            return sample_losses.sum() + l2_penalty @ weights**2 / 2

        weights = np.zeros(features.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(features @ weights)
            gradient = (
                features.T @ (sample_weight * (probs - labels)) + l2_penalty * weights
            )
            hessian = (features.T * (sample_weight * probs * (1 - probs))) @ features
            step = np.linalg.solve(hessian + np.diag(l2_penalty), gradient)
            weights = min(
                (weights - step / 4**exponent for exponent in range(3)),
                key=compute_loss,
            )
            if np.abs(step).max() < 1e-6:
                break
        return cls(
            weights[:-1],
            float(weights[-1]),
            compute_loss(weights) / max(len(labels), 1),
        )

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of scores."""
        return sigmoid((scores * self.weights).sum(axis=1) + self.bias)
