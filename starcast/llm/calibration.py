"""Probability calibration and decision threshold selection for classifier scores."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(scores / 2)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from scores to probabilities (Platt 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit on held-out examples. Label smoothing keeps the coefficients finite under perfect separation."""
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design_matrix = np.column_stack([scores, np.ones(len(scores))])
        coefficients = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design_matrix @ coefficients)
            hessian = (
                design_matrix.T * (probs * (1 - probs))
            ) @ design_matrix + 1e-3 * np.eye(2)
            coefficients -= np.linalg.solve(
                hessian, design_matrix.T @ (probs - targets)
            )
        return cls(*coefficients.tolist())

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores.astype(float) + self.intercept)


def find_recall_threshold(positive_probs: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold, capped at 0.5, that achieves `min_recall` on the given positive examples."""
    n_required = math.ceil(min_recall * len(positive_probs))
    return min(0.5, float(np.sort(positive_probs)[-n_required])) if n_required else 0.5
