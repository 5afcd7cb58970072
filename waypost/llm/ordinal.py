"""Cumulative-link ordinal regression on sparse binary features (McCullagh, 1980)."""

from typing import NamedTuple

import numpy as np

from waypost.llm.optimisers import Adam, sigmoid

TRAINING_STEPS = 600
LEARNING_RATE = 0.3


class SparseBinaryMatrix(NamedTuple):
    """A coordinate-format (COO) matrix with ``size`` rows that is 1 at ``rows[i], columns[i]`` and 0 elsewhere."""

    rows: np.ndarray
    columns: np.ndarray
    size: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.size)


class CumulativeLink(NamedTuple):
    """``P(grade > grades[k]) = sigmoid(features . weights - thresholds[k])``, with ascending thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def exceedance(self, features: SparseBinaryMatrix) -> np.ndarray:
        """Return each row's probability of exceeding each grade except the highest."""
        return sigmoid(features.times(self.weights)[:, None] - self.thresholds)

    def expected_grade(self, features: SparseBinaryMatrix) -> np.ndarray:
        return self.grades[0] + self.exceedance(features) @ np.diff(self.grades)

    @classmethod
    def fit(
        cls,
        features: SparseBinaryMatrix,
        n_features: int,
        labels: np.ndarray,
        sample_weight: np.ndarray,
        penalty: float | np.ndarray,
    ) -> "CumulativeLink":
        """Maximise the log-likelihood weighted by ``sample_weight``, with a scalar or per-feature L1 ``penalty``.

        Feature weights are non-negative, so harmless text cannot offset features that raise the grade. Thresholds
        are parameterised as the first threshold followed by the log gaps between them, which keeps them ordered.
        """
        grades, levels = np.unique(labels, return_inverse=True)
        weights = np.zeros(n_features)
        if len(grades) < 2:
            return cls(weights, np.zeros(0), grades if len(grades) else np.zeros(1))
        cumulative_probs = (
            np.cumsum(np.bincount(levels, sample_weight))[:-1] / sample_weight.sum()
        )
        thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
        threshold_params = np.append(thresholds[0], np.log(np.diff(thresholds)))
        optimiser = Adam([weights, threshold_params])
        for step in range(TRAINING_STEPS):
            bounds = np.pad(thresholds, 1, constant_values=(-np.inf, np.inf))
            scores = features.times(weights)
            lower, upper = bounds[levels], bounds[levels + 1]
            # A grade's probability is sigmoid(score - lower) * sigmoid(upper - score) * (1 - exp(lower - upper)).
            gap_term = 1 / np.expm1(upper - lower)
            grad_lower = sample_weight * (sigmoid(lower - scores) + gap_term)
            grad_upper = -sample_weight * (sigmoid(scores - upper) + gap_term)
            grad_bounds = np.bincount(levels, grad_lower, len(bounds)) + np.bincount(
                levels + 1, grad_upper, len(bounds)
            )
            grad_threshold_params = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
                1, np.exp(threshold_params[1:])
            )
            grad_weights = penalty - np.bincount(
                features.columns, (grad_lower + grad_upper)[features.rows], n_features
            )
            optimiser.step(
                [grad_weights, grad_threshold_params],
                LEARNING_RATE * (1 - step / TRAINING_STEPS),
            )
            np.maximum(weights, 0, out=weights)
            thresholds = np.cumsum(
                np.append(threshold_params[0], np.exp(threshold_params[1:]))
            )
        return cls(weights, thresholds, grades)
