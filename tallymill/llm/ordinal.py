"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector scores each example, and ordered thresholds divide the scores into grades:
P(grade > k) = sigmoid(score - thresholds[k]). The expected grade is the sum of these probabilities.
"""

from typing import NamedTuple

import numpy as np

N_STEPS = 500
_LEARNING_RATE = 0.2


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per example."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


class OrdinalModel(NamedTuple):
    """Weights shared by all grades, and ascending thresholds between adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances_above(self, examples: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each example and each grade k except the last."""
        return _sigmoid(examples.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    examples: SparseRows, grades: np.ndarray, n_grades: int, penalty: float
) -> OrdinalModel:
    """Fit a model to zero-based ``grades`` by maximum likelihood with L2 regularisation.

    The regularisation term is ``penalty`` / 2 times the sum of squared weights. The thresholds are
    parameterised as the first threshold and the logarithms of the gaps between them, which keeps
    them ordered. The optimiser is full-batch Adam, so the result is deterministic.
    """
    n_features = examples.shape[1]
    examples_t = examples.transposed()

    def build_model(parameters: np.ndarray) -> OrdinalModel:
        weights, first_threshold, log_gaps = np.split(
            parameters, [n_features, n_features + 1]
        )
        return OrdinalModel(weights, np.cumsum([*first_threshold, *np.exp(log_gaps)]))

    def compute_gradient(model: OrdinalModel) -> np.ndarray:
        tail_probs = np.pad(
            model.chances_above(examples), [(0, 0), (1, 1)], constant_values=(1, 0)
        )
        p_at_least, p_above = (
            tail_probs[np.arange(len(grades)), grades + shift] for shift in (0, 1)
        )
        # P(grade) = p_at_least * (1 - p_above) * (1 - exp(-gap between the grade's thresholds)).
        gaps = np.diff(model.thresholds)
        grad_gap = np.pad(1 / np.expm1(gaps), 1)[grades]
        grad_lower = np.bincount(grades, p_at_least - 1 - grad_gap, n_grades)[1:]
        grad_upper = np.bincount(grades, p_above + grad_gap, n_grades)[:-1]
        grad_threshold_params = np.cumsum((grad_lower + grad_upper)[::-1])[
            ::-1
        ] * np.append(1, gaps)
        return np.append(
            examples_t.times(1 - p_at_least - p_above) - penalty * model.weights,
            grad_threshold_params,
        )

    parameters, avg_grad, avg_sq_grad = np.zeros((3, n_features + n_grades - 1))
    for step in range(1, N_STEPS + 1):
        grad = compute_gradient(build_model(parameters))
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.99 * avg_sq_grad + 0.01 * grad**2
        direction = (
            avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.99**step)) + 1e-8)
        )
        parameters = parameters + _LEARNING_RATE * (1 - step / N_STEPS) * direction
    return build_model(parameters)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2
