"""Logistic regression on a small sparse matrix, using the Newton conjugate gradient method."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

NEWTON_STEPS = 30
GRADIENT_STEPS = 40
TOLERANCE = 1e-5


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector, returning one value per row."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector, returning one value per column."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def scaled(self, factors: np.ndarray) -> "Sparse":
        """Return a copy with each column multiplied by its factor."""
        values = self.values * factors[self.columns]
        nonzero = values != 0
        return Sparse(
            self.rows[nonzero], self.columns[nonzero], values[nonzero], self.shape
        )

    def beside(self, dense: np.ndarray) -> "Sparse":
        """Return a copy with the columns of ``dense`` appended."""
        rows, columns = np.nonzero(dense)
        return Sparse(
            np.append(self.rows, rows),
            np.append(self.columns, columns + self.shape[1]),
            np.append(self.values, dense[rows, columns]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def indicator_matrix(indices: list[list[int]], num_columns: int) -> Sparse:
    """Build a multi-hot matrix with one row per list of column indices."""
    rows = np.repeat(np.arange(len(indices)), np.fromiter(map(len, indices), np.int64))
    columns = np.fromiter((column for row in indices for column in row), np.int64)
    return Sparse(rows, columns, np.ones(len(rows)), (len(indices), num_columns))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def fit_logistic(
    features: Sparse, targets: np.ndarray, sample_weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights that minimise weighted log loss plus an L2 penalty. Supports soft targets."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + l2_penalty / 2 * weights @ weights

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probabilities = sigmoid(features.times(weights))
        gradient = features.transposed_times(sample_weights * (probabilities - targets))
        curvature = sample_weights * probabilities * (1 - probabilities)
        return _solve_linear_system(
            lambda v: features.transposed_times(curvature * features.times(v))
            + l2_penalty * v,
            gradient + l2_penalty * weights,
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        previous_loss = compute_loss(weights)
        step = compute_newton_step(weights)
        while (new_loss := compute_loss(weights - step)) > previous_loss:
            step /= 2
        weights -= step
        if previous_loss - new_loss <= TOLERANCE * previous_loss:
            break
    return weights


def _solve_linear_system(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve the positive definite system ``matvec(x) = rhs`` by conjugate gradient."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(GRADIENT_STEPS):
        if (squared_norm := residual @ residual) <= TOLERANCE * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / squared_norm * direction
    return solution
