"""Logistic regression with nonnegative weights, for a bounded sample of sparse examples."""

from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-4


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_nonnegative_logistic(
    features: SparseMatrix, labels: np.ndarray, penalty: float = 1e-3
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize log loss plus an elastic-net penalty.

    Runs accelerated projected gradient descent until convergence. The penalty makes the loss
    strictly convex, so an optimum exists even for single-class or empty training data.
    """

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        log_odds = features.times(weights) + params[-1]
        softplus = np.logaddexp(0, log_odds)
        errors = np.exp(log_odds - softplus) - labels
        loss = np.sum(softplus - labels * log_odds) + penalty * (
            weights.sum() + params @ params / 2
        )
        gradient = np.append(features.transposed_times(errors) + penalty, errors.sum())
        return loss, gradient + penalty * params

    lower_bounds = np.append(np.zeros(features.shape[1]), -np.inf)
    params = lookahead = np.zeros(len(lower_bounds))
    step_size, momentum_steps = 1.0, 0
    while True:
        loss, gradient = compute_loss_and_gradient(lookahead)
        while True:
            delta = (
                np.maximum(lookahead - step_size * gradient, lower_bounds) - lookahead
            )
            if np.abs(delta).max() < _TOLERANCE * step_size:
                return (lookahead + delta)[:-1], float(lookahead[-1] + delta[-1])
            if compute_loss_and_gradient(lookahead + delta)[
                0
            ] <= loss + gradient @ delta + delta @ delta / (2 * step_size):
                break
            step_size /= 2
        update = lookahead + delta - params
        momentum_steps = momentum_steps + 1 if delta @ update > 0 else 0
        params = params + update
        lookahead = params + momentum_steps / (momentum_steps + 3) * update
        step_size *= 1.1
