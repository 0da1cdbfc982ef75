"""Cumulative-link ordinal regression: P(grade > j) = sigmoid(x . w - threshold j).

All grades share the weights w and differ only in their ordered thresholds. See McCullagh,
"Regression Models for Ordinal Data" (1980).
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 20_000
_LBFGS_HISTORY_SIZE = 10
# The fit has converged when the objective's relative improvement over the history window is below this.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def grade_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of each grade, with one row per score."""
    return -np.diff(_sigmoid(scores[:, None] - thresholds), axis=1, prepend=1, append=0)


def _loss_and_gradient(
    features: SparseMatrix, grades: np.ndarray, params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient.

    The loss is infinite if the thresholds are not strictly increasing.
    """
    weights, thresholds = np.split(params, [features.shape[1]])
    if np.any(np.diff(thresholds) <= 0):
        return np.inf, np.zeros_like(params)
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = features.times(weights)
    lower_logits = scores - edges[grades]
    upper_logits = scores - edges[grades + 1]
    widths = np.diff(edges)
    losses = (
        np.logaddexp(0, -lower_logits)
        + np.logaddexp(0, upper_logits)
        - np.log(-np.expm1(-widths))[grades]
    )
    width_term = (1 / np.expm1(widths))[grades]
    grad_lower = _sigmoid(-lower_logits) + width_term
    grad_upper = -_sigmoid(upper_logits) - width_term
    grad_edges = np.bincount(grades, grad_lower, len(edges)) + np.bincount(
        grades + 1, grad_upper, len(edges)
    )
    return losses.sum(), np.concatenate(
        [features.transposed().times(-grad_lower - grad_upper), grad_edges[1:-1]]
    )


def _lbfgs_direction(
    gradient: np.ndarray, history: deque, scales: np.ndarray
) -> np.ndarray:
    """Multiply ``gradient`` by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    direction /= scales
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ (grad_diff / scales))
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def fit_ordinal(
    features: SparseMatrix, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds by maximum likelihood, with an L1 ``penalty`` on the weights.

    ``grades`` must contain every value from 0 to its maximum. The problem is convex and is solved with
    orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007), which allows weights to be exactly zero.
    """
    grade_cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    params = np.concatenate(
        [np.zeros(features.shape[1]), np.log(grade_cdf / (1 - grade_cdf))]
    )
    penalties = np.append(np.full(features.shape[1], penalty), np.zeros(len(grade_cdf)))
    squared_norms = np.bincount(features.columns, features.values**2, features.shape[1])
    scales = np.append(squared_norms + 1, np.full(len(grade_cdf), len(grades)))
    loss, gradient = _loss_and_gradient(features, grades, params)
    objectives = [loss]
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while len(objectives) <= _LBFGS_HISTORY_SIZE or objectives[
        -_LBFGS_HISTORY_SIZE - 1
    ] > objectives[-1] * (1 + _TOLERANCE):
        if len(objectives) > _MAX_ITERATIONS:
            raise RuntimeError(
                f"the regression did not settle in {_MAX_ITERATIONS} steps"
            )
        subgradient_at_zero = np.sign(gradient) * np.maximum(
            np.abs(gradient) - penalties, 0
        )
        pseudo_gradient = np.where(
            params == 0, subgradient_at_zero, gradient + penalties * np.sign(params)
        )
        direction = -_lbfgs_direction(pseudo_gradient, history, scales)
        orthant = np.sign(np.where(params == 0, -pseudo_gradient, params))
        while True:
            new_params = params + direction
            new_params[(np.sign(new_params) != orthant) & (penalties > 0)] = 0
            loss, new_gradient = _loss_and_gradient(features, grades, new_params)
            objective = loss + penalties @ np.abs(new_params)
            if objective <= objectives[-1] + 1e-4 * min(
                pseudo_gradient @ (new_params - params), 0
            ):
                break
            direction /= 2
        step = new_params - params
        grad_diff = (new_gradient - gradient) * (new_params != params)
        if step @ grad_diff > 1e-12:
            history.append((step, grad_diff))
        params, gradient = new_params, new_gradient
        objectives.append(objective)
    return tuple(np.split(params, [features.shape[1]]))
