"""Cumulative-link (proportional-odds) regression on sparse rows.

A row's score is the dot product of its features and the shared weights. The probability that its
grade exceeds the k-th grade is ``sigmoid(score - thresholds[k])``. The thresholds are increasing,
so these probabilities decrease with k.
"""

from collections import deque
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from wearcast.llm.arrays import counts_to_offsets, run_sums

_MAX_PASSES = 12
_NEW_COLUMNS_PER_PASS = 256
_MAX_STEPS = 150
_LBFGS_HISTORY_SIZE = 8
# Stop when the total log-likelihood gain over the history window is within statistical noise.
_LOSS_TOLERANCE = 0.5
# Estimated loss curvature of one well-fitted row. Affects convergence speed, not the optimum.
_ROW_CURVATURE = 1e-3


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix. Duplicate column entries within a row are summed."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return run_sums(
            weights.take(self.columns) * self.values, self.offsets, np.float64
        )

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        terms = np.repeat(row_weights, np.diff(self.offsets)) * self.values
        return np.bincount(self.columns, terms, n_columns)

    def column_squares(self, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, np.square(self.values), n_columns)

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return the submatrix of the columns selected by ``column_mask``."""
        entry_mask = column_mask[self.columns]
        columns = np.searchsorted(np.flatnonzero(column_mask), self.columns[entry_mask])
        return SparseRows(
            counts_to_offsets(run_sums(entry_mask, self.offsets)),
            columns,
            self.values[entry_mask],
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_ordinal(
    blocks: Sequence[SparseRows],
    levels: np.ndarray,
    n_columns: int,
    penalty: float,
    lasso: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L2 ``penalty`` on the weights.

    ``lasso`` adds an L1 penalty, which keeps uninformative weights at 0. Each pass therefore
    optimises only the active set plus the few columns whose gradients most exceed their L1 penalty.

    Rows are passed in blocks to keep intermediate arrays small. ``levels`` encodes their grades as
    consecutive integers from 0. The thresholds are parameterised as the first threshold and the
    logarithms of the subsequent gaps, which keeps them ordered.
    """
    n_thresholds = int(levels.max())
    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    thresholds = np.log(cdf / (1 - cdf))
    point = np.concatenate(
        [thresholds[:1], np.log(np.diff(thresholds)), np.zeros(n_columns)]
    )
    l1_penalties = np.append(np.zeros(n_thresholds), np.broadcast_to(lasso, n_columns))
    active = l1_penalties == 0
    for _ in range(_MAX_PASSES):
        active_blocks = [block.only(active[n_thresholds:]) for block in blocks]
        preconditioner = _diagonal_preconditioner(
            active_blocks, levels, np.count_nonzero(active) - n_thresholds, penalty
        )
        objective = partial(_objective, active_blocks, levels, penalty)
        point[active] = _minimise(
            objective, point[active], preconditioner, l1_penalties[active]
        )

        violation = np.abs(_objective(blocks, levels, penalty, point)[1]) - l1_penalties
        candidates = np.flatnonzero(~active & (violation > 0))
        if not len(candidates):
            break
        active = (l1_penalties == 0) | (point != 0)
        active[
            candidates[
                np.argsort(-violation[candidates], kind="stable")[
                    :_NEW_COLUMNS_PER_PASS
                ]
            ]
        ] = True
    return point[n_thresholds:], np.cumsum(_threshold_increments(point[:n_thresholds]))


def _threshold_increments(parameters: np.ndarray) -> np.ndarray:
    """Return the first threshold followed by the gaps between consecutive thresholds."""
    return np.append(parameters[0], np.exp(parameters[1:]))


def _diagonal_preconditioner(
    blocks: Sequence[SparseRows], levels: np.ndarray, n_columns: int, penalty: float
) -> np.ndarray:
    """Estimate the inverse curvature of each parameter.

    Without preconditioning, features present in every text would force step sizes so small that
    the weights of rare words would barely change.
    """
    squared_norms = sum(block.column_squares(n_columns) for block in blocks)
    curvatures = penalty + _ROW_CURVATURE * np.append(
        np.full(levels.max(), len(levels)), squared_norms
    )
    return np.divide(1, curvatures, np.zeros_like(curvatures), where=curvatures > 0)


def _objective(
    blocks: Sequence[SparseRows], levels: np.ndarray, penalty: float, point: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised loss and its gradient at ``point``."""
    increments = _threshold_increments(point[: levels.max()])
    weights = point[levels.max() :]
    scores = [block.times(weights) for block in blocks]
    loss, score_grad, threshold_grad = _loss_and_gradients(
        np.concatenate(scores), increments, levels
    )
    increment_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
        1, increments[1:]
    )
    weight_grad = penalty * weights
    for block, block_grad in zip(
        blocks, np.split(score_grad, np.cumsum(list(map(len, scores))))
    ):
        weight_grad += block.transposed_times(block_grad, len(weights))
    return loss + penalty / 2 * _dot(weights, weights), np.concatenate(
        [increment_grad, weight_grad]
    )


def _loss_and_gradients(
    scores: np.ndarray, increments: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients for the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], np.cumsum(increments), [np.inf]])
    gaps = np.concatenate([[np.inf], increments[1:], [np.inf]])[levels]
    logit_below = bounds[levels] - scores
    logit_above = scores - bounds[levels + 1]
    # Factor each grade's probability into three terms to avoid catastrophic cancellation.
    gap_factor = -np.expm1(-gaps)
    loss = np.sum(
        np.logaddexp(0, logit_below) + np.logaddexp(0, logit_above) - np.log(gap_factor)
    )
    gap_grad = np.exp(-gaps) / gap_factor
    bound_grad = np.bincount(levels, sigmoid(logit_below) + gap_grad, len(bounds))
    bound_grad -= np.bincount(levels + 1, sigmoid(logit_above) + gap_grad, len(bounds))
    return loss, sigmoid(logit_above) - sigmoid(logit_below), bound_grad[1:-1]


def _minimise(
    objective: Callable,
    point: np.ndarray,
    preconditioner: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    """Minimise a smooth objective plus a weighted L1 penalty with orthant-wise L-BFGS (OWL-QN).

    The sum is not differentiable where a penalised parameter is 0, so such a parameter is clipped
    to 0 instead of changing sign, and leaves 0 only in a descent direction (Andrew and Gao, 2007).
    """

    def evaluate_with_l1(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        with np.errstate(all="ignore"):
            smooth_loss, smooth_grad = objective(parameters)
        return smooth_loss + _dot(l1_penalties, np.abs(parameters)), smooth_grad

    loss, grad = evaluate_with_l1(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    improvements = deque([np.inf], maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        at_zero = (l1_penalties > 0) & (point == 0)
        pseudo_grad = grad + np.where(
            at_zero,
            -grad.clip(-l1_penalties, l1_penalties),
            l1_penalties * np.sign(point),
        )
        step = -_quasi_newton_direction(pseudo_grad, history, preconditioner)
        step[at_zero & (step * pseudo_grad >= 0)] = 0
        while True:
            projected_step = np.where(
                (l1_penalties > 0) & (point * (point + step) < 0), -point, step
            )
            new_loss, new_grad = evaluate_with_l1(point + projected_step)
            if new_loss <= loss + 1e-4 * _dot(pseudo_grad, projected_step):
                break
            step /= 2
        grad_delta = np.where(projected_step != 0, new_grad - grad, 0)
        if _dot(projected_step, grad_delta) > 0:
            history.append((projected_step, grad_delta))
        improvements.append(loss - new_loss)
        point = point + projected_step
        loss = new_loss
        grad = new_grad
        if sum(improvements) < _LOSS_TOLERANCE:
            break
    return point


def _quasi_newton_direction(
    grad: np.ndarray, history: deque, preconditioner: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return preconditioner * grad / max(1, np.abs(preconditioner * grad).max())
    direction, alphas = grad.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= preconditioner * (
        _dot(step, grad_delta) / _dot(grad_delta, preconditioner * grad_delta)
    )
    for step, grad_delta in history:
        direction += (
            alphas.pop() - _dot(grad_delta, direction) / _dot(step, grad_delta)
        ) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads stall under load and vary the rounding."""
    return np.einsum("i,i", a, b)
