"""Vectorised Newton solver for fitting many small logistic regression models at once.

Coefficient vectors start with the intercept. Spark tasks compute ``loss_terms`` for their blocks of
examples. The terms are summed across blocks, and ``minimise`` uses them to update the coefficients.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Serialise this module with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Convergence threshold on step size. The remaining error is about the square of the final step.
TOLERANCE = 1e-4
MAX_PASSES = 200

# Step size is capped at this value plus the largest absolute coefficient.
_MAX_STEP = 10.0

# Inputs may be perfectly collinear, and on very large datasets the penalty is too weak to keep the
# Hessian well conditioned. This fraction of its trace is added to the diagonal. It does not change
# the optimum, and keeps the rounding error of a step near 1e-16 / _DAMPING.
_DAMPING = 1e-11

# Chunk size in rows times models; small enough to fit in the CPU cache.
_CELLS_PER_CHUNK = 32_768

# One logarithm covers _ROWS_PER_LOGARITHM examples. Above a log-odds error of _LINEAR_FROM the loss
# is linear to machine precision; up to that threshold the product of their odds cannot overflow.
_ROWS_PER_LOGARITHM = 16
_LINEAR_FROM = 40.0


@dataclass(frozen=True)
class Penalties:
    """Per-model quadratic penalty ``(b - centre)' matrix (b - centre) / 2`` on coefficients ``b``.

    Coefficients outside the ``free`` mask are fixed at 0.
    """

    matrix: np.ndarray
    centre: np.ndarray
    free: np.ndarray

    def repeated(self, repeats: int) -> "Penalties":
        """Repeat each penalty for ``repeats`` consecutive models."""
        return Penalties(
            *(np.repeat(array, repeats, axis=0) for array in vars(self).values())
        )


def n_loss_terms(n_coefs: int) -> int:
    """Return the combined length of the loss, gradient and upper triangle of the Hessian."""
    return 1 + n_coefs + n_coefs * (n_coefs + 1) // 2


def loss_terms(signed_inputs: np.ndarray, coefs: np.ndarray) -> np.ndarray:
    """Compute the loss terms for each coefficient vector, summed over the examples.

    ``signed_inputs`` has one row per example: ``[1, *inputs]``, negated if its label is 0.
    """
    n_coefs = signed_inputs.shape[1]
    negated_coefs = np.ascontiguousarray(-coefs.T)
    terms = np.zeros((n_loss_terms(n_coefs), len(coefs)))
    chunks = _chunks(signed_inputs, len(coefs))
    buffers = np.empty((2, max(map(len, chunks), default=0), len(coefs)))
    for chunk in chunks:
        neg_margin, scratch = buffers[:, : len(chunk)]
        np.matmul(chunk, negated_coefs, out=neg_margin)
        if neg_margin.max(initial=0) > _LINEAR_FROM:
            terms[0] += np.maximum(neg_margin - _LINEAR_FROM, 0).sum(axis=0)
            np.minimum(neg_margin, _LINEAR_FROM, out=neg_margin)
        odds = np.exp(neg_margin, out=neg_margin)
        terms[0] += _sum_log1p(odds)
        p_correct = np.divide(1, np.add(odds, 1, out=scratch), out=scratch)
        residual = np.multiply(odds, p_correct, out=odds)
        terms[1 : 1 + n_coefs] -= chunk.T @ residual
        terms[1 + n_coefs :] += _hessian_terms(
            chunk, np.multiply(residual, p_correct, out=p_correct)
        )
    return terms.T


def compute_grouped_loss_terms(
    signed_inputs: np.ndarray, sizes: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    """Compute ``loss_terms`` with a separate contiguous group of examples for each model."""
    loss, residual, curvature = _pointwise_loss_terms(
        np.einsum("ij,ij->i", signed_inputs, np.repeat(coefs, sizes, axis=0))
    )
    offsets = np.cumsum(sizes) - sizes
    terms = (
        loss[:, None],
        -residual[:, None] * signed_inputs,
        curvature[:, None] * _pairwise_products(signed_inputs),
    )
    return np.hstack([np.add.reduceat(term, offsets) for term in terms])


def count_positive(inputs: np.ndarray, coefs: np.ndarray) -> np.ndarray:
    """Count the rows of ``inputs`` that each model predicts as positive (log-odds above 0)."""
    chunks = _chunks(inputs, len(coefs))
    return sum(np.count_nonzero(coefs @ chunk.T > 0, axis=1) for chunk in chunks)


def unpack_hessians(terms: np.ndarray, n_coefs: int) -> np.ndarray:
    """Rebuild the full symmetric Hessians from the packed loss terms."""
    rows, columns = np.triu_indices(n_coefs)
    hessians = np.empty((len(terms), n_coefs, n_coefs))
    hessians[:, rows, columns] = hessians[:, columns, rows] = terms[:, 1 + n_coefs :]
    return hessians


def minimise(
    evaluate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    start: np.ndarray,
    penalties: Penalties,
    tolerance: float = TOLERANCE,
) -> np.ndarray:
    """Return the coefficients that minimise each model's penalised loss.

    ``evaluate(model_indices, trial_coefs)`` returns the loss terms of those models, and is called
    once per pass for all unconverged models. Trial coefficients are rounded to a grid finer than
    the tolerance, so models with nearly the same optimum can share an evaluation.
    """
    grid_spacing = tolerance / 2
    coefs = np.where(penalties.free, start, 0.0)
    prev_objective = np.full(len(coefs), np.inf)
    step = np.zeros_like(coefs)
    active = np.arange(len(coefs))
    for _ in range(MAX_PASSES):
        if not len(active):
            return coefs + step
        trial_coefs = (
            np.rint((coefs[active] + step[active]) / grid_spacing) * grid_spacing
        )
        objective, newton_step = _newton_step(
            evaluate(active, trial_coefs), trial_coefs, penalties, active
        )

        # Backtrack on large steps that worsen the objective. Small ones are within rounding noise.
        is_large_step = np.abs(step[active]).max(axis=1) > 16 * tolerance
        overshot = is_large_step & ~(objective <= prev_objective[active])
        step[active[overshot]] /= 2
        accepted = active[~overshot]
        coefs[accepted], step[accepted] = trial_coefs[~overshot], newton_step[~overshot]
        prev_objective[accepted] = objective[~overshot]
        if not np.isfinite(step).all():
            raise ArithmeticError("A logistic fit met an input that is not finite")
        active = active[overshot | (np.abs(step[active]).max(axis=1) > tolerance)]
    raise ArithmeticError(
        f"{len(active)} logistic fits did not converge in {MAX_PASSES} passes"
    )


def _newton_step(
    terms: np.ndarray,
    coefs: np.ndarray,
    penalties: Penalties,
    model_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's penalised objective and damped Newton step at ``coefs``."""
    n_coefs = coefs.shape[1]
    matrix = penalties.matrix[model_indices]
    free_mask = penalties.free[model_indices]
    offset = coefs - penalties.centre[model_indices]
    penalty_gradient = np.einsum("kij,kj->ki", matrix, offset)
    objective = terms[:, 0] + (offset * penalty_gradient).sum(axis=1) / 2
    gradient = (terms[:, 1 : 1 + n_coefs] + penalty_gradient) * free_mask
    hessian = (
        (unpack_hessians(terms, n_coefs) + matrix)
        * free_mask[:, :, None]
        * free_mask[:, None, :]
    )
    damping = _DAMPING * np.trace(hessian, axis1=1, axis2=2)[:, None] + ~free_mask
    hessian += damping[:, :, None] * np.eye(n_coefs)
    step = -np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]
    # Clip the step: a nearly flat loss makes it huge, and backtracking would take many passes.
    max_step = _MAX_STEP + np.abs(coefs).max(axis=1, keepdims=True)
    return objective, step / np.maximum(
        1, np.abs(step).max(axis=1, keepdims=True) / max_step
    )


def _pointwise_loss_terms(
    margin: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss, negated first derivative and second derivative at each margin."""
    odds = np.exp(-np.abs(margin))
    p_max = 1 / (1 + odds)
    p_min = odds * p_max
    loss = np.log1p(odds) - np.minimum(margin, 0)
    return loss, np.where(margin > 0, p_min, p_max), p_min * p_max


def _sum_log1p(odds: np.ndarray) -> np.ndarray:
    """Sum ``log(1 + odds)`` per column with few logarithms, preserving precision for tiny odds."""
    for _ in range(_ROWS_PER_LOGARITHM.bit_length() - 1):
        if len(odds) % 2:
            break
        first_half = odds[: len(odds) // 2]
        second_half = odds[len(odds) // 2 :]
        odds = first_half * second_half
        odds += first_half
        odds += second_half
    return np.log1p(odds).sum(axis=0)


def _hessian_terms(rows: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Sum the ``_pairwise_products`` of the rows, weighted by each column of ``curvature``."""
    if curvature.shape[1] != 1:
        return _pairwise_products(rows).T @ curvature
    indices = np.arange(rows.shape[1])
    return ((rows * curvature).T @ rows)[indices[:, None] <= indices, None]


def _pairwise_products(rows: np.ndarray) -> np.ndarray:
    """Return the product of each pair of columns, in upper-triangular order."""
    columns = np.ascontiguousarray(rows.T)
    n_cols = rows.shape[1]
    products = np.empty((n_cols * (n_cols + 1) // 2, len(rows)))
    offset = 0
    for index, column in enumerate(columns):
        np.multiply(
            column, columns[index:], out=products[offset : offset + n_cols - index]
        )
        offset += n_cols - index
    return products.T


def _chunks(rows: np.ndarray, n_models: int) -> list[np.ndarray]:
    chunk_size = min(max(_CELLS_PER_CHUNK // max(n_models, 1), 32), 2048)
    chunk_size -= chunk_size % _ROWS_PER_LOGARITHM
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]
