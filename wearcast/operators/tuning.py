"""Tune the regularisation strength and class weights with nested two-fold cross-validation."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import product

import numpy as np

from wearcast.operators import newton
from wearcast.operators.logistic import Fit, Objective, TrainingSet, class_weights

# Search space: the log10 bounds of C, the number of C values to try, and the weight of class 0.
C_EXPONENT_BOUNDS = (-4, 4)
GRID_SIZES = (1, 10, 100)
DEFAULT_GRID_SIZE = 10
CLASS_0_WEIGHTS = (0.0, 0.25, 0.5, 0.75)

# Looser step-size tolerance for fits that only rank candidates; leaves an error of about 0.00001.
RANKING_TOLERANCE = 4e-3

Parts = tuple[int, ...]
QUARTERS = (0, 1, 2, 3)


def c_grid(size: int = DEFAULT_GRID_SIZE) -> list[float]:
    """Return ``size`` log-spaced values of C, or only the lower bound if ``size`` is 1."""
    low, high = C_EXPONENT_BOUNDS
    return [
        10 ** (low + (high - low) * step / max(size - 1, 1)) for step in range(size)
    ]


@dataclass(frozen=True)
class Candidate:
    """A hyperparameter combination whose C is selected from a grid of ``cs`` values."""

    cs: int
    weight_0: float
    penalize_intercept: bool

    def objectives(self) -> list[Objective]:
        """Return one objective for each C in the candidate's grid, in ascending order."""
        weights = class_weights(self.weight_0)
        return [Objective(c, weights, self.penalize_intercept) for c in c_grid(self.cs)]


CANDIDATES = tuple(
    Candidate(*params) for params in product(GRID_SIZES, CLASS_0_WEIGHTS, (True, False))
)


@dataclass(frozen=True)
class TuningResult:
    """The result of a grid search, with the best candidate refitted on all examples."""

    mean_f1: list[float]
    candidate: Candidate
    c: float
    terms: list[float]


def best_score_index(scores: Sequence[float]) -> int:
    """Return the index of the highest score, taking the first in a tie."""
    return max(range(len(scores)), key=scores.__getitem__)


def split_into_folds(parts: Parts) -> tuple[Parts, Parts]:
    """Split ``parts`` into two cross-validation folds."""
    middle = len(parts) // 2
    return parts[:middle], parts[middle:]


class Search:
    """Cross-validation on a training set whose parts are the folds of ``splits.with_folds``.

    Fits in the same step share data scans. Fitted models are cached, and new fits are warm-started
    from the nearest cached models.
    """

    def __init__(
        self,
        training_set: TrainingSet,
        parts: Parts,
        tolerance: float = newton.TOLERANCE,
    ):
        self._training = training_set
        self._parts = parts
        self._tolerance = tolerance
        self._fitted: dict[Fit, np.ndarray] = {}

    def mean_accuracies(self, fits: Sequence[Fit]) -> list[float]:
        """Return each fit's mean accuracy from two-fold cross-validation over its parts."""
        unique_fits = list(dict.fromkeys(fits))
        trials = [
            (replace(fit, parts=train_parts), test_parts)
            for fit in unique_fits
            for train_parts, test_parts in (
                split_into_folds(fit.parts),
                split_into_folds(fit.parts)[::-1],
            )
        ]
        counts = self._test(trials)
        accuracies = [
            Fraction(tn + tp, max(tn + fp + fn + tp, 1)) for tn, fp, fn, tp in counts
        ]
        accuracy_by_fit = dict(zip(unique_fits, _pair_means(accuracies)))
        return [accuracy_by_fit[fit] for fit in fits]

    def mean_f1(self, candidates: Sequence[Candidate]) -> list[float]:
        """Return each candidate's mean F1 over both outer folds, tuning C on the training fold."""
        fold_a, fold_b = split_into_folds(self._parts)
        # A coarse grid is cheap to fit from scratch and provides warm starts for the finer grids.
        coarse_candidates = (
            replace(candidate, cs=DEFAULT_GRID_SIZE) for candidate in candidates
        )
        self._fit(
            Fit(objective, fold_a)
            for candidate in coarse_candidates
            for objective in candidate.objectives()
        )
        best_fits = self.choose(
            [(candidate, fold) for candidate in candidates for fold in (fold_a, fold_b)]
        )
        counts = self._test(
            [(fit, fold_b if fit.parts == fold_a else fold_a) for fit in best_fits]
        )
        return _pair_means(
            [Fraction(2 * tp, max(2 * tp + fp + fn, 1)) for _, fp, fn, tp in counts]
        )

    def choose(self, requests: Sequence[tuple[Candidate, Parts]]) -> list[Fit]:
        """For each candidate, select the C with the best cross-validated accuracy on its parts."""
        grids = [
            [Fit(objective, parts) for objective in candidate.objectives()]
            for candidate, parts in requests
        ]
        fits = [fit for grid in grids for fit in grid]
        accuracy_by_fit = dict(zip(fits, self.mean_accuracies(fits)))
        return [max(grid, key=accuracy_by_fit.__getitem__) for grid in grids]

    def refit(self, objective: Objective) -> np.ndarray:
        """Fit the objective on all parts to full precision and return the coefficients."""
        fits = [Fit(objective, self._parts)]
        return self._training.fit(fits, self._starts(fits))[0]

    def _test(self, trials: Sequence[tuple[Fit, Parts]]) -> list[list[int]]:
        fits, test_parts = zip(*trials)
        self._fit(fits)
        models = np.array([self._fitted[fit] for fit in fits])
        return self._training.confusion(models, test_parts).tolist()

    def _fit(self, fits: Iterable[Fit]) -> None:
        pending = [fit for fit in dict.fromkeys(fits) if fit not in self._fitted]
        self._fitted.update(
            zip(
                pending,
                self._training.fit(pending, self._starts(pending), self._tolerance),
            )
        )

    def _starts(self, fits: Sequence[Fit]) -> np.ndarray | None:
        """Interpolate warm starts from cached models that differ only in C and their parts."""
        coef_paths: dict[tuple, dict[float, np.ndarray]] = {}
        for fit, terms in self._fitted.items():
            coef_paths.setdefault(_objective_group_key(fit), {})[
                self._log_strength(fit)
            ] = terms
        if not fits or any(_objective_group_key(fit) not in coef_paths for fit in fits):
            return None
        warm_starts = np.empty((len(fits), self._training.width))
        for group_key, path in coef_paths.items():
            fit_indices = [
                index
                for index, fit in enumerate(fits)
                if _objective_group_key(fit) == group_key
            ]
            target_strengths, known_strengths = [
                self._log_strength(fits[index]) for index in fit_indices
            ], sorted(path)
            for term_index, values in enumerate(
                np.array([path[strength] for strength in known_strengths]).T
            ):
                warm_starts[fit_indices, term_index] = np.interp(
                    target_strengths, known_strengths, values
                )
        return warm_starts

    def _log_strength(self, fit: Fit) -> float:
        """Return log(C * example count), the log weight of the loss relative to the penalty.

        On similar data, fits with similar values have similar coefficients.
        """
        return float(
            np.log(
                fit.objective.c * max(self._training.class_sizes(fit.parts).sum(), 1)
            )
        )


def tune(
    training_set: TrainingSet, candidates: Sequence[Candidate] = CANDIDATES
) -> TuningResult:
    """Find the best candidate on a four-fold training set, reselect C on all folds, and refit."""
    search = build_nested_search(training_set)
    scores = search.mean_f1(candidates)
    best_candidate = candidates[best_score_index(scores)]
    (best_fit,) = search.choose([(best_candidate, QUARTERS)])
    return TuningResult(
        scores,
        best_candidate,
        best_fit.objective.c,
        search.refit(best_fit.objective).tolist(),
    )


def build_nested_search(training_set: TrainingSet) -> Search:
    """Build a nested cross-validation search over a training set split into 2 x 2 folds."""
    return Search(training_set, QUARTERS, RANKING_TOLERANCE)


def _objective_group_key(fit: Fit) -> tuple:
    objective = fit.objective
    return objective.weights, objective.penalize_intercept, objective.left_out


def _pair_means(scores: Sequence[Fraction]) -> list[float]:
    """Average consecutive pairs of scores. Exact fractions stop rounding from breaking ties."""
    return [
        float((first + second) / 2) for first, second in zip(scores[::2], scores[1::2])
    ]
