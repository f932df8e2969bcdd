"""Class-weighted, L2-regularised logistic regression for thousands of models at once.

A model search needs thousands of fits on the same few columns. Run sequentially, each would scan
the examples dozens of times. Here all models share one scan per Newton step: tasks compute partial
gradients and Hessians over their blocks, a ``groupBy`` aggregates them, and only the totals (about
45 values per model) are collected to the driver. The examples stay on the executors.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import block_tasks, newton
from wearcast.session import (
    cap_size_setting,
    overridden,
    limit_codegen_method_size,
    without_replanning,
)
from wearcast.sources.staging import ROW_GROUP_BYTES

# Array column holding a fitted model: the intercept, then the coefficients in input order.
TERMS = "_terms"

# An unpenalised intercept diverges on single-class data. These log-odds give a probability of 1.
CERTAIN_LOG_ODDS = 40.0

_SUMS_PER_TASK = 250_000

# Approximate Arrow batch size; keeps Python worker memory independent of partition size.
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Objective:
    """``c`` times the weighted sum of logistic losses, plus half the sum of squared coefficients.

    Attributes:
        weights: class weights for labels 0 and 1.
        penalize_intercept: whether the L2 penalty includes the intercept.
        left_out: zero-based indices of the inputs excluded from the model.
    """

    c: float = 1.0
    weights: tuple[float, float] = (1.0, 1.0)
    penalize_intercept: bool = False
    left_out: tuple[int, ...] = ()


@dataclass(frozen=True)
class Fit:
    """Specification of one model fit: its objective, training parts and input view."""

    objective: Objective
    parts: tuple[int, ...] = (0,)
    view: int = 0


def class_weights(weight_0: float) -> tuple[float, float]:
    """Return the class weights for labels 0 and 1, which sum to 1."""
    return weight_0, 1 - weight_0


# Failures are rare, so they get three times the weight unless a model search overrides it.
DEFAULT_OBJECTIVE = Objective(c=1.0, weights=class_weights(0.25))


def ridge_penalties(objectives: Sequence[Objective], n_coefs: int) -> newton.Penalties:
    """Build the L2 penalty for each objective, scaled by ``1 / c``."""
    matrix = np.array([np.eye(n_coefs) / objective.c for objective in objectives])
    free_mask = np.ones((len(objectives), n_coefs), dtype=bool)
    for index, objective in enumerate(objectives):
        matrix[index, 0, 0] *= objective.penalize_intercept
        free_mask[index, [1 + input_index for input_index in objective.left_out]] = (
            False
        )
    return newton.Penalties(matrix, np.zeros(free_mask.shape), free_mask)


class TrainingSet:
    """Context manager that caches training examples on the executors as dense blocks.

    Labels must be 0 or 1 and inputs must be finite. ``part`` names a column of zero-based subset
    IDs, such as validation folds, so each model can be fitted or evaluated on its own subsets.
    Blocks are recomputed from ``examples`` after executor loss.

    ``views`` are matrices that map ``[1, *cached_inputs]`` to ``[1, *model_inputs]``. They let
    models with different inputs or scaling share one copy of the examples.
    """

    def __init__(
        self,
        examples: DataFrame,
        inputs: Sequence[Column | str],
        label: str,
        part: str | None = None,
        views: np.ndarray | None = None,
    ):
        self.width = len(inputs) + 1 if views is None else views.shape[2]
        self._views = views
        rows = examples.select(
            (F.col(part) if part else F.lit(0)).cast("int").alias("_part"),
            F.col(label).cast("int"),
            *inputs,
        )
        self._blocks = rows.mapInArrow(block_tasks.pack, block_tasks.BLOCK_SCHEMA)
        spark = rows.sparkSession
        with (
            # Blocks are several times larger than their files, and a task loads its full partition.
            cap_size_setting(
                spark, "spark.sql.files.maxPartitionBytes", ROW_GROUP_BYTES
            ),
            limit_codegen_method_size(spark),
            _batch_by_row_count(spark),
        ):
            self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            sizes = self._blocks.groupBy("part", "label").agg(F.sum("n_rows")).collect()
            self._n_tasks = self._blocks.rdd.getNumPartitions()
        self._sizes = {(part, label): size for part, label, size in sizes}

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    @property
    def parts(self) -> list[int]:
        """Sorted IDs of the non-empty parts."""
        return sorted({part for part, _ in self._sizes})

    def class_sizes(self, parts: Sequence[int] = (0,)) -> np.ndarray:
        """Return the example counts for labels 0 and 1 across the given parts."""
        return np.array(
            [sum(self._sizes.get((p, label), 0) for p in parts) for label in (0, 1)]
        )

    def has_both_labels(self, parts: Sequence[int] = (0,)) -> bool:
        """Return whether both classes are present across the given parts."""
        return bool(self.class_sizes(parts).all())

    def fit(
        self,
        fits: Sequence[Fit],
        start: np.ndarray | None = None,
        tolerance: float = newton.TOLERANCE,
    ) -> np.ndarray:
        """Fit each model's intercept and coefficients. A warm ``start`` only saves scans."""
        coefs = (
            np.zeros((len(fits), self.width))
            if start is None
            else np.array(start, dtype=float)
        )
        solvable = []
        for index, fit in enumerate(fits):
            neg_weight, pos_weight = self.class_sizes(fit.parts) * fit.objective.weights
            if (neg_weight and pos_weight) or fit.objective.penalize_intercept:
                solvable.append(index)
                if start is None and not (neg_weight and pos_weight):
                    coefs[index, 0] = _one_class_intercept(
                        fit.objective.c * (pos_weight - neg_weight)
                    )
            else:
                coefs[index] = 0
                coefs[index, 0] = CERTAIN_LOG_ODDS * np.sign(pos_weight - neg_weight)

        def evaluate(model_indices: np.ndarray, trial_coefs: np.ndarray) -> np.ndarray:
            return self.loss_terms(
                [fits[solvable[i]] for i in model_indices], trial_coefs
            )

        if solvable:
            penalties = ridge_penalties(
                [fits[index].objective for index in solvable], self.width
            )
            coefs[solvable] = newton.minimise(
                evaluate, coefs[solvable], penalties, tolerance
            )
        return coefs

    def loss_terms(self, fits: Sequence[Fit], coefs: np.ndarray) -> np.ndarray:
        """Compute each fit's unpenalised loss, gradient and Hessian at ``coefs`` in one scan.

        These do not depend on the penalty, so fits that differ only in penalty can be deduplicated.
        The penalty matters less as the dataset grows, so more fits share the same computation.
        """
        key_to_index: dict[tuple, int] = {}
        dedup_keys = (
            (fit.parts, fit.view, fit.objective.weights, tuple(fit_coefs))
            for fit, fit_coefs in zip(fits, coefs.tolist())
        )
        indices = [
            key_to_index.setdefault(key, len(key_to_index)) for key in dedup_keys
        ]
        parts, view_indices, weights, unique_coefs = zip(*key_to_index)
        views = None if self._views is None else self._views[list(view_indices)]
        task = partial(
            block_tasks.sum_loss_terms,
            _index_by_part(parts),
            np.array(weights),
            np.array(unique_coefs),
            views,
        )
        return self._add_up(task, (len(key_to_index), newton.n_loss_terms(self.width)))[
            indices
        ]

    def mean_loss(self, coefs: np.ndarray, parts: tuple[int, ...] = (0,)) -> float:
        """Return the unweighted mean logistic loss of one model."""
        loss = self.loss_terms([Fit(Objective(), parts)], coefs[None])[0, 0]
        return float(loss / self.class_sizes(parts).sum())

    def confusion(
        self, coefs: np.ndarray, parts: Sequence[tuple[int, ...]]
    ) -> np.ndarray:
        """Compute each model's (tn, fp, fn, tp) counts on its entry of ``parts`` in one scan."""
        task = partial(block_tasks.sum_positives, _index_by_part(parts), coefs)
        pred_pos = self._add_up(task, (len(coefs), 2)).astype(np.int64)
        pred_neg = np.array([self.class_sizes(subset) for subset in parts]) - pred_pos
        return np.column_stack(
            [pred_neg[:, 0], pred_pos[:, 0], pred_neg[:, 1], pred_pos[:, 1]]
        )

    def _add_up(self, task: Callable, shape: tuple[int, int]) -> np.ndarray:
        partial_sums = self._blocks.mapInArrow(task, block_tasks.SUMS_SCHEMA)
        n_reducers = 1 + math.prod(shape) * self._n_tasks // _SUMS_PER_TASK
        totals = (
            partial_sums.repartition(n_reducers, "cell").groupBy("cell").sum("value")
        )
        spark = totals.sparkSession
        batch_size_key = "spark.sql.execution.arrow.maxBytesPerBatch"
        with without_replanning(spark), cap_size_setting(
            spark, batch_size_key, _BATCH_BYTES
        ):
            flat_indices, values = totals.toArrow().columns
        sums = np.zeros(shape)
        sums.flat[flat_indices.to_numpy()] = values.to_numpy()
        return sums


@contextmanager
def _batch_by_row_count(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches of fixed-width rows by row count only.

    With a byte limit, Spark recomputes the size of every column after each row it sends to Python.
    """
    with (
        cap_size_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 10_000),
        overridden(spark, "spark.sql.execution.arrow.maxBytesPerBatch", 2**31 - 1),
    ):
        yield


def _index_by_part(parts: Sequence[tuple[int, ...]]) -> dict[int, np.ndarray]:
    """Map each part ID to the indices of the entries that contain it."""
    indices_by_part = defaultdict(list)
    for index, subset in enumerate(parts):
        for part in subset:
            indices_by_part[part].append(index)
    return {part: np.array(indices) for part, indices in indices_by_part.items()}


def _one_class_intercept(signed_weight: float) -> float:
    """Approximate the optimal penalised intercept when only one class has non-zero weight.

    Newton's method would also converge to it, but only by one unit per scan.
    """
    log_weight = math.log1p(abs(signed_weight))
    return math.copysign(log_weight - math.log1p(log_weight), signed_weight)
