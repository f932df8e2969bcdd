"""Out-of-sample validation of the training pipeline, holding out one group at a time."""

from collections.abc import Callable
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wearcast.functions.columns import typed_literal
from wearcast.functions.metrics import logistic_loss, rates
from wearcast.functions.rowwise import ordered_sum, count_true, is_high
from wearcast.layout import (
    DEVIATION,
    HIGH_COUNT,
    LABEL,
    MEDIAN,
    MODEL_INPUTS,
    REGIME_DEVIATION,
    REGIME_MEDIAN,
    SENSOR_MAX,
    SUM,
    SUM_MEAN,
    SUM_STD,
    Layout,
)
from wearcast.operators.baselines import THRESHOLDS, fit_baselines
from wearcast.operators.evaluation import TARGET, summarise_scores
from wearcast.operators.features import fill_model_inputs
from wearcast.operators.logistic import (
    DEFAULT_OBJECTIVE,
    TERMS,
    Fit,
    Objective,
    TrainingSet,
)
from wearcast.operators.lookups import KeyedLookup, stage_lookup
from wearcast.operators.quantiles import Pooling
from wearcast.operators.scaling import (
    FITTED_ROWS,
    MEANS,
    SCALES,
    compute_scaling_statistics,
)
from wearcast.operators.scoring import PROBABILITY, log_odds, with_prediction
from wearcast.sources.outputs import AppendTable
from wearcast.sources.staging import scratch_path, staging_scope
from wearcast.sources.tables import create_small_dataframe

# Number of trials that share data scans and a single cached copy of the examples.
TRIALS_PER_BATCH = 16

_TRIAL = "_trial"
_SHARED_INPUTS = (SUM, SUM_MEAN, SENSOR_MAX, SUM_STD)
_MODELS = f"{_TRIAL} int, {FITTED_ROWS} bigint, " + ", ".join(
    f"{name} array<double>" for name in (TERMS, MEANS, SCALES)
)
_RESULTS = "n_train bigint, n_test bigint, f1 double, auc double, log_loss double"


def validate_by_part(
    examples: DataFrame,
    layout: Layout,
    part: str,
    trains: Callable[[Column, Column], Column],
    objective: Objective = DEFAULT_OBJECTIVE,
) -> DataFrame:
    """Evaluate each ``part`` group using baselines, scaling and a model fitted on other groups.

    Args:
        examples: usable readings with the ``select_input_sources`` columns; read more than once.
        part: a non-null grouping column, such as the month or the site.
        trains: a predicate on an example's group and the test group that selects the training
            examples. It must be false when the two are equal.

    Returns:
        ``part``, ``n_train``, ``n_test``, ``f1``, ``auc`` and ``log_loss`` for each group whose
        training rows contain both labels.
    """
    spark = examples.sparkSession
    part_type = examples.schema[part].dataType
    scores_table = AppendTable(spark, scratch_path(spark, "trial-scores"))

    def run_trials(batch: tuple) -> DataFrame:
        test_parts = F.lit(list(batch)).cast(ArrayType(part_type))
        trial_ids = typed_literal(list(range(len(batch))), "array<int>")
        pooling = Pooling(
            part, _TRIAL, trial_ids, trains(F.col(part), F.get(test_parts, _TRIAL))
        )
        baselines = fit_baselines(examples, layout, pooling)

        def with_model_inputs(df: DataFrame) -> DataFrame:
            return fill_model_inputs(baselines.measure(df, layout), layout.features)

        scalers = compute_scaling_statistics(
            with_model_inputs(pooling.copies(examples)), [_TRIAL]
        )
        trial_stats = (
            scalers.join(baselines.overall.table, _TRIAL).toArrow().to_pylist()
        )
        train_filters = [
            trains(F.col(part), test_parts[trial[_TRIAL]]) for trial in trial_stats
        ]
        fitted_trials = _fit_trials(
            examples, layout, baselines.regimes, trial_stats, train_filters, objective
        )
        models = KeyedLookup(
            create_small_dataframe(spark, fitted_trials, _MODELS),
            [_TRIAL],
            len(fitted_trials),
        )
        test_trial_id = (F.array_position(test_parts, F.col(part)) - 1).cast("int")
        test_examples = models.attach(
            examples.withColumn(_TRIAL, test_trial_id), "inner"
        )
        return with_prediction(with_model_inputs(test_examples)).select(
            part,
            F.col(FITTED_ROWS).alias("n_train"),
            PROBABILITY,
            F.col(LABEL).alias(TARGET),
            logistic_loss(log_odds(), F.col(LABEL)).alias("loss"),
        )

    part_values = (row[0] for row in examples.select(part).distinct().toLocalIterator())
    for batch_id, batch in enumerate(batched(part_values, TRIALS_PER_BATCH)):
        with staging_scope():
            scores_table.append(run_trials(batch), batch_id)
    scores = scores_table.read()
    if scores is None:
        return create_small_dataframe(
            spark, [], f"{part} {part_type.simpleString()}, {_RESULTS}"
        )
    return summarise_scores(scores, [part, "n_train"], {"loss": F.col("loss")}).select(
        part,
        "n_train",
        F.col("n").alias("n_test"),
        *rates("f1"),
        "auc",
        (F.col("loss") / F.col("n")).alias("log_loss"),
    )


def _fit_trials(
    examples: DataFrame,
    layout: Layout,
    regimes: KeyedLookup,
    trials: list[dict],
    train_filters: list[Column],
    objective: Objective,
) -> list[dict]:
    """Fit each trial whose training rows contain both labels; return its statistics and ``TERMS``.

    Each example is cached once, with the two per-trial values that are not linear in its other
    inputs: the high-sensor count and the regime median. Tasks derive the remaining inputs.
    """
    if not trials:
        return []
    medians_by_trial = F.map_from_entries(
        F.collect_list(F.struct(_TRIAL, REGIME_MEDIAN))
    ).alias("_medians")
    medians = stage_lookup(
        regimes.table.groupBy(*layout.regime).agg(medians_by_trial), layout.regime
    )
    trial_mask = ordered_sum(
        (
            is_train.cast("int") * (1 << bit)
            for bit, is_train in enumerate(train_filters)
        ),
        F.lit(0),
    )
    train_examples = (
        medians.attach(examples).withColumn("_trials", trial_mask).filter("_trials > 0")
    )
    train_examples = train_examples.fillna(
        layout.features.warm_up_fill, [SUM_MEAN, SUM_STD]
    )

    cached_cols = [F.col(name) for name in _SHARED_INPUTS]
    for trial in trials:
        thresholds = map(F.lit, trial[THRESHOLDS])
        cached_cols.append(
            count_true(list(map(is_high, layout.sensor_values, thresholds)))
        )
        cached_cols.append(
            F.coalesce(F.col("_medians")[trial[_TRIAL]], F.lit(trial[MEDIAN]))
        )
    cached_cols = [
        column.cast("double").alias(f"_{index}")
        for index, column in enumerate(cached_cols)
    ]
    views = np.array(
        [
            _build_view_matrix(trial, index, len(cached_cols))
            for index, trial in enumerate(trials)
        ]
    )

    with TrainingSet(
        train_examples, cached_cols, LABEL, "_trials", views
    ) as training_set:
        fits = [
            Fit(
                objective,
                tuple(part for part in training_set.parts if part >> index & 1),
                index,
            )
            for index in range(len(trials))
        ]
        fits = [fit for fit in fits if training_set.has_both_labels(fit.parts)]
        fitted_terms = training_set.fit(fits).tolist()
    return [trials[fit.view] | {TERMS: terms} for fit, terms in zip(fits, fitted_terms)]


def _build_view_matrix(trial: dict, place: int, n_cached: int) -> np.ndarray:
    """Build the matrix that maps ``[1, *cached columns]`` to a trial's standardised inputs."""
    intercept, *columns = np.eye(1 + n_cached)
    inputs = dict(zip(_SHARED_INPUTS, columns))
    inputs[HIGH_COUNT], regime_median = columns[len(_SHARED_INPUTS) + 2 * place :][:2]
    inputs[REGIME_DEVIATION] = inputs[SUM] - regime_median
    inputs[DEVIATION] = inputs[SUM] - trial[MEDIAN] * intercept
    unscaled = np.column_stack([inputs[name] for name in MODEL_INPUTS])
    return np.column_stack(
        [intercept, (unscaled - np.outer(intercept, trial[MEANS])) / trial[SCALES]]
    )
