"""Training pipeline that builds a tuned failure model from sensor readings."""

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.errors import TrainingError
from wearcast.functions.metrics import confusion_counts, rates
from wearcast.layout import (
    LABEL,
    MEDIAN,
    MODEL_INPUTS,
    RANDOM_FIFTH,
    REGIME_MEDIAN,
    Holdout,
    Layout,
)
from wearcast.operators import splits
from wearcast.operators.baselines import THRESHOLDS, Baselines, fit_baselines
from wearcast.operators.features import (
    fill_model_inputs,
    select_input_sources,
    is_usable,
    build_series_features,
)
from wearcast.operators.logistic import TrainingSet
from wearcast.operators.scaling import MEANS, SCALES, learn_scaler, standardise
from wearcast.operators.scoring import PRED, Scorer
from wearcast.operators.splits import FOLD, SPLIT, TEST, TRAIN
from wearcast.operators.tuning import (
    CANDIDATES,
    QUARTERS,
    Candidate,
    TuningResult,
    tune,
)
from wearcast.session import run_concurrently
from wearcast.sources.models import FailureModel
from wearcast.sources.staging import stage

# Sentinel threshold for a sensor with no values in the training data, so it is never flagged high.
UNREACHABLE_THRESHOLD = sys.float_info.max


@dataclass(frozen=True)
class Training:
    """A trained model, its tuning result, and the examples with their ``split`` column."""

    model: FailureModel
    tuned: TuningResult
    examples: DataFrame
    layout: Layout

    def scored_examples(self) -> DataFrame:
        """Score the examples with the trained model."""
        return Scorer.of(self.model, self.layout).score_features(self.examples)

    def report(self) -> DataFrame:
        """Return one row with the split sizes, best hyperparameters and holdout metrics."""
        best_candidate = self.tuned.candidate
        is_test = F.col(SPLIT) == TEST
        counts = self.scored_examples().agg(
            F.count_if(~is_test).alias("n_train"),
            F.count_if(is_test).alias("n_test"),
            F.lit(best_candidate.cs).alias("cs"),
            F.lit(best_candidate.weight_0).alias("weight_0"),
            F.lit(best_candidate.penalize_intercept).alias("penalize_intercept"),
            F.lit(self.tuned.c).alias("c"),
            *confusion_counts(F.when(is_test, F.col(LABEL)), F.col(PRED)),
        )
        return counts.select("*", *rates("precision", "recall", "f1"))


def train(
    readings: DataFrame,
    layout: Layout,
    holdout: Holdout = RANDOM_FIFTH,
    *,
    model_id: int = 1,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> Training:
    """Label the readings, split off a holdout set, tune hyperparameters and refit the best model.

    Labels and rolling features are computed over all readings. Baselines, scaling and coefficients
    are fitted on the training split only. The model records ``layout.features`` and the holdout.
    """
    layout.check(readings, labelled=True)
    if not layout.sensors:
        raise TrainingError(
            "Training needs a sensor, but the readings have no fractional column"
        )
    usable_readings = build_series_features(readings, layout).filter(is_usable())
    examples = split_examples(usable_readings, layout, holdout)

    train_examples = examples.filter(F.col(SPLIT) == TRAIN)
    baselines, train_with_folds = run_concurrently(
        readings.sparkSession,
        lambda: fit_baselines(train_examples, layout),
        lambda: splits.with_folds(train_examples, LABEL, layout.key, halvings=2),
    )
    inputs = fill_model_inputs(
        baselines.measure(train_with_folds, layout), layout.features
    )
    scaler = learn_scaler(inputs)
    with TrainingSet(
        standardise(inputs, scaler), MODEL_INPUTS, LABEL, FOLD
    ) as training_set:
        if not training_set.has_both_labels(QUARTERS):
            n_negative, n_positive = training_set.class_sizes(QUARTERS)
            raise TrainingError(
                "Training needs both labels, but the training rows hold "
                f"{n_negative} with label 0 and {n_positive} with label 1"
            )
        tuning_result = tune(training_set, candidates)
    model = build_failure_model(
        model_id, layout, holdout, baselines, scaler.values, tuning_result.terms
    )
    return Training(model, tuning_result, examples, layout)


def split_examples(
    readings: DataFrame, layout: Layout, holdout: Holdout, *extra_cols: str
) -> DataFrame:
    """Stage the ``select_input_sources`` columns of usable readings and add a ``split`` column."""
    time_cols = {holdout.latest_by} - {None, *layout.key}
    examples = stage(select_input_sources(readings, layout, *time_cols, *extra_cols))
    return splits.with_holdout_split(examples, layout.key, holdout)


def build_failure_model(
    model_id: int,
    layout: Layout,
    holdout: Holdout,
    baselines: Baselines,
    scaling: Mapping[str, list[float]],
    terms: Sequence[float],
) -> FailureModel:
    """Build a model from its fitted components; ``scaling`` holds ``MEANS`` and ``SCALES``."""
    thresholds_by_index = dict(enumerate(baselines.overall.values[THRESHOLDS]))
    thresholds = [
        thresholds_by_index.get(index) for index in range(len(layout.sensors))
    ]
    return FailureModel(
        model_id=model_id,
        trained_at=datetime.now(UTC),
        intercept=terms[0],
        coefficients=list(terms[1:]),
        means=scaling[MEANS],
        scales=scaling[SCALES],
        thresholds=[
            UNREACHABLE_THRESHOLD if value is None else value for value in thresholds
        ],
        median_sum=baselines.overall.values[MEDIAN],
        regime_medians=baselines.regimes.table.withColumnRenamed(
            REGIME_MEDIAN, "median_sum"
        ),
        max_regimes=baselines.regimes.max_rows,
        sensors=list(layout.sensors),
        features=layout.features,
        holdout=holdout,
    )
