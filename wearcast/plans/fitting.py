"""Model fitting, regularisation paths and hyperparameter search."""

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.layout import FLEET_LAYOUT, LABEL, MODEL_INPUTS, TERM_NAMES
from wearcast.operators.baselines import fit_baselines
from wearcast.operators.features import (
    fill_model_inputs,
    select_input_sources,
    is_usable,
)
from wearcast.operators.logistic import (
    DEFAULT_OBJECTIVE,
    TERMS,
    Fit,
    Objective,
    TrainingSet,
)
from wearcast.operators.scaling import learn_scaler, standardise
from wearcast.operators.scoring import PROBABILITY, with_prediction
from wearcast.operators.splits import FOLD, SPLIT, TRAIN, split_by_time, with_folds
from wearcast.operators.tuning import (
    CANDIDATES,
    QUARTERS,
    Search,
    c_grid,
    best_score_index,
    build_nested_search,
)
from wearcast.plans.inputs import load_fleet_examples, load_labelled_readings
from wearcast.sources.staging import stage, staging_scope
from wearcast.sources.tables import create_small_dataframe


@staging_scope()
def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-weighted model on all usable readings, with and without an intercept penalty.

    Coefficients are on the standardised scale. The result is empty unless both labels occur.
    """
    objectives = [
        replace(DEFAULT_OBJECTIVE, penalize_intercept=penalize)
        for penalize in (True, False)
    ]
    records = [
        {
            "penalize_intercept": objective.penalize_intercept,
            "term": term,
            "coefficient": value,
        }
        for objective, terms in zip(objectives, _fit_all(spark, data_dir, objectives))
        for term, value in zip(TERM_NAMES, terms)
    ]
    schema = "penalize_intercept boolean, term string, coefficient double"
    return create_small_dataframe(spark, records, schema)


@staging_scope()
def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted model's coefficients over the default grid of ten C values."""
    objectives = _unweighted_regularisation_path()
    records = [
        {"step": step, "term": term, "c": objectives[step].c, "coefficient": value}
        for step, terms in enumerate(_fit_all(spark, data_dir, objectives))
        for term, value in zip(TERM_NAMES, terms)
    ]
    return create_small_dataframe(
        spark, records, "step int, term string, c double, coefficient double"
    )


@staging_scope()
def fit_logistic_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-fold CV accuracy for ten C values, and the refit log loss for the best one."""
    objectives = _unweighted_regularisation_path()
    folds = (0, 1)
    records = []
    with _build_training_set(spark, data_dir, halvings=1) as training_set:
        if all(training_set.has_both_labels([fold]) for fold in folds):
            search = Search(training_set, folds)
            accuracies = search.mean_accuracies(
                [Fit(objective, folds) for objective in objectives]
            )
            best_index = best_score_index(accuracies)
            records = [
                {
                    "step": step,
                    "c": objective.c,
                    "mean_accuracy": accuracy,
                    "chosen": step == best_index,
                }
                for step, (objective, accuracy) in enumerate(
                    zip(objectives, accuracies)
                )
            ]
            refitted = search.refit(objectives[best_index])
            records[best_index]["refit_log_loss"] = training_set.mean_loss(
                refitted, folds
            )
    schema = "step int, c double, mean_accuracy double, chosen boolean, refit_log_loss double"
    return create_small_dataframe(spark, records, schema)


@staging_scope()
def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the 24 candidates by nested two-fold CV F1; each label needs at least four rows."""
    records = []
    with _build_training_set(spark, data_dir, halvings=2) as training_set:
        if all(training_set.has_both_labels([fold]) for fold in QUARTERS):
            scores = build_nested_search(training_set).mean_f1(CANDIDATES)
            best_index = best_score_index(scores)
            records = [
                {
                    "candidate": index,
                    **asdict(candidate),
                    "mean_f1": score,
                    "best": index == best_index,
                }
                for index, (candidate, score) in enumerate(zip(CANDIDATES, scores))
            ]
    schema = (
        "candidate int, cs int, weight_0 double, penalize_intercept boolean, mean_f1 double, "
        "best boolean"
    )
    return create_small_dataframe(spark, records, schema)


def fit_onset_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and predict the probability that a running machine fails at its next reading.

    Readings that are already failing are excluded: they are easy to classify and would dominate the
    early warning signals. Baselines, scaling and coefficients are fitted on the training rows of
    the chronological split. The classes are not weighted, which keeps the probabilities calibrated.
    """
    usable_df = load_labelled_readings(spark, data_dir).filter(is_usable())
    staged_df = stage(
        select_input_sources(usable_df, FLEET_LAYOUT, FLEET_LAYOUT.fail, "received_at")
    )
    running_df = split_by_time(staged_df, "received_at", FLEET_LAYOUT.key).filter(
        F.col(FLEET_LAYOUT.fail) == 0
    )
    is_train = F.col(SPLIT) == TRAIN
    baselines = fit_baselines(running_df.filter(is_train), FLEET_LAYOUT)
    inputs = fill_model_inputs(baselines.measure(running_df, FLEET_LAYOUT))
    scaler = learn_scaler(inputs.filter(is_train))
    scaled_df = standardise(inputs.filter(is_train), scaler)
    with TrainingSet(scaled_df, MODEL_INPUTS, LABEL) as training_set:
        (terms,) = training_set.fit([Fit(Objective(penalize_intercept=True))]).tolist()
    scored_df = with_prediction(scaler.attach(inputs).withColumn(TERMS, F.lit(terms)))
    # Fall back to 0.5 when the training set is empty.
    probability = F.coalesce(PROBABILITY, F.lit(0.5)).alias(PROBABILITY)
    return scored_df.select(
        *FLEET_LAYOUT.key, F.col(LABEL).alias("label"), SPLIT, probability
    )


def _unweighted_regularisation_path() -> list[Objective]:
    return [Objective(c, penalize_intercept=True) for c in c_grid()]


def _build_training_set(
    spark: SparkSession, data_dir: str, halvings: int = 0
) -> TrainingSet:
    """Build a training set from all usable readings, standardised by a scaler fitted on them."""
    examples = load_fleet_examples(spark, data_dir)
    scaler = learn_scaler(examples)
    if halvings:
        examples = with_folds(examples, "label", FLEET_LAYOUT.key, halvings)
    scaled_df = standardise(examples, scaler)
    return TrainingSet(scaled_df, MODEL_INPUTS, "label", FOLD if halvings else None)


def _fit_all(
    spark: SparkSession, data_dir: str, objectives: Sequence[Objective]
) -> list[list[float]]:
    with _build_training_set(spark, data_dir) as training_set:
        if not training_set.has_both_labels():
            return []
        return training_set.fit([Fit(objective) for objective in objectives]).tolist()
