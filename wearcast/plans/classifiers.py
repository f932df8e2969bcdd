"""Evaluate external classifiers by comparing their scores with observed outcomes.

Cases are deduplicated, and included only if the outcome is 0 or 1 and the score is within [0, 1].
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.dates import to_utc_month
from wearcast.functions.metrics import logistic_loss, logit, rates
from wearcast.operators import evaluation
from wearcast.operators.evaluation import TARGET
from wearcast.operators.group_models import fit_by_group
from wearcast.operators.logistic import TERMS, Objective
from wearcast.operators.lookups import stage_lookup
from wearcast.operators.scoring import PROBABILITY
from wearcast.plans.inputs import is_valid_case, valid_cases, with_asset_kind
from wearcast.sources.staging import stage
from wearcast.sources.tables import read_table

GROUP_KEYS = ["classifier_id"]

# Scores are clipped to these bounds to keep their log-odds finite.
SCORE_BOUNDS = (0.000001, 0.999999)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix at threshold 0.5, with one row per cell."""
    return evaluation.label_outcomes(
        evaluation.count_outcomes(_read_valid_cases(spark, data_dir), GROUP_KEYS),
        GROUP_KEYS,
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's precision, recall, F1, FPR and accuracy at threshold 0.5."""
    cases = read_table(spark, data_dir, "scored_cases")
    scores = cases.withColumn(PROBABILITY, F.when(is_valid_case(), F.col("prob_pos")))
    counts = evaluation.count_outcomes(
        scores.dropDuplicates(["case_id"]),
        GROUP_KEYS,
        F.count(PROBABILITY).alias("n"),
        F.count_if(F.isnull(PROBABILITY)).alias("n_ignored"),
    )
    metric_cols = rates("precision", "recall", "f1", "fpr", "accuracy")
    return counts.select(*GROUP_KEYS, "n", "n_ignored", *metric_cols)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 25-bin score density histogram per classifier and true class."""
    return evaluation.score_densities(_stage_scores(spark, data_dir), GROUP_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact ROC curve, dropping redundant intermediate points."""
    return evaluation.roc_points(
        evaluation.score_steps(_stage_scores(spark, data_dir), GROUP_KEYS), GROUP_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each classifier's ROC curve."""
    summary = evaluation.summarise_scores(_stage_scores(spark, data_dir), GROUP_KEYS)
    return summary.select(*GROUP_KEYS, "n_positive", "n_negative", "auc")


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact PR curve and average precision, useful for rare failures."""
    return evaluation.precision_recall_points(
        _stage_scores(spark, data_dir), GROUP_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate alert thresholds from 0% to 100% and identify the one with the best F1."""
    return evaluation.sweep_thresholds(_read_valid_cases(spark, data_dir), GROUP_KEYS)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed failure rates in ten bins per classifier."""
    return evaluation.calibration_bands(_read_valid_cases(spark, data_dir), GROUP_KEYS)


def metrics_by_asset_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's precision, recall, F1 and AUC by asset kind and month."""
    cases = with_asset_kind(_read_valid_cases(spark, data_dir), data_dir)
    month = to_utc_month("scored_at").alias("month")
    scores = stage(cases.select(*GROUP_KEYS, "kind", month, PROBABILITY, TARGET))
    segment_keys = [*GROUP_KEYS, "kind", "month"]
    summary = evaluation.summarise_scores(scores, segment_keys)
    return summary.select(
        *segment_keys, "n", *rates("precision", "recall", "f1"), "auc"
    )


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each classifier by fitting a logistic regression on its log-odds (Platt scaling).

    Returns the fitted slope and intercept, and the mean log loss before and after calibration.
    """
    min_score, max_score = map(F.lit, SCORE_BOUNDS)
    raw_log_odds = logit(F.greatest(min_score, F.least(PROBABILITY, max_score))).alias(
        "claimed"
    )
    cases = stage(
        _read_valid_cases(spark, data_dir).select(*GROUP_KEYS, TARGET, raw_log_odds)
    )
    # Mean-centre the log-odds so that near-constant values are not collinear with the intercept.
    means = stage_lookup(
        cases.groupBy(*GROUP_KEYS).agg(F.avg("claimed").alias("mean")), GROUP_KEYS
    )
    centred_cases = means.attach(cases).withColumn("centred", F.expr("claimed - mean"))
    models = means.attach(
        fit_by_group(centred_cases, GROUP_KEYS, ["centred"], TARGET, Objective())
    )
    slope = F.col(TERMS)[1]
    centred_intercept = F.col(TERMS)[0]
    intercept = centred_intercept - slope * F.col("mean")
    calibration_params = models.select(
        *GROUP_KEYS, slope.alias("slope"), intercept.alias("intercept")
    )
    target = F.col(TARGET)
    calibrated_log_odds = F.expr("slope * claimed + intercept")
    return (
        stage_lookup(calibration_params, GROUP_KEYS)
        .attach(cases, "inner")
        .groupBy(*GROUP_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.first("slope").alias("slope"),
            F.first("intercept").alias("intercept"),
            F.avg(logistic_loss(F.col("claimed"), target)).alias("loss_before"),
            F.avg(logistic_loss(calibrated_log_odds, target)).alias("loss_after"),
        )
    )


def _read_valid_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_cases(read_table(spark, data_dir, "scored_cases"))


def _stage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        _read_valid_cases(spark, data_dir).select(*GROUP_KEYS, PROBABILITY, TARGET)
    )
