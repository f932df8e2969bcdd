"""Evaluation jobs that write model metrics and confusion matrix, score density and ROC tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.metrics import CONFUSION_CELLS, DECISION_THRESHOLD, rates
from wearcast.layout import FLEET_LAYOUT, LABEL, Layout
from wearcast.operators.evaluation import (
    DEFAULT_CLASS_LABELS,
    TARGET,
    ClassLabels,
    label_outcomes,
    roc_points,
    score_densities,
    score_steps,
    summarise_steps,
    weighted_scores,
)
from wearcast.operators.features import is_usable
from wearcast.operators.scoring import MODEL_ID, PRED, PROBABILITY, Scorer
from wearcast.operators.splits import SPLIT, TEST
from wearcast.plans.inputs import load_latest_model, resolve_output_dir
from wearcast.plans.training import train_and_save
from wearcast.session import run_concurrently
from wearcast.sources.models import FailureModel
from wearcast.sources.outputs import VersionedTable
from wearcast.sources.staging import stage_with_metrics, stage, staging_scope
from wearcast.sources.tables import read_table

logger = logging.getLogger(__name__)

HEADLINE_METRICS = ("precision", "recall", "f1", "auc")


def evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the latest stored model on the fleet's labelled readings and write chart tables."""
    model = load_latest_model(spark, data_dir)
    scores = score_labelled_readings(
        read_table(spark, data_dir, "readings"), model, FLEET_LAYOUT
    )
    return write_evaluation(
        scores, model, f"{resolve_output_dir(spark, output_dir)}/evaluation"
    )


@staging_scope()
def holdout_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then run the full evaluation on the holdout set only."""
    output_dir = resolve_output_dir(spark, output_dir)
    training, _ = train_and_save(
        read_table(spark, data_dir, "readings"), FLEET_LAYOUT, output_dir
    )
    test_examples = training.scored_examples().filter(F.col(SPLIT) == TEST)
    scores = test_examples.withColumnRenamed(LABEL, TARGET)
    return write_evaluation(scores, training.model, f"{output_dir}/holdout_evaluation")


def scores_with_labels(
    spark: SparkSession, data_dir: str, target: int | None = None
) -> DataFrame:
    """Return the latest stored model's score and the true class for each usable reading.

    The evaluation charts are built from these rows. Pass ``target`` to filter to one true class.
    """
    readings = read_table(spark, data_dir, "readings")
    scores = score_labelled_readings(
        readings, load_latest_model(spark, data_dir), FLEET_LAYOUT
    )
    return scores if target is None else scores.filter(F.col(TARGET) == target)


def score_labelled_readings(
    readings: DataFrame, model: FailureModel, layout: Layout
) -> DataFrame:
    """Return the ``target`` and the prediction for each reading that has both."""
    scorer = Scorer.of(model, layout)
    scorer.layout.check(readings, labelled=True)
    usable_readings = scorer.score(readings).filter(is_usable())
    return usable_readings.select(
        *layout.key, F.col(LABEL).alias(TARGET), PROBABILITY, PRED
    )


@staging_scope()
def write_evaluation(
    scores: DataFrame,
    model: FailureModel,
    folder: str,
    captions: ClassLabels = DEFAULT_CLASS_LABELS,
) -> DataFrame:
    """Evaluate a model's labelled scores and return the one-row summary.

    Writes ``summary``, ``headline`` (key metrics rounded to two decimals) and the chart tables
    ``confusion``, ``score_density``, ``roc`` and ``decision_point`` to ``folder``, using
    ``captions`` as class names. All tables derive from one aggregation by distinct score.
    """
    spark = scores.sparkSession

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return VersionedTable(spark, f"{folder}/{name}").replace(df)

    def write_densities() -> None:
        caption = F.when(F.col(TARGET) == 1, captions.positive).otherwise(
            captions.negative
        )
        densities = score_densities(weighted_scores(steps), [])
        write_table("score_density", densities.withColumn("caption", caption))

    def write_roc_curve() -> None:
        caption_cols = {
            f"{class_name}_caption": F.lit(text)
            for class_name, text in captions._asdict().items()
        }
        write_table("roc", roc_points(steps, []).withColumns(caption_cols))

    def write_metrics() -> DataFrame:
        model_id = F.lit(model.model_id).cast("bigint").alias(MODEL_ID)
        metric_cols = (
            "n",
            *CONFUSION_CELLS,
            *rates("precision", "recall", "fpr", "f1"),
            "auc",
        )
        summary = write_table(
            "summary", summarise_steps(steps).select(model_id, *metric_cols)
        )
        write_table("confusion", label_outcomes(summary, [], captions))
        threshold = F.lit(DECISION_THRESHOLD).alias("threshold")
        write_table(
            "decision_point",
            summary.select(threshold, "fpr", F.col("recall").alias("tpr")),
        )
        rounded_cols = (F.round(name, 2).alias(name) for name in HEADLINE_METRICS)
        headline = write_table("headline", summary.select(*rounded_cols))
        if logger.isEnabledFor(logging.INFO):
            logger.info("Precision %s, recall %s, F1 %s, AUC %s", *headline.first())
        return summary

    scores, n_scores = stage_with_metrics(scores.select(PROBABILITY, TARGET))
    steps = stage(score_steps(scores, [], n_scores))
    return run_concurrently(spark, write_metrics, write_densities, write_roc_curve)[0]
