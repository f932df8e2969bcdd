"""Scheduled tasks. Their only shared state is the directory where the model is saved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.errors import WearcastError
from wearcast.layout import (
    FLEET_LAYOUT,
    LABEL,
    RANDOM_FIFTH,
    SUM,
    WORKBOOK_LAYOUT,
    Holdout,
    Layout,
)
from wearcast.operators.evaluation import DEFAULT_CLASS_LABELS, ClassLabels
from wearcast.operators.scoring import PRED, PROBABILITY, Scorer
from wearcast.operators.splits import SPLIT
from wearcast.plans.evaluation import score_labelled_readings, write_evaluation
from wearcast.plans.inputs import resolve_output_dir
from wearcast.plans.scoring import write_predictions
from wearcast.plans.training import model_path, train_and_save
from wearcast.plans.workbooks import load_current_readings
from wearcast.sources.models import load_model
from wearcast.sources.staging import staging_scope
from wearcast.sources.tables import read_table

TASKS = ("train", "predict", "evaluate")


@staging_scope()
def run_task(
    name: str,
    readings: DataFrame,
    layout: Layout,
    output_dir: str,
    *,
    holdout: Holdout = RANDOM_FIFTH,
    captions: ClassLabels = DEFAULT_CLASS_LABELS,
) -> DataFrame:
    """Run a task by name and return the table it wrote. A task can be retried at any point."""
    if name not in TASKS:
        raise WearcastError(f"Unknown task {name!r}; the tasks are {', '.join(TASKS)}")
    if name == "train":
        return train_and_save(readings, layout, output_dir, holdout)[1]
    model = load_model(readings.sparkSession, model_path(output_dir))
    if name == "predict":
        return write_predictions(readings, Scorer.of(model, layout), output_dir)
    scores = score_labelled_readings(readings, model, layout)
    return write_evaluation(scores, model, f"{output_dir}/evaluation", captions)


def train_then_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the fleet readings, then score all of them with the saved model."""
    readings = read_table(spark, data_dir, "readings")
    return _train_and_predict(
        readings, FLEET_LAYOUT, resolve_output_dir(spark, output_dir)
    )


def single_series_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on and score the test rig's single time series, inferring sensor columns by type.

    The rig has different sensors from the fleet, so its model is stored separately under ``rig``.
    """
    readings = read_table(spark, data_dir, "rig_readings")
    layout = Layout.infer(readings, trusted_order=True)
    return _train_and_predict(
        readings, layout, f"{resolve_output_dir(spark, output_dir)}/rig"
    )


def inferred_workbook_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the current spreadsheets, inferring sensor columns by type, and score every row.

    The model, training report, rejected uploads and predictions (with all input columns) are
    written under ``spreadsheets``. The result includes each row's train/test split assignment.
    """
    workbook_dir = f"{resolve_output_dir(spark, output_dir)}/spreadsheets"
    readings = load_current_readings(
        read_table(spark, data_dir, "workbooks"), workbook_dir, infer=True
    )
    layout = Layout.infer(readings, WORKBOOK_LAYOUT.series, trusted_order=True)
    training, _ = train_and_save(readings, layout, workbook_dir)
    splits = training.examples.select(*layout.key, SPLIT)
    predictions = run_task("predict", readings, layout, workbook_dir).join(
        splits, [*layout.key], "left"
    )
    summary_cols = (
        F.lit(len(layout.sensors)).alias("n_sensors"),
        SUM,
        F.col(LABEL).alias("label"),
    )
    return predictions.select(*layout.key, *summary_cols, SPLIT, PROBABILITY, PRED)


def _train_and_predict(
    readings: DataFrame, layout: Layout, output_dir: str
) -> DataFrame:
    run_task("train", readings, layout, output_dir)
    predictions = run_task("predict", readings, layout, output_dir)
    return predictions.select(
        *layout.key, F.col(LABEL).alias("label"), PROBABILITY, PRED
    )
