"""Training jobs. Each saves its model as ``model`` and its metrics as ``training_report``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.layout import (
    FLEET_LAYOUT,
    LABEL,
    RANDOM_FIFTH,
    WORKBOOK_LAYOUT,
    Holdout,
    Layout,
)
from wearcast.operators.scoring import PRED, PROBABILITY
from wearcast.operators.splits import SPLIT
from wearcast.operators.training import Training, train
from wearcast.plans.inputs import resolve_output_dir
from wearcast.plans.workbooks import load_current_readings
from wearcast.sources.models import next_model_id, save_model
from wearcast.sources.outputs import VersionedTable
from wearcast.sources.staging import staging_scope
from wearcast.sources.tables import read_table

logger = logging.getLogger(__name__)


def model_path(output_dir: str) -> str:
    """Return the path of the saved model under ``output_dir``."""
    return f"{output_dir}/model"


def train_and_save(
    readings: DataFrame,
    layout: Layout,
    output_dir: str,
    holdout: Holdout = RANDOM_FIFTH,
) -> tuple[Training, DataFrame]:
    """Train on ``readings``, overwrite the saved model, and return the result and its report."""
    spark = readings.sparkSession
    path = model_path(output_dir)
    training = train(readings, layout, holdout, model_id=next_model_id(spark, path))
    save_model(spark, training.model, path)
    report = VersionedTable(spark, f"{output_dir}/training_report").replace(
        training.report()
    )
    if logger.isEnabledFor(logging.INFO):
        holdout = report.select("precision", "recall", "f1").first()
        logger.info(
            "Holdout precision %s, recall %s, F1 %s; model saved to %s", *holdout, path
        )
    return training, report


def train_failure_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a tuned model on the fleet readings, and return its scored examples."""
    readings = read_table(spark, data_dir, "readings")
    training, _ = train_and_save(
        readings, FLEET_LAYOUT, resolve_output_dir(spark, output_dir)
    )
    label = F.col(LABEL).alias("label")
    return training.scored_examples().select(
        *FLEET_LAYOUT.key, label, SPLIT, PROBABILITY, PRED
    )


@staging_scope()
def train_from_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save one tuned model on the current spreadsheets, and return its holdout report."""
    output_dir = resolve_output_dir(spark, output_dir)
    readings = load_current_readings(
        read_table(spark, data_dir, "workbooks"), output_dir
    )
    _, report = train_and_save(readings, WORKBOOK_LAYOUT, output_dir)
    return report
