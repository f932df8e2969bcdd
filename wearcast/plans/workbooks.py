"""Spreadsheet ingestion jobs: decoding, auditing, profiling and loading the landing table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.rowwise import array_std, array_sum, finite
from wearcast.layout import (
    FEATURES,
    HIGH_COUNT,
    LABEL,
    SENSOR_MAX,
    SENSOR_STD,
    SUM,
    WORKBOOK_LAYOUT,
)
from wearcast.operators.baselines import THRESHOLDS, fit_series_baselines
from wearcast.operators.features import slice_series, with_history
from wearcast.operators.lookups import stage_lookup
from wearcast.plans.inputs import resolve_output_dir
from wearcast.plans.landing import LandingTable
from wearcast.sources.outputs import VersionedTable
from wearcast.sources.sheet_types import infer_column_types, infer_columns
from wearcast.sources.staging import stage, staging_scope
from wearcast.sources.tables import read_table
from wearcast.sources.workbooks import LOG_COLUMNS, DecodedSheets, as_number

logger = logging.getLogger(__name__)


def decode_and_quarantine(uploads: DataFrame, output_dir: str) -> DecodedSheets:
    """Decode uploads and list any that are not valid machine logs in the ``quarantine`` table."""
    sheets = DecodedSheets.decode(uploads)
    quarantine_path = f"{output_dir}/quarantine"
    n_rejected = (
        VersionedTable(uploads.sparkSession, quarantine_path)
        .replace(sheets.rejected())
        .count()
    )
    if n_rejected:
        logger.warning(
            "%d uploads were rejected; they are listed in %s",
            n_rejected,
            quarantine_path,
        )
    return sheets


def load_current_readings(
    uploads: DataFrame, output_dir: str, *, infer: bool = False
) -> DataFrame:
    """Load typed rows from the latest accepted upload per path, and quarantine rejected uploads.

    Uses the declared fleet schema, or infers the schema from the files if ``infer`` is set.
    """
    sheets = decode_and_quarantine(uploads, output_dir).current()
    return stage(
        sheets.readings(columns=infer_columns(sheets) if infer else LOG_COLUMNS)
    )


@staging_scope()
def read_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``workbook_readings``, the typed rows of all accepted spreadsheets."""
    output_dir = resolve_output_dir(spark, output_dir)
    sheets = decode_and_quarantine(read_table(spark, data_dir, "workbooks"), output_dir)
    table = VersionedTable(spark, f"{output_dir}/workbook_readings")
    return table.replace(sheets.accepted().readings())


def workbook_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each upload's status, size, invalid cells and whether it is current for its path."""
    uploads = read_table(spark, data_dir, "workbooks")
    return decode_and_quarantine(uploads, resolve_output_dir(spark, output_dir)).audit()


def workbook_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each accepted spreadsheet and flag its sensor columns."""
    return infer_column_types(
        DecodedSheets.decode(read_table(spark, data_dir, "workbooks")).accepted()
    )


def workbook_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features per spreadsheet, using its own inferred sensors and baselines.

    Sensors vary between files, so their values are stored in an array instead of separate columns.
    """
    sheets = DecodedSheets.decode(read_table(spark, data_dir, "workbooks")).accepted()
    series_keys = list(WORKBOOK_LAYOUT.series)
    sensor_indices = F.sort_array(
        F.collect_list(F.when(F.col("is_sensor"), F.col("position") - 1))
    )
    indices_by_sheet = (
        infer_column_types(sheets)
        .groupBy(*series_keys)
        .agg(sensor_indices.alias("places"))
    )
    sheet_rows = stage_lookup(indices_by_sheet, series_keys).attach(
        sheets.readings("cells")
    )
    sensor_values = F.transform(
        "places", lambda index: finite(as_number(F.get("cells", index)))
    )

    sensors = F.col("sensors")
    readings = sheet_rows.select(
        *WORKBOOK_LAYOUT.key,
        *WORKBOOK_LAYOUT.regime,
        WORKBOOK_LAYOUT.fail,
        sensor_values.alias("sensors"),
    ).withColumn(SUM, array_sum(sensors))
    history = stage(
        with_history(
            readings, WORKBOOK_LAYOUT, slice_series(sheets.rows(), WORKBOOK_LAYOUT)
        )
    )
    baselines = fit_series_baselines(history, WORKBOOK_LAYOUT, sensors)
    high_values = F.filter(
        sensors, lambda value, index: value >= F.get(THRESHOLDS, index)
    )
    cross_sensor_features = {
        "n_sensors": F.size(sensors),
        SENSOR_MAX: F.array_max(sensors),
        SENSOR_STD: array_std(sensors, F.array_max(sensors)),
        HIGH_COUNT: F.size(high_values),
    }
    features = baselines.deviations(history).withColumns(cross_sensor_features)
    return features.select(
        *WORKBOOK_LAYOUT.key, "n_sensors", WORKBOOK_LAYOUT.fail, LABEL, *FEATURES
    )


@staging_scope()
def land_any_workbook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest every readable spreadsheet into the ``landed`` table, regardless of its schema.

    Later runs with the same output directory append only new uploads and add any new columns.
    """
    table = LandingTable(spark, f"{resolve_output_dir(spark, output_dir)}/landed")
    table.land(read_table(spark, data_dir, "workbooks"))
    return table.read()
