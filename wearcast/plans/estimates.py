"""Approximate statistics with known error bounds, for fleets where exact ones are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.dates import to_utc_date
from wearcast.layout import DEVIATION, FLEET_LAYOUT, HIGH_COUNT, REGIME_DEVIATION, SUM
from wearcast.operators.baselines import estimate_baselines
from wearcast.operators.estimates import (
    estimate_auc,
    estimate_roc,
    compute_bootstrap_intervals,
)
from wearcast.operators.evaluation import count_outcomes
from wearcast.operators.features import unpivot_sensors
from wearcast.operators.quantiles import estimated_quantiles
from wearcast.operators.trailing import (
    build_daily_sketches,
    compute_trailing_thresholds,
)
from wearcast.plans.inputs import (
    load_distinct_readings,
    fill_missing_sensors,
    resolve_output_dir,
    stage_baseline_inputs,
    valid_cases,
)
from wearcast.sources.outputs import KeyedTable
from wearcast.sources.tables import read_table

# The median, the high threshold and the upper tail.
REPORTED_PERCENTILES = (50, 85, 99)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's p50, p85 and p99 in one pass, with rank error at most 0.001."""
    quantiles = {
        str(percentile): percentile / 100 for percentile in REPORTED_PERCENTILES
    }
    sensor_values = unpivot_sensors(
        load_distinct_readings(spark, data_dir), FLEET_LAYOUT
    )
    return (
        fill_missing_sensors(
            estimated_quantiles(sensor_values, ["sensor"], "value", quantiles)
        )
        .unpivot(["sensor", "n"], list(quantiles), "pct", "estimate")
        .select("sensor", F.col("pct").cast("int"), "n", "estimate")
    )


def approx_regime_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median sensor sum per regime in one pass, with rank error at most 0.001."""
    readings = load_distinct_readings(spark, data_dir).dropna(
        subset=list(FLEET_LAYOUT.regime)
    )
    return estimated_quantiles(readings, FLEET_LAYOUT.regime, SUM, {"estimate": 0.5})


def approx_baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline features from medians and thresholds with rank error at most 0.001."""
    readings = stage_baseline_inputs(spark, data_dir)
    features = estimate_baselines(readings, FLEET_LAYOUT).measure(
        readings, FLEET_LAYOUT
    )
    return features.select(
        *FLEET_LAYOUT.key, SUM, DEVIATION, REGIME_DEVIATION, HIGH_COUNT
    )


def approx_trailing_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the trailing 30-day p85 per sensor and day, with rank error at most 0.01.

    Daily quantile sketches are upserted into ``daily_sketches``. Later runs with the same output
    directory are incremental: they read only the readings received on or after the last sketched
    day, since that day may have been incomplete.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/daily_sketches"
    sketch_table = KeyedTable(spark, path, ["day"])
    readings = read_table(spark, data_dir, "readings")
    existing_sketches = sketch_table.read()
    last_day = (
        None
        if existing_sketches is None
        else existing_sketches.agg(F.max("day")).first()[0]
    )
    if last_day is not None:
        readings = readings.filter(f"received_at >= TIMESTAMP '{last_day}T00:00:00Z'")
    distinct_readings = readings.dropDuplicates(list(FLEET_LAYOUT.key))
    sketch_table.upsert(
        build_daily_sketches(
            distinct_readings, FLEET_LAYOUT, to_utc_date("received_at")
        )
    )
    return compute_trailing_thresholds(sketch_table.read())


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's ROC AUC to within 0.002, without sorting its scores."""
    return estimate_auc(
        valid_cases(read_table(spark, data_dir, "scored_cases")), ["classifier_id"]
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 101-point ROC curve per classifier for plotting, within 0.005 of the exact one."""
    return estimate_roc(
        valid_cases(read_table(spark, data_dir, "scored_cases")), ["classifier_id"]
    )


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per classifier, with 95% bootstrap confidence intervals."""
    cases = valid_cases(read_table(spark, data_dir, "scored_cases"))
    return compute_bootstrap_intervals(
        count_outcomes(cases, ["classifier_id"]), ["classifier_id"]
    )
