"""Exact medians and percentiles, and the baseline features derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.dates import to_utc_month
from wearcast.layout import (
    DEVIATION,
    FLEET_LAYOUT,
    HIGH_COUNT,
    MEDIAN,
    REGIME_DEVIATION,
    SUM,
)
from wearcast.operators.baselines import (
    HIGH_QUANTILE,
    fit_baselines,
    fit_series_baselines,
)
from wearcast.operators.features import unpivot_sensors
from wearcast.operators.lookups import Constants, KeyedLookup
from wearcast.operators.quantiles import Pooling, exact_quantiles
from wearcast.plans.inputs import (
    load_distinct_readings,
    fill_missing_sensors,
    stage_baseline_inputs,
)
from wearcast.sources.staging import stage


def regime_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median sensor sum per operating regime, along with the fleet-wide median."""
    sensor_sums = stage(
        load_distinct_readings(spark, data_dir).select(*FLEET_LAYOUT.regime, SUM)
    )
    global_median = exact_quantiles(sensor_sums, [], SUM, {"global_median": 0.5})
    sums_with_regime = sensor_sums.dropna(subset=list(FLEET_LAYOUT.regime))
    medians = exact_quantiles(
        sums_with_regime, FLEET_LAYOUT.regime, SUM, {"regime_median": 0.5}
    )
    return Constants.of(global_median.drop("n")).attach(medians)


def sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exact 85th percentile threshold and count readings at or above it."""
    readings = stage(
        load_distinct_readings(spark, data_dir).select(*FLEET_LAYOUT.sensors)
    )
    sensor_values = unpivot_sensors(readings, FLEET_LAYOUT)
    thresholds = exact_quantiles(
        sensor_values, ["sensor"], "value", {"threshold": HIGH_QUANTILE}
    )
    flagged_counts = (
        KeyedLookup(thresholds, ["sensor"], len(FLEET_LAYOUT.sensors))
        .attach(sensor_values, "inner")
        .filter("value >= threshold")
        .groupBy("sensor", "n", "threshold")
        .agg(F.count("*").alias("n_flagged"))
    )
    return fill_missing_sensors(flagged_counts).fillna({"n_flagged": 0})


def asset_baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline features from per-asset rather than fleet-wide medians and thresholds."""
    feature_cols = (DEVIATION, REGIME_DEVIATION, HIGH_COUNT)
    return fit_series_baselines(
        stage_baseline_inputs(spark, data_dir), FLEET_LAYOUT, keep=feature_cols
    ).measured


def point_in_time_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's baseline features from all earlier months, avoiding look-ahead bias.

    Readings in the first month have no history, so their features are null.
    """
    readings = stage_baseline_inputs(
        spark, data_dir, to_utc_month("received_at").alias("received")
    )
    distinct_months = [
        month for (month,) in readings.select("received").distinct().collect()
    ]
    months = F.lit(distinct_months).cast("array<date>")
    history_pooling = Pooling("received", "month", months, F.expr("received < month"))
    baselines = fit_baselines(readings, FLEET_LAYOUT, history_pooling)
    return baselines.measure(
        readings.withColumnRenamed("received", "month"), FLEET_LAYOUT
    ).select(
        *FLEET_LAYOUT.key,
        "month",
        DEVIATION,
        F.coalesce(REGIME_DEVIATION, DEVIATION).alias(REGIME_DEVIATION),
        F.when(F.col(MEDIAN).isNotNull(), F.col(HIGH_COUNT)).alias(HIGH_COUNT),
    )
