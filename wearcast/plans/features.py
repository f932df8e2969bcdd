"""Labels and features for every reading."""

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from wearcast.functions import rolling
from wearcast.functions.columns import column, matching_columns
from wearcast.functions.rowwise import count_true, concat_flagged_names
from wearcast.layout import FEATURES, FLEET_LAYOUT, LABEL, Layout
from wearcast.operators.features import (
    build_all_features,
    slice_series,
    trend_statistics,
)
from wearcast.operators.runs import with_distance_to_failure
from wearcast.operators.slicing import Slicing
from wearcast.plans.inputs import load_fleet_examples
from wearcast.sources.tables import read_table


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the failure label and rolling, baseline and cross-sensor features per fleet reading.

    Each machine is one series. Medians and upper thresholds are exact and computed fleet-wide.
    """
    readings = read_table(spark, data_dir, "readings")
    input_df = readings.select(
        *FLEET_LAYOUT.key,
        *FLEET_LAYOUT.regime,
        *FLEET_LAYOUT.sensors,
        FLEET_LAYOUT.fail
    )
    features = build_all_features(input_df, FLEET_LAYOUT)
    return features.select(
        *FLEET_LAYOUT.key, FLEET_LAYOUT.fail, LABEL, *FEATURES, *FLEET_LAYOUT.flags
    )


def single_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels and features for the test rig's single series, inferring sensors by type."""
    rig_readings = read_table(spark, data_dir, "rig_readings")
    layout = Layout.infer(rig_readings, trusted_order=True)
    passthrough_cols = (layout.order, "rpm", "crew", layout.fail)
    input_df = rig_readings.select(
        *passthrough_cols, *layout.regime, *map(column, layout.sensors)
    )
    return build_all_features(input_df, layout).select(
        *passthrough_cols, LABEL, *FEATURES
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven model inputs and the label for each labelled reading with a sensor value."""
    return load_fleet_examples(spark, data_dir)


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the steps from each reading to its machine's next failure and to its last reading.

    A label for any horizon can be derived from ``steps_to_failure``. ``steps_to_end`` gives the
    follow-up length for censored readings, which have no later failure.
    """
    readings = read_table(spark, data_dir, "readings")
    slicing = Slicing.plan(readings, FLEET_LAYOUT.series, FLEET_LAYOUT.order)
    distances = with_distance_to_failure(
        slicing.windowed(readings), slicing, F.col(FLEET_LAYOUT.fail)
    )
    return distances.select(
        *FLEET_LAYOUT.key, "failure_seq", "steps_to_failure", "steps_to_end"
    )


def sensor_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor differences and rolling statistics, unpivoted to six rows per reading."""
    readings = read_table(spark, data_dir, "readings")
    sensor_df = readings.withColumns(
        dict(zip(FLEET_LAYOUT.sensors, FLEET_LAYOUT.sensor_values))
    )
    window_size = FLEET_LAYOUT.features.look_back + 1

    def with_recent_values(df: DataFrame, window: WindowSpec) -> DataFrame:
        sensor_structs = (
            F.struct(
                F.lit(name),
                F.array(*rolling.recent_values(F.col(name), window, window_size)),
            )
            for name in FLEET_LAYOUT.sensors
        )
        return df.withColumn("sensors", F.array(*sensor_structs))

    windowed_df = slice_series(readings, FLEET_LAYOUT).windowed(
        sensor_df, with_recent_values
    )
    recent = [F.get("recent", index) for index in range(window_size)]
    output_cols = ("value", "diff", "rolling_sum", "rolling_mean", "rolling_std")
    return (
        windowed_df.select(
            *FLEET_LAYOUT.key, F.inline("sensors").alias("sensor", "recent")
        )
        .withColumns(dict(zip(output_cols, (recent[-1], *trend_statistics(recent)))))
        .drop("recent")
    )


def count_matching_flags(
    spark: SparkSession, data_dir: str, pattern: str = "flag"
) -> DataFrame:
    """Count and list the flag columns matching ``pattern`` that are set in each rig reading."""
    rig_readings = read_table(spark, data_dir, "rig_readings")
    flags = {name: column(name) for name in matching_columns(rig_readings, pattern)}
    return rig_readings.select(
        "seq",
        count_true(list(flags.values())).alias("n_flags"),
        concat_flagged_names(flags).alias("raised"),
    )
