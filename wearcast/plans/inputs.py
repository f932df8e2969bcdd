"""Input loaders and helpers shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.layout import FLEET_LAYOUT, LABEL, MODEL_INPUTS, SUM, Layout
from wearcast.operators.baselines import fit_baselines
from wearcast.operators.evaluation import TARGET
from wearcast.operators.features import (
    fill_model_inputs,
    select_input_sources,
    is_usable,
    build_series_features,
    with_sensor_summary,
)
from wearcast.operators.lookups import KeyedLookup
from wearcast.operators.scoring import PROBABILITY, Scorer
from wearcast.operators.slicing import deduplicate_positions
from wearcast.sources.models import FailureModel, load_model
from wearcast.sources.staging import scratch_path, stage
from wearcast.sources.tables import read_table, get_table_path

# Placeholder for a machine's site or kind when it is missing from the assets table.
UNKNOWN = "unknown"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return output_dir.rstrip("/") if output_dir else scratch_path(spark, "output")


def load_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated readings with their sensor sum."""
    readings = with_sensor_summary(
        read_table(spark, data_dir, "readings"), FLEET_LAYOUT
    )
    return deduplicate_positions(readings, FLEET_LAYOUT.series, FLEET_LAYOUT.order)


def stage_baseline_inputs(
    spark: SparkSession, data_dir: str, *extra_cols: Column | str
) -> DataFrame:
    """Stage the deduplicated readings, keeping only the key, baseline inputs and ``extra_cols``."""
    readings = load_distinct_readings(spark, data_dir)
    return stage(
        readings.select(
            *FLEET_LAYOUT.key,
            *FLEET_LAYOUT.regime,
            *FLEET_LAYOUT.sensors,
            SUM,
            *extra_cols
        )
    )


def load_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated readings with their nullable label and rolling features."""
    return build_series_features(read_table(spark, data_dir, "readings"), FLEET_LAYOUT)


def load_usable_labels(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Load the key and ``label`` of each reading that is usable for training."""
    usable_df = load_labelled_readings(spark, data_dir).filter(is_usable())
    return usable_df.select(*FLEET_LAYOUT.key, F.col(LABEL).alias("label"), *extra_cols)


def load_fleet_examples(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Load model inputs and ``label`` per usable reading, with baselines fitted on all readings."""
    staged_df = stage(
        select_input_sources(
            load_labelled_readings(spark, data_dir), FLEET_LAYOUT, *extra_cols
        )
    )
    inputs = fill_model_inputs(
        fit_baselines(staged_df, FLEET_LAYOUT).measure(
            staged_df.filter(is_usable()), FLEET_LAYOUT
        )
    )
    return inputs.select(
        *FLEET_LAYOUT.key, *MODEL_INPUTS, F.col(LABEL).alias("label"), *extra_cols
    )


def load_latest_model(spark: SparkSession, data_dir: str) -> FailureModel:
    """Load the most recently trained model; raise ModelError if it is missing or malformed."""
    return load_model(spark, get_table_path(data_dir, "stored_models"))


def newest_scorer(
    spark: SparkSession, data_dir: str, layout: Layout = FLEET_LAYOUT
) -> Scorer:
    """Return a scorer for the latest stored model."""
    return Scorer.of(load_latest_model(spark, data_dir), layout)


def with_asset_attribute(
    df: DataFrame, data_dir: str, name: str, value: Column
) -> DataFrame:
    """Join a string attribute from the assets table, defaulting to 'unknown' where missing."""
    assets = read_table(df.sparkSession, data_dir, "assets").select(
        "asset_id", value.alias(name)
    )
    asset_lookup = KeyedLookup.of(assets, ["asset_id"])
    return asset_lookup.attach(df if asset_lookup.is_small else stage(df)).fillna(
        {name: UNKNOWN}
    )


def with_asset_kind(df: DataFrame, data_dir: str) -> DataFrame:
    """Add the machine's ``kind``, trimmed and lowercased."""
    kind = F.nullif(F.lower(F.trim("kind")), F.lit(""))
    return with_asset_attribute(df, data_dir, "kind", kind)


def is_valid_case() -> Column:
    """Check that a scored case has a 0/1 target and a score in [0, 1]."""
    return F.col(TARGET).isin(0, 1) & F.col("prob_pos").between(0, 1)


def valid_cases(cases: DataFrame) -> DataFrame:
    """Return valid cases deduplicated by ``case_id``, with the score renamed to ``probability``."""
    deduplicated_df = cases.filter(is_valid_case()).dropDuplicates(["case_id"])
    return deduplicated_df.withColumnRenamed("prob_pos", PROBABILITY)


def fill_missing_sensors(
    sensor_stats: DataFrame, sensors: Sequence[str] = FLEET_LAYOUT.sensors
) -> DataFrame:
    """Add a row with ``n`` = 0 for each sensor missing from a table keyed by ``sensor``."""
    sensor_col = F.explode(F.lit(list(sensors)).cast("array<string>")).alias("sensor")
    all_sensors = sensor_stats.sparkSession.range(1, numPartitions=1).select(sensor_col)
    return all_sensors.join(sensor_stats, "sensor", "left").fillna({"n": 0})
