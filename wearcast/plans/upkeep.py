"""Data quality checks for raw readings, and jobs that apply corrections to stored tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from wearcast.functions.rolling import MEAN_WINDOW_ROWS
from wearcast.functions.rowwise import count_true
from wearcast.layout import FLEET_LAYOUT
from wearcast.operators.corrections import (
    PREDICTION_COLUMNS,
    classify_change,
    rescore,
    find_unapplied_corrections,
)
from wearcast.operators.gaps import AFTER_GAP, NEAR_GAP, fill_gaps, mark_near_gaps
from wearcast.operators.runs import with_late_flag
from wearcast.operators.scoring import PRED, PROBABILITY, Scorer
from wearcast.operators.slicing import SLICE, Slicing, min_aggregate
from wearcast.plans.inputs import load_latest_model, newest_scorer, resolve_output_dir
from wearcast.sources.outputs import DELETED, KeyedTable
from wearcast.sources.staging import stage_with_metrics
from wearcast.sources.tables import (
    read_validated_table,
    read_table,
    create_small_dataframe,
)

# Columns that a correction overwrites.
READING_VALUES = (
    "read_at",
    *FLEET_LAYOUT.regime,
    *FLEET_LAYOUT.sensors,
    FLEET_LAYOUT.fail,
    "note",
)

_CHANGES_SCHEMA = (
    "asset_id bigint, seq bigint, change string, old_probability double, old_pred int, "
    "new_probability double, new_pred int"
)


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, missing values, sequence gaps and late arrivals for each machine.

    Raises SchemaError if the table's column names or types do not match the declared schema.
    """
    readings = read_validated_table(spark, data_dir, "readings")
    n_missing = count_true([value.isNull() for value in FLEET_LAYOUT.sensor_values])
    is_preset_missing = F.greatest(*map(F.isnull, FLEET_LAYOUT.regime))
    flagged = readings.withColumns(
        {"missing": n_missing, "no_preset": is_preset_missing}
    )

    def flag_gaps(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "gap",
            F.col(FLEET_LAYOUT.order) > F.lag(FLEET_LAYOUT.order).over(window) + 1,
        )

    slicing = Slicing.plan(readings, FLEET_LAYOUT.series, FLEET_LAYOUT.order, before=1)
    quality_metrics = (
        with_late_flag(slicing.windowed(flagged, flag_gaps), slicing, readings)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.sum("missing").alias("n_missing_values"),
            F.count_if(F.col("missing") == len(FLEET_LAYOUT.sensors)).alias(
                "n_no_sensor"
            ),
            F.count_if("no_preset").alias("n_no_preset"),
            F.count_if(F.isnull(FLEET_LAYOUT.fail)).alias("n_no_fail"),
            F.count_if("gap").alias("n_gaps"),
            F.count_if("late").alias("n_late"),
        )
    )
    return (
        readings.groupBy("asset_id")
        .agg(F.count("*").alias("n_rows"))
        .join(quality_metrics, "asset_id")
    )


def frozen_sensor_runs(
    spark: SparkSession, data_dir: str, min_readings: int = MEAN_WINDOW_ROWS
) -> DataFrame:
    """Find runs of at least ``min_readings`` identical sensor values (default: one rolling window).

    A stuck sensor passes every null check, but masks the increase that the model relies on.
    """
    readings = read_table(spark, data_dir, "readings")
    sensor_values = readings.withColumns(
        dict(zip(FLEET_LAYOUT.sensors, FLEET_LAYOUT.sensor_values))
    )

    def mark_run_ends(df: DataFrame, window: WindowSpec) -> DataFrame:
        def build_end_marker(sensor: str) -> Column:
            equals_next = F.lead(sensor).over(window) == F.col(sensor)
            return F.when(~equals_next.eqNullSafe(True), F.col(FLEET_LAYOUT.order))

        return df.withColumns(
            {f"{name}_last": build_end_marker(name) for name in FLEET_LAYOUT.sensors}
        )

    slicing = Slicing.plan(readings, FLEET_LAYOUT.series, FLEET_LAYOUT.order, after=1)
    run_ends = {
        f"{name}_end": min_aggregate(F.col(f"{name}_last"))
        for name in FLEET_LAYOUT.sensors
    }
    stack_args = (
        arg
        for name in FLEET_LAYOUT.sensors
        for arg in (F.lit(name), name, f"{name}_end")
    )
    unpivot_expr = F.stack(F.lit(len(FLEET_LAYOUT.sensors)), *stack_args).alias(
        "sensor", "value", "end_seq"
    )
    end_marker_cols = [f"{name}_last" for name in FLEET_LAYOUT.sensors]
    marked = slicing.windowed(sensor_values, mark_run_ends).select(
        *FLEET_LAYOUT.key, SLICE, *FLEET_LAYOUT.sensors, *end_marker_cols
    )
    return (
        slicing.running_where(
            marked, run_ends, F.greatest(*map(F.isnull, end_marker_cols))
        )
        .select(*FLEET_LAYOUT.key, unpivot_expr)
        # Filtering out the last reading of each run removes nearly all rows before the aggregation.
        .filter("seq < end_seq")
        .groupBy("asset_id", "sensor", "end_seq", "value")
        .agg(F.min("seq").alias("start_seq"), (F.count("*") + 1).alias("n_readings"))
        .filter(F.col("n_readings") >= min_readings)
        .select("asset_id", "sensor", "start_seq", "end_seq", "n_readings", "value")
    )


def repair_sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sensor values and return the readings with original and updated predictions.

    A missing value lowers the sensor sum, which can hide a failure from the model. Only readings
    within the lookback distance of a missing value are rescored.
    """
    scorer = newest_scorer(spark, data_dir)
    readings = read_table(spark, data_dir, "readings")
    scored, slicing = scorer.score_sliced(readings)
    raw_names = {name: f"raw_{name}" for name in (PROBABILITY, PRED)}
    raw_scores = scored.select(
        *FLEET_LAYOUT.key,
        SLICE,
        *FLEET_LAYOUT.regime,
        *FLEET_LAYOUT.sensors,
        *raw_names,
    )
    flagged = mark_near_gaps(
        raw_scores, FLEET_LAYOUT, slicing, scorer.layout.features.reach
    )
    imputed = fill_gaps(
        flagged.withColumnsRenamed(raw_names),
        FLEET_LAYOUT,
        slicing,
        readings,
        [NEAR_GAP],
    )

    # Rows are already deduplicated. The slice boundaries remain valid for readings after a gap,
    # whose windows are complete. Other readings near the gap only provide context for those
    # windows, and keep their original prediction.
    rescored = scorer.score(
        imputed.filter(NEAR_GAP), slicing=replace(slicing, crowded=False)
    )
    combined = rescored.unionByName(
        imputed.filter(~F.col(NEAR_GAP)), allowMissingColumns=True
    )
    prediction_exprs = {
        name: F.when(F.col(AFTER_GAP), F.col(name)).otherwise(F.col(raw_name))
        for name, raw_name in raw_names.items()
    }
    return combined.withColumns(prediction_exprs).select(
        *FLEET_LAYOUT.key,
        *FLEET_LAYOUT.sensors,
        "n_carried",
        "n_from_median",
        PROBABILITY,
        PRED,
        "raw_pred",
    )


def merge_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all corrections (updates, inserts and deletes) and return the resulting readings.

    The first run populates the ``trusted_readings`` table; later runs upsert only unapplied
    corrections. A deleted reading is kept as a tombstone, flagged ``withdrawn``, so that an older
    update arriving late cannot restore it. Batches can therefore be reordered or replayed safely.
    """
    trusted_table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/trusted_readings",
        FLEET_LAYOUT.key,
    )
    audit_defaults = {
        "correction_id": F.lit(None).cast("bigint"),
        "issued_at": F.lit(None).cast("timestamp"),
        "withdrawn": F.lit(False),
    }
    columns = (*FLEET_LAYOUT.key, *READING_VALUES)
    if trusted_table.last_change() is None:
        readings = read_validated_table(spark, data_dir, "readings").select(*columns)
        trusted_table.upsert(
            readings.dropDuplicates(list(FLEET_LAYOUT.key)).withColumns(audit_defaults)
        )
    corrections = read_validated_table(spark, data_dir, "reading_corrections").select(
        *columns, *audit_defaults
    )
    trusted_table.upsert(
        find_unapplied_corrections(corrections, trusted_table.read(), FLEET_LAYOUT)
    )
    return (
        trusted_table.read().filter("NOT withdrawn").select(*columns, "correction_id")
    )


def rescore_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending corrections to the ``corrected_predictions`` table and return the changes.

    Each model has its own table, populated on the first run by scoring the uncorrected readings.
    Only readings within the lookback distance of a pending correction are rescored, but the
    resulting table matches a full recompute.
    """
    model = load_latest_model(spark, data_dir)
    scorer = Scorer.of(model, FLEET_LAYOUT)
    path = f"{resolve_output_dir(spark, output_dir)}/corrected_predictions/model_{model.model_id}"
    predictions_table = KeyedTable(spark, path, FLEET_LAYOUT.key)
    if predictions_table.last_change() is None:
        scored = scorer.score(read_table(spark, data_dir, "readings"))
        predictions_table.upsert(scored.select(*FLEET_LAYOUT.key, *PREDICTION_COLUMNS))
    corrections = read_table(spark, data_dir, "reading_corrections").drop("note")
    applied_table = KeyedTable(spark, f"{path}_applied", FLEET_LAYOUT.key)
    pending, n_pending = stage_with_metrics(
        find_unapplied_corrections(corrections, applied_table.read(), FLEET_LAYOUT)
    )
    if not n_pending:
        return create_small_dataframe(spark, [], _CHANGES_SCHEMA)
    changes = rescore(predictions_table.read(), pending, scorer)
    predictions_table.upsert(
        changes.select(*FLEET_LAYOUT.key, "new.*", F.isnull("new").alias(DELETED))
    )
    applied_table.upsert(
        pending.select(*FLEET_LAYOUT.key, "issued_at", "correction_id")
    )
    comparison_cols = (
        F.col(version)[name].alias(f"{version}_{name}")
        for version in ("old", "new")
        for name in (PROBABILITY, PRED)
    )
    classified_changes = changes.select(
        *FLEET_LAYOUT.key, classify_change().alias("change"), *comparison_cols
    )
    return classified_changes.filter("change IS NOT NULL")
