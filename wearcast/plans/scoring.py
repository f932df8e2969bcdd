"""Batch scoring and prediction backfill jobs."""

from collections.abc import Collection
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from wearcast.functions.columns import column
from wearcast.functions.dates import to_utc_date
from wearcast.layout import FLEET_LAYOUT, LABEL, MODEL_INPUTS, SUM, WORKBOOK_LAYOUT
from wearcast.operators.features import with_output_features
from wearcast.operators.neighbours import select_surrounding_history
from wearcast.operators.scoring import (
    MODEL_ID,
    PRED,
    PROBABILITY,
    Scorer,
    model_id_as_of,
)
from wearcast.operators.slicing import Slicing
from wearcast.plans.inputs import newest_scorer, resolve_output_dir
from wearcast.plans.workbooks import load_current_readings
from wearcast.sources.models import load_models
from wearcast.sources.outputs import PartitionedTable, VersionedTable
from wearcast.sources.staging import stage, staging_scope
from wearcast.sources.tables import read_table, create_small_dataframe, get_table_path

# Date partitions per backfill commit. An interrupted run loses at most one batch of writes.
DATES_PER_COMMIT = 100

_BACKFILL_SCHEMA = "asset_id bigint, seq bigint, model_id bigint, probability double, pred int, run_date date"
_CALENDAR_SCHEMA = "run_date date, n_rows bigint, checksum bigint, stale boolean"


def write_predictions(
    readings: DataFrame, scorer: Scorer, output_dir: str
) -> DataFrame:
    """Score readings and overwrite the ``predictions`` table with all input and derived columns."""
    table = VersionedTable(readings.sparkSession, f"{output_dir}/predictions")
    scored = with_output_features(scorer.score(readings, all_used=True), scorer.layout)
    ordered_columns = dict.fromkeys([*readings.columns, *scored.columns])
    return table.replace(scored.select(*map(column, ordered_columns)))


def score_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict failure for every fleet reading with the latest stored model and its statistics."""
    scorer = newest_scorer(spark, data_dir)
    readings = read_table(spark, data_dir, "readings")
    predictions = write_predictions(
        readings, scorer, resolve_output_dir(spark, output_dir)
    )
    return predictions.select(
        *FLEET_LAYOUT.key, MODEL_ID, *MODEL_INPUTS, PROBABILITY, PRED
    )


@staging_scope()
def score_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict failure for every row of the current spreadsheets with the latest stored model."""
    scorer = newest_scorer(spark, data_dir, WORKBOOK_LAYOUT)
    output_dir = resolve_output_dir(spark, output_dir)
    readings = load_current_readings(
        read_table(spark, data_dir, "workbooks"), output_dir
    )
    return write_predictions(readings, scorer, output_dir).select(
        *WORKBOOK_LAYOUT.key,
        "file_path",
        MODEL_ID,
        WORKBOOK_LAYOUT.fail,
        LABEL,
        SUM,
        PROBABILITY,
        PRED,
    )


@staging_scope()
def backfill_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: Collection[date] = (),
) -> DataFrame:
    """Backfill daily predictions, scoring each reading with the model active when it arrived.

    The ``daily_predictions`` table is partitioned by ``run_date``. An existing partition is
    recomputed only if it is listed in ``redo``, its readings or their models have changed, or its
    lookback windows overlap a changed date. An interrupted backfill therefore resumes where it
    stopped. Windows are computed over a machine's full series, regardless of arrival time.
    """
    models_path = get_table_path(data_dir, "stored_models")
    output_root = resolve_output_dir(spark, output_dir)
    scorer = Scorer.by_id(spark, models_path, FLEET_LAYOUT)
    table = PartitionedTable(spark, f"{output_root}/daily_predictions", "run_date")
    received_at = F.col("received_at")
    lookback_rows = scorer.layout.features.reach
    model_id = model_id_as_of(load_models(spark, models_path), received_at)
    readings = read_table(spark, data_dir, "readings")
    readings = readings.withColumns(
        {"run_date": to_utc_date(received_at), MODEL_ID: model_id}
    )

    checksums = _DailyChecksums(spark, f"{output_root}/backfill_calendar", readings)
    existing_dates = set(map(date.fromisoformat, table.partitions()))
    stale_dates = (
        (checksums.outdated(lookback_rows) | set(redo)) & existing_dates
        if existing_dates
        else set()
    )
    completed_dates = existing_dates - stale_dates
    pending_dates = sorted(checksums.inputs.keys() - completed_dates)
    columns = (*FLEET_LAYOUT.key, "run_date", MODEL_ID, PROBABILITY, PRED)
    if pending_dates:
        checksums.record(stale_dates)
        if completed_dates:
            readings = select_surrounding_history(
                readings,
                readings.filter(_run_date_in(pending_dates)),
                FLEET_LAYOUT,
                lookback_rows,
            )
        predictions = stage(
            scorer.score(readings).filter(_run_date_in(pending_dates)).select(*columns)
        )
        for batch_dates in batched(pending_dates, DATES_PER_COMMIT):
            table.replace_partitions(
                predictions.filter(_run_date_in(batch_dates)), FLEET_LAYOUT.key
            )
            if stale_dates.intersection(batch_dates):
                checksums.record(stale_dates := stale_dates.difference(batch_dates))
    return table.read(_BACKFILL_SCHEMA).select(*columns)


class _DailyChecksums:
    """Per-date row counts and checksums for detecting input changes since the last backfill."""

    def __init__(self, spark: SparkSession, path: str, readings: DataFrame):
        self._table = VersionedTable(spark, path)
        self._readings = readings
        checksum = F.bit_xor(F.xxhash64(*FLEET_LAYOUT.key, MODEL_ID))
        daily_stats = readings.groupBy("run_date").agg(F.count("*"), checksum).collect()
        self.inputs = {day: (n_rows, checksum) for day, n_rows, checksum in daily_stats}

    def record(self, stale: Collection[date]) -> None:
        """Save the current counts and checksums, flagging partitions still to be recomputed."""
        records = [
            {
                "run_date": day,
                "n_rows": n_rows,
                "checksum": checksum,
                "stale": day in stale,
            }
            for day, (n_rows, checksum) in self.inputs.items()
        ]
        self._table.replace(
            create_small_dataframe(
                self._table.spark, records, _CALENDAR_SCHEMA
            ).coalesce(1)
        )

    def outdated(self, reach: int) -> set[date]:
        """Return the dates that are affected by input changes or are still flagged as stale."""
        previous_rows = self._table.read().collect() if self._table.version() else []
        previous_stats = {
            row.run_date: (row.n_rows, row.checksum) for row in previous_rows
        }
        changed_dates = {
            day
            for day, stats in self.inputs.items()
            if previous_stats.get(day) != stats
        }
        stale_dates = {row.run_date for row in previous_rows if row.stale}
        return (
            stale_dates | self._reached_by(changed_dates, reach)
            if changed_dates
            else stale_dates
        )

    def _reached_by(self, days: Collection[date], reach: int) -> set[date]:
        def flag_affected_rows(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumn(
                "reached", F.max(_run_date_in(days)).over(window.rowsBetween(-reach, 0))
            )

        keys = self._readings.select(*FLEET_LAYOUT.key, "run_date")
        history = stage(
            select_surrounding_history(
                keys, keys.filter(_run_date_in(days)), FLEET_LAYOUT, reach
            )
        )
        flagged = Slicing.plan(
            history, FLEET_LAYOUT.series, FLEET_LAYOUT.order, before=reach
        ).windowed(history, flag_affected_rows)
        return {
            day
            for (day,) in flagged.filter("reached")
            .select("run_date")
            .distinct()
            .collect()
        }


def _run_date_in(days: Collection[date]) -> Column:
    return F.col("run_date").isin(list(days))
