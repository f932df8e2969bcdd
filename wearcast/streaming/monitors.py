"""Running aggregates. Each batch's new rows are aggregated and merged into the totals by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.dates import to_utc_date
from wearcast.functions.metrics import CONFUSION_CELLS, rates
from wearcast.layout import FLEET_LAYOUT, SUM
from wearcast.operators.evaluation import count_outcomes
from wearcast.operators.features import with_sensor_summary
from wearcast.operators.scoring import PROBABILITY
from wearcast.plans.inputs import is_valid_case, resolve_output_dir
from wearcast.sources.outputs import KeyedTable
from wearcast.sources.staging import stage
from wearcast.streaming.deliveries import (
    READINGS,
    SCORED_CASES,
    FileBatch,
    FileBatchJob,
)

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"
MAX_DELAY_SECONDS = 24 * 3600


class RegimeWindowsJob(FileBatchJob):
    """Aggregates sensor levels and failures per regime over sliding event-time windows.

    A reading is included if it was received within a day after it was taken. This limit is a
    row-level filter rather than a watermark, so a file that arrives much later is not dropped.
    """

    source = READINGS
    result_schema = (
        "window_start timestamp, preset_1 int, preset_2 int, n bigint, n_failing bigint, "
        "mean_sum double, max_sum double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.windows = KeyedTable(
            spark, f"{folder}/windows", ["window_start", *FLEET_LAYOUT.regime]
        )

    def take(self, file_batch: FileBatch, batch_id: int) -> None:
        # Subtracting timestamps directly would be affected by DST in the session time zone.
        delay_micros = F.unix_micros("received_at") - F.unix_micros("read_at")
        on_time = file_batch.rows.filter(
            delay_micros.between(0, MAX_DELAY_SECONDS * 1_000_000)
        )
        readings = with_sensor_summary(
            on_time.dropna(subset=list(FLEET_LAYOUT.regime)), FLEET_LAYOUT
        )
        batch_aggregates = (
            file_batch.without_repeats(readings)
            .withColumn(
                "window_start",
                F.window("read_at", WINDOW_LENGTH, WINDOW_SLIDE)["start"],
            )
            .groupBy(*self.windows.key)
            .agg(
                F.count("*").alias("n"),
                F.count_if(FLEET_LAYOUT.fail).alias("n_failing"),
                F.sum(SUM).alias("total_sum"),
                F.max(SUM).alias("max_sum"),
            )
        )
        max_sum = F.max("max_sum").alias("max_sum")
        totals = _merge_batch_aggregates(
            self.windows,
            batch_id,
            batch_aggregates,
            ("n", "n_failing", "total_sum"),
            max_sum,
        )
        self.windows.upsert(
            totals.withColumn("mean_sum", F.expr("total_sum / n")), batch_id
        )

    def stored(self) -> DataFrame | None:
        return self.windows.read()


class DailyMetricsJob(FileBatchJob):
    """Maintains confusion counts and F1 per classifier and UTC day. Cases may arrive in any order."""

    source = SCORED_CASES
    result_schema = "classifier_id bigint, day date, tn bigint, fp bigint, fn bigint, tp bigint, f1 double"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = KeyedTable(spark, f"{folder}/days", ["classifier_id", "day"])

    def take(self, file_batch: FileBatch, batch_id: int) -> None:
        cases = file_batch.without_repeats(file_batch.rows.filter(is_valid_case()))
        cases_with_day = cases.withColumns(
            {"day": to_utc_date("scored_at"), PROBABILITY: F.col("prob_pos")}
        )
        totals = _merge_batch_aggregates(
            self.days,
            batch_id,
            count_outcomes(cases_with_day, self.days.key),
            CONFUSION_CELLS,
        )
        self.days.upsert(totals.select("*", *rates("f1")), batch_id)

    def stored(self) -> DataFrame | None:
        return self.days.read()


def stream_regime_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate readings, failures and sensor levels per regime in 24-hour windows every 6 hours."""
    return RegimeWindowsJob(
        spark, f"{resolve_output_dir(spark, output_dir)}/regime_windows"
    ).run(data_dir)


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new files and return each classifier's daily confusion counts and F1."""
    return DailyMetricsJob(
        spark, f"{resolve_output_dir(spark, output_dir)}/daily_metrics"
    ).run(data_dir)


def _merge_batch_aggregates(
    table: KeyedTable,
    batch_id: int,
    batch_aggregates: DataFrame,
    sum_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Merge a batch's aggregates with those stored for the same keys before that batch."""
    existing = table.read(before=batch_id)
    if existing is None:
        return batch_aggregates
    batch_aggregates = stage(batch_aggregates)
    combined = batch_aggregates.union(
        existing.join(batch_aggregates, table.key, "left_semi").select(
            *batch_aggregates.columns
        )
    )
    return combined.groupBy(*table.key).agg(
        *(F.sum(name).alias(name) for name in sum_cols), *extra_aggs
    )
