"""Open, extend and close failure episodes as readings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.layout import FLEET_LAYOUT
from wearcast.operators.neighbours import AGE
from wearcast.operators.slicing import Slicing, min_aggregate
from wearcast.plans.inputs import resolve_output_dir
from wearcast.sources.outputs import DELETED, KeyedTable
from wearcast.streaming.arrival_order import ArrivalOrderJob, ClassifiedReadings


class FailureEpisodesJob(ArrivalOrderJob):
    """Upserts each run of consecutive failing readings into ``episodes``, ignoring late readings."""

    columns = (*FLEET_LAYOUT.key, FLEET_LAYOUT.fail, "received_at")
    result_schema = (
        "asset_id bigint, start_seq bigint, end_seq bigint, n_readings bigint, "
        "opened_at timestamp, closed_at timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.episodes = KeyedTable(
            spark, f"{folder}/episodes", ["asset_id", "start_seq"]
        )

    def extend(self, classified: ClassifiedReadings, batch_id: int) -> None:
        segments = classified.in_order.filter(F.col(AGE) == 0).selectExpr(
            "asset_id",
            "seq",
            "fail <=> true AS failing",
            "seq AS start_seq",
            "1L AS n_readings",
            "received_at",
        )
        slicing = Slicing.plan(segments, FLEET_LAYOUT.series, FLEET_LAYOUT.order)
        existing = self.episodes.read(before=batch_id)
        if existing is not None:
            # Represent each open episode as a single failing row that spans all its readings.
            open_episodes = existing.filter("closed_at IS NULL")
            if classified.replayed:
                open_episodes = classified.replayed.attach(open_episodes, "left_anti")
            segments = segments.union(
                open_episodes.select(
                    "asset_id",
                    "end_seq",
                    F.lit(True),
                    "start_seq",
                    "n_readings",
                    "opened_at",
                )
            )
        closing_reading = min_aggregate(
            F.when(~F.col("failing"), F.struct("seq", "received_at"))
        )
        episodes = (
            slicing.running(slicing.assign(segments), {"closer": closing_reading})
            .filter("failing")
            .groupBy("asset_id", "closer")
            .agg(
                F.min("start_seq").alias("start_seq"),
                F.max("seq").alias("end_seq"),
                F.sum("n_readings").alias("n_readings"),
                F.min_by("received_at", "seq").alias("opened_at"),
            )
            .withColumns(
                {"closed_at": F.col("closer.received_at"), DELETED: F.lit(False)}
            )
            .drop("closer")
        )
        if classified.replayed:
            stale_episodes = classified.replayed.attach(existing, "left_semi")
            episodes = episodes.unionByName(
                stale_episodes.withColumn(DELETED, F.lit(True))
            )
        self.episodes.upsert(episodes, batch_id)

    def stored(self) -> DataFrame | None:
        return self.episodes.read()


def stream_failure_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the failure episodes built from readings in arrival order, including open episodes."""
    job = FailureEpisodesJob(
        spark, f"{resolve_output_dir(spark, output_dir)}/live_episodes"
    )
    return job.run(data_dir)
