"""Score readings incrementally as they arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.layout import FLEET_LAYOUT, LABEL
from wearcast.operators.features import with_sensor_summary, with_trend
from wearcast.operators.neighbours import AGE, last_readings
from wearcast.operators.scoring import PRED, PROBABILITY, Scorer
from wearcast.plans.inputs import load_latest_model, resolve_output_dir
from wearcast.sources.models import FailureModel
from wearcast.sources.outputs import AppendTable, KeyedTable
from wearcast.sources.staging import stage
from wearcast.streaming.arrival_order import ArrivalOrderJob, ClassifiedReadings
from wearcast.streaming.job import StreamJob, read_table_stream


class IncrementalScoringJob(ArrivalOrderJob):
    """Appends each new reading once to ``predictions``, or to ``late_readings`` if it is late.

    Rolling features span batch boundaries, so the predictions match a batch run over the on-time
    readings. If an out-of-order file changes the result for an earlier reading, the new result is
    upserted into ``revisions``.
    """

    result_schema = (
        "asset_id bigint, seq bigint, late boolean, probability double, pred int"
    )

    def __init__(self, spark: SparkSession, folder: str, model: FailureModel):
        super().__init__(spark, folder, model.features.look_back)
        self._scorer = Scorer.of(model, FLEET_LAYOUT)
        self.predictions = AppendTable(spark, f"{folder}/predictions")
        self.late_readings = AppendTable(spark, f"{folder}/late_readings")
        self.revisions = KeyedTable(spark, f"{folder}/revisions", FLEET_LAYOUT.key)

    def extend(self, classified: ClassifiedReadings, batch_id: int) -> None:
        slicing = classified.slicing(self._scorer.layout)
        scored = self._scorer.score(classified.in_order, slicing=slicing)
        # Drop the label: it depends on the next reading, which may not be available at write time.
        scored = scored.filter(F.col(AGE) == 0).drop(AGE, LABEL)
        late, key = classified.late, list(FLEET_LAYOUT.key)
        if classified.replayed:
            scored = stage(scored)
            existing = stage(
                classified.replayed.attach(self.stored(before=batch_id), "left_semi")
            )
            recomputed = _build_scoring_results(scored, late).join(
                existing, key, "left_semi"
            )
            self.revisions.upsert(recomputed.subtract(existing), batch_id)
            scored, late = (
                df.join(existing, key, "left_anti") for df in (scored, late)
            )
        self.late_readings.append(late, batch_id)
        self.predictions.append(scored, batch_id)

    def stored(self, before: int | None = None) -> DataFrame | None:
        scored = self.predictions.read(before)
        revisions = self.revisions.read(before)
        if scored is None:
            return None
        results = _build_scoring_results(scored, self.late_readings.read(before))
        if revisions is None:
            return results
        return results.join(revisions, list(FLEET_LAYOUT.key), "left_anti").unionByName(
            revisions
        )


def _build_scoring_results(scored: DataFrame, late: DataFrame) -> DataFrame:
    return scored.select(
        *FLEET_LAYOUT.key, F.lit(False).alias("late"), PROBABILITY, PRED
    ).unionByName(
        late.select(*FLEET_LAYOUT.key, F.lit(True).alias("late")),
        allowMissingColumns=True,
    )


class AssetStatusJob(StreamJob):
    """Maintains one row per machine in ``status`` with its latest scored reading and last failure.

    Readings may arrive in any order. A late reading still affects the score if it falls within the
    rolling windows of the latest reading.
    """

    result_schema = (
        "asset_id bigint, last_seq bigint, last_received_at timestamp, probability double, "
        "pred int, last_failure_seq bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, model: FailureModel):
        super().__init__(spark, folder)
        self._scorer = Scorer.of(model, FLEET_LAYOUT)
        self._tails = KeyedTable(spark, f"{folder}/last_readings", FLEET_LAYOUT.series)
        self.status = KeyedTable(spark, f"{folder}/status", FLEET_LAYOUT.series)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("read_at", "note")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        failures = batch.select(
            "asset_id", F.when(F.col("fail"), F.col("seq")).alias("failure")
        )
        state = self._tails.read(before=batch_id)
        if state is not None:
            batch_assets = batch.select("asset_id").distinct()
            existing = self.status.read(before=batch_id).join(
                batch_assets, "asset_id", "left_semi"
            )
            failures = failures.union(existing.select("asset_id", "last_failure_seq"))
            batch = batch.unionByName(
                state.join(batch_assets, "asset_id", "left_semi").drop(AGE)
            )
        features = self._scorer.layout.features
        deduplicated = batch.dropDuplicates(list(FLEET_LAYOUT.key))
        recent = stage(last_readings(deduplicated, FLEET_LAYOUT, features.reach + 1))

        measured = self._scorer.measure(
            with_sensor_summary(recent, self._scorer.layout)
        )
        asset_window = Window.partitionBy("asset_id").orderBy("seq")
        latest = self._scorer.predict(
            with_trend(measured, asset_window, features)
        ).filter(f"{AGE} = 1")
        last_failures = failures.groupBy("asset_id").agg(
            F.max("failure").alias("last_failure_seq")
        )
        status = latest.select(
            "asset_id",
            F.col("seq").alias("last_seq"),
            F.col("received_at").alias("last_received_at"),
            PROBABILITY,
            PRED,
        )
        self.status.upsert(status.join(last_failures, "asset_id"), batch_id)
        self._tails.upsert(recent, batch_id)

    def stored(self) -> DataFrame | None:
        return self.status.read()


def score_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score readings in arrival order with the latest stored model, leaving late ones unscored.

    Subsequent runs with the same output folder score only newly arrived files.
    """
    folder = f"{resolve_output_dir(spark, output_dir)}/incremental_scoring"
    job = IncrementalScoringJob(spark, folder, load_latest_model(spark, data_dir))
    return job.run(data_dir)


def stream_asset_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new files and return each machine's latest reading and failure probability."""
    folder = f"{resolve_output_dir(spark, output_dir)}/asset_status"
    job = AssetStatusJob(spark, folder, load_latest_model(spark, data_dir))
    job.catch_up(read_table_stream(spark, data_dir, "readings"))
    return job.result()
