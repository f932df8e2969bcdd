"""Update the training labels incrementally as readings arrive."""

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from wearcast.functions.rolling import failure_label
from wearcast.layout import FLEET_LAYOUT
from wearcast.operators.neighbours import select_surrounding_history
from wearcast.operators.slicing import Slicing
from wearcast.plans.inputs import resolve_output_dir
from wearcast.sources.outputs import DELETED, AppendTable, KeyedTable
from wearcast.sources.staging import stage
from wearcast.streaming.job import StreamJob, read_table_stream


class LabelUpsertJob(StreamJob):
    """Upserts each known label into ``labels``. Readings may arrive in any order.

    When a reading is inserted between two others, its predecessor's label is recomputed and may
    change or become unknown again. Since this can happen at any time, the job stores the sequence
    number and failure flag of every reading, and each machine's first and last reading per batch.
    An earlier batch is reread only if the new batch overlaps that range.
    """

    result_schema = "asset_id bigint, seq bigint, label int, decided_by_seq bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = AppendTable(spark, f"{folder}/seen_readings")
        self._spans = KeyedTable(spark, f"{folder}/seen_spans", ["asset_id", "batch"])
        self.labels = KeyedTable(spark, f"{folder}/labels", FLEET_LAYOUT.key)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*FLEET_LAYOUT.key, FLEET_LAYOUT.fail)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("new", F.lit(True))
        history = self._seen_near(batch, batch_id)
        if history is not None:
            neighbours = select_surrounding_history(
                history, batch, FLEET_LAYOUT, reach=1
            )
            rows = rows.unionByName(neighbours.withColumn("new", F.lit(False)))
        rows = stage(
            rows.groupBy(*FLEET_LAYOUT.key, FLEET_LAYOUT.fail).agg(
                F.bool_and("new").alias("new")
            )
        )

        labelled = Slicing.plan(
            rows, FLEET_LAYOUT.series, FLEET_LAYOUT.order, after=1
        ).windowed(rows, _assign_labels)
        changes = labelled.filter("new OR next_is_new").select(
            *FLEET_LAYOUT.key, "label", "decided_by_seq"
        )
        self.labels.upsert(changes.withColumn(DELETED, F.isnull("label")), batch_id)
        new_rows = rows.filter("new").drop("new")
        reading = F.struct(FLEET_LAYOUT.order, FLEET_LAYOUT.fail)
        self._seen.append(new_rows, batch_id)
        boundary_aggs = F.min(reading).alias("first"), F.max(reading).alias("last")
        self._spans.upsert(
            new_rows.groupBy("asset_id").agg(
                *boundary_aggs, F.lit(batch_id).alias("batch")
            ),
            batch_id,
        )

    def stored(self) -> DataFrame | None:
        return self.labels.read()

    def _seen_near(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Return a superset of the earlier readings adjacent to the readings in the batch."""
        spans = self._spans.read(before=batch_id)
        if spans is None:
            return None
        seq_ranges = batch.groupBy("asset_id").agg(
            F.min("seq").alias("low"), F.max("seq").alias("high")
        )
        spans = stage(spans.join(seq_ranges, "asset_id"))
        boundary_rows = spans.select("asset_id", F.inline(F.array("first", "last")))
        overlapping_batches = (
            spans.filter("first.seq < high AND last.seq > low")
            .select("batch")
            .distinct()
        )
        overlapping_rows = self._seen.read_batches(
            [row.batch for row in overlapping_batches.collect()]
        )
        return (
            boundary_rows
            if overlapping_rows is None
            else boundary_rows.unionByName(overlapping_rows)
        )


def _assign_labels(rows: DataFrame, series: WindowSpec) -> DataFrame:
    is_failing = F.col(FLEET_LAYOUT.fail)
    seq = F.col(FLEET_LAYOUT.order)
    return rows.withColumns(
        {
            "label": failure_label(is_failing, series),
            "decided_by_seq": F.when(is_failing, seq).otherwise(
                F.lead(seq).over(series)
            ),
            "next_is_new": F.lead("new").over(series),
        }
    )


def stream_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new files and return every known label with the reading that determined it."""
    job = LabelUpsertJob(spark, f"{resolve_output_dir(spark, output_dir)}/live_labels")
    job.catch_up(read_table_stream(spark, data_dir, "readings"))
    return job.result()
