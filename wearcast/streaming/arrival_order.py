"""Jobs that process readings in arrival order, treating equal timestamps as simultaneous."""

from abc import abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.layout import FLEET_LAYOUT, Layout
from wearcast.operators.features import slice_series
from wearcast.operators.lookups import KeyedLookup, stage_lookup
from wearcast.operators.neighbours import AGE, last_readings
from wearcast.operators.runs import with_late_flag
from wearcast.operators.slicing import SLICE, Slicing, total
from wearcast.settings import task_count
from wearcast.sources.outputs import KeyedTable
from wearcast.sources.staging import stage_with_metrics, stage, stage_partitioned
from wearcast.streaming.deliveries import READINGS, FileBatch, FileBatchJob


@dataclass(frozen=True)
class ClassifiedReadings:
    """A batch of readings, classified as in-order or late relative to all earlier arrivals.

    Attributes:
        in_order: the deduplicated readings that extend their machine's series, with ``AGE`` 0, plus
            those machines' look-back readings from earlier batches, with ``AGE`` 1 for the latest.
        late: the remaining deduplicated readings not seen in any earlier batch.
        last: a subset of ``in_order`` that includes the latest readings of each machine.
        busy: the rest of ``in_order`` for machines whose series are long enough to be sliced.
        max_rows: an upper bound on the row count of ``in_order``.
        replayed: the machines being reprocessed from scratch, if any. All their readings are in
            ``in_order`` or ``late``.
    """

    in_order: DataFrame
    late: DataFrame
    last: DataFrame
    busy: DataFrame
    max_rows: int
    replayed: KeyedLookup | None = None

    def slicing(self, layout: Layout) -> Slicing:
        """Plan the slices of ``in_order``, scanning only the series of high-volume machines."""
        n_tasks = task_count(self.busy.sparkSession, self.max_rows)
        return replace(slice_series(self.busy, layout), n_tasks=n_tasks)


class ArrivalOrderJob(FileBatchJob):
    """Base class for jobs that process each machine's series in order and separate late readings.

    A reading is late if its machine has one with a higher ``seq`` that was received strictly
    earlier. The only state required is the last few readings of each machine. It is stored in a
    table rather than in per-key operator state, so that a high-volume machine's rows can be
    distributed across many tasks.

    Files may arrive in any order. If one contains readings that precede those already processed,
    the affected machines are replayed from the earlier files, so their results match a single run.
    """

    source = READINGS
    columns: tuple[str, ...] = ("*",)
    # Whether results are interdependent across machines, so replaying one requires replaying all.
    replays_all = False

    def __init__(self, spark: SparkSession, folder: str, look_back: int = 1):
        super().__init__(spark, folder)
        self._look_back = look_back
        self._tails = KeyedTable(spark, f"{folder}/last_readings", FLEET_LAYOUT.series)

    @abstractmethod
    def extend(self, classified: ClassifiedReadings, batch_id: int) -> None:
        """Update the job's output tables with one batch of classified readings."""

    def take(self, file_batch: FileBatch, batch_id: int) -> None:
        state = self._tails.read(before=batch_id)
        classified = (
            self._sort_out(file_batch.rows)
            if state is None
            else self._resume(file_batch, state)
        )
        self.extend(classified, batch_id)
        self._tails.upsert(
            last_readings(classified.last, FLEET_LAYOUT, self._look_back), batch_id
        )

    def _sort_out(self, readings: DataFrame) -> ClassifiedReadings:
        """Deduplicate, classify and stage readings by category, to allow partition pruning."""
        rows = readings.select(*self.columns)
        n_rows = rows.count()
        slicing = Slicing.plan(
            rows, FLEET_LAYOUT.series, FLEET_LAYOUT.order, n_rows=n_rows
        )
        flagged = with_late_flag(slicing.windowed(rows), slicing, rows).filter(
            "late IS NOT NULL"
        )
        ranked = slicing.within_slices(
            flagged, {"_from_end": total(F.expr("int(NOT late)"))}
        )
        category = (
            F.when(F.col("late"), "late")
            .when(F.col("_from_end") <= self._look_back, "last")
            .when(F.col(SLICE) > 0, "busy")
            .otherwise("other")
        )
        staged = stage_partitioned(
            ranked.select(*rows.columns, category.alias("_part")), ["_part"]
        )

        def read_partitions(*names: str) -> DataFrame:
            return staged.filter(F.col("_part").isin(*names)).drop("_part")

        return ClassifiedReadings(
            in_order=read_partitions("last", "busy", "other").withColumn(AGE, F.lit(0)),
            late=read_partitions("late"),
            last=read_partitions("last").withColumn(AGE, F.lit(0)),
            busy=read_partitions("busy"),
            max_rows=n_rows,
        )

    def _resume(self, file_batch: FileBatch, state: DataFrame) -> ClassifiedReadings:
        batch_assets = file_batch.rows.select("asset_id").distinct()
        history, n_history_rows = stage_with_metrics(
            state.join(batch_assets, "asset_id", "left_semi")
        )
        latest = history.filter(F.col(AGE) == 1)
        high_water_marks = latest.select(
            "asset_id", F.struct("seq", "received_at").alias("_end")
        )
        joined = KeyedLookup(
            high_water_marks, FLEET_LAYOUT.series, n_history_rows
        ).attach(file_batch.rows)
        extends_series = F.expr(
            "_end IS NULL OR (seq > _end.seq AND received_at >= _end.received_at)"
        )
        candidates = joined.filter(extends_series).drop("_end")
        out_of_order = stage(file_batch.without_repeats(joined.filter(~extends_series)))

        # A reading received after its machine's latest one is simply late and needs no replay.
        replay_triggers = out_of_order.filter("received_at <= _end.received_at")
        replayed = None
        if not replay_triggers.isEmpty():
            replay_assets = state if self.replays_all else replay_triggers
            replayed = stage_lookup(
                replay_assets.select("asset_id").distinct(), FLEET_LAYOUT.series
            )
            candidates, out_of_order, history = (
                replayed.attach(df, "left_anti")
                for df in (candidates, out_of_order, history)
            )
            candidates = candidates.unionByName(
                replayed.attach(file_batch.everything(), "left_semi")
            )
        classified = self._sort_out(candidates)
        return ClassifiedReadings(
            in_order=classified.in_order.unionByName(history),
            late=classified.late.unionByName(
                out_of_order.select(*classified.late.columns)
            ),
            last=classified.last.unionByName(history),
            busy=classified.busy,
            max_rows=classified.max_rows + n_history_rows,
            replayed=replayed,
        )
