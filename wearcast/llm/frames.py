"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable
from contextlib import ExitStack
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators.lookups import KeyedLookup
from wearcast.sources.staging import scratch_path, staging_scope
from wearcast.sources.tables import create_small_dataframe

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Several copies of each batch are held off-heap, so Spark's 64 MB default is costly per core.
ARROW_BATCH_BYTES = 4 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size, unless the session already configures one."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, pruning other columns to avoid I/O and name clashes."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def compute_partition_offsets(df: DataFrame, amount: Column) -> dict[int, int]:
    """Map each ``part`` to the sum of ``amount`` over all preceding partitions.

    ``part`` must be the id of the partition that wrote the row, so that only one value per task is
    collected to the driver.
    """
    totals = dict(sorted(df.groupBy("part").agg(F.sum(amount)).collect()))
    return dict(zip(totals, accumulate(totals.values(), initial=0)))


def with_partition_offset(df: DataFrame, amount: Column) -> DataFrame:
    """Add a ``part_start`` column with the offsets from ``compute_partition_offsets``."""
    offsets = compute_partition_offsets(df, amount)
    records = [
        {"part": partition_id, "part_start": offset}
        for partition_id, offset in offsets.items()
    ]
    offsets_df = create_small_dataframe(
        df.sparkSession, records, "part int, part_start bigint"
    )
    return KeyedLookup(offsets_df, ["part"], len(records)).attach(df)


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` and delete the intermediate tables it staged.

    Unless the session already configures shuffle cleanup, it is temporarily enabled so that Spark
    deletes shuffle files after each step instead of waiting for garbage collection.
    """
    path = scratch_path(spark, "outcome")
    with staging_scope(), ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP, True)
            stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP)
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


class WorkerSingleton:
    """An object built from broadcast data once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *factory_args):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": factory_args})

    def get(self):
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]
