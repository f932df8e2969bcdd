"""Staging tables in the cluster's shared checkpoint folder.

Intermediate results that are read more than once are materialised there as Parquet. This truncates
their lineage, survives executor loss, and enables column pruning in later passes.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wearcast.errors import WearcastError
from wearcast.session import cap_size_setting, overridden
from wearcast.settings import MAX_TASK_ROWS
from wearcast.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# A staged table can be read in splits of this size, regardless of the size of its write tasks.
ROW_GROUP_BYTES = 32 << 20

# A task that writes to more partitions than this falls back to sorting its rows.
MAX_OPEN_FILES = 8

_scratch_roots: dict[tuple[str, str | None], str] = {}
_staged_in_scope: ContextVar[list[Folder] | None] = ContextVar(
    "staged_in_scope", default=None
)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's scratch space, which is deleted on exit."""
    return f"{_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stage(
    df: DataFrame, reader: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialise a DataFrame as Parquet and return a scan of the stored result.

    ``reader`` is the session used to read the result; it defaults to the session of ``df``.
    """
    spark = reader or df.sparkSession
    path = scratch_path(spark, "stage")
    staged_dirs = _staged_in_scope.get()
    if staged_dirs is not None:
        staged_dirs.append(Folder(spark, path))
    # Attempting dictionary encoding on measurements doubles the cost of writing them.
    writer = df.write.option("parquet.enable.dictionary", False)
    writer.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
        *partition_by
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_partitioned(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Stage a DataFrame in a few partitions without sorting, enabling partition pruning."""
    with overridden(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
    ):
        return stage(df, partition_by=partition_by)


def stage_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Stage a DataFrame and return it with the row count and aggregates observed while writing."""
    observation = Observation()
    metrics = (
        value.alias(f"_{index}")
        for index, value in enumerate([F.count("*"), *aggregates])
    )
    staged_df = stage(df.observe(observation, *metrics))
    return staged_df, *(
        observation.get[f"_{index}"] for index in range(1 + len(aggregates))
    )


@contextmanager
def with_bounded_splits(spark: SparkSession) -> Iterator[None]:
    """Limit each task to ``MAX_TASK_ROWS`` rows of any table staged and read in this context.

    Spark sizes splits by compressed bytes, so a split can contain millions of narrow rows. A task
    holds all of them at once when shuffling to many partitions.
    """
    with (
        overridden(
            spark, "spark.sql.files.maxRecordsPerFile", MAX_TASK_ROWS.get(spark)
        ),
        # Each file counts as a full split, so no two are packed into one task.
        cap_size_setting(spark, "spark.sql.files.maxPartitionBytes", ROW_GROUP_BYTES),
        overridden(spark, "spark.sql.files.openCostInBytes", ROW_GROUP_BYTES),
    ):
        yield


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables staged inside a block or decorated function when it exits.

    DataFrames used after the scope exits must not depend on those tables.
    """
    staged_dirs: list[Folder] = []
    token = _staged_in_scope.set(staged_dirs)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_dirs:
            folder.file_system.delete(folder.hadoop_path, True)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    cache_key = (sc.applicationId, checkpoint_dir)
    if cache_key not in _scratch_roots:
        root = (
            Folder(spark, checkpoint_dir or _get_local_temp_dir(spark))
            / f"wearcast-{uuid.uuid4().hex}"
        )
        root.create()
        root.file_system.deleteOnExit(root.hadoop_path)
        _scratch_roots[cache_key] = root.path
    return _scratch_roots[cache_key]


def _get_local_temp_dir(spark: SparkSession) -> str:
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise WearcastError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"
