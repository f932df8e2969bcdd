"""Shared infrastructure for streaming jobs: checkpointing, batch IDs and a result table."""

import re
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wearcast.sources.staging import stage, staging_scope
from wearcast.sources.tables import SCHEMAS, create_small_dataframe, get_table_path

# Approximate micro-batch size when processing a backlog whose order does not matter.
MAX_BATCH_BYTES = 256 * 2**30


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, at_once: bool = False
) -> DataFrame:
    """Stream an input table's existing and new files using its declared schema.

    With ``at_once``, each micro-batch includes all pending files, regardless of size.
    """
    # By default Spark would ignore a file copied in with a modification time over a week old.
    reader = spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "36500d")
    if not at_once:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    # The file source requires a directory or a glob pattern, but a table may be a single file.
    return reader.parquet(get_table_path(escape_glob(data_dir), "{" + table_name + "}"))


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one folder.

    Spark retries a batch if the job stopped before committing it. To stay idempotent, ``apply``
    reads its tables as they were before that batch and writes under the batch ID. The tables skip
    batch IDs they have already committed, so each batch takes effect exactly once.
    """

    result_schema: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a batch to the data that ``apply`` needs. The result is staged for reuse."""
        return batch

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def stored(self) -> DataFrame | None:
        """Read the job's stored results, or return None before the first batch."""

    def result(self) -> DataFrame:
        """Return the results of all batches processed so far."""
        rows = self.stored()
        if rows is None:
            return create_small_dataframe(self.spark, [], self.result_schema)
        return rows.select(*StructType.fromDDL(self.result_schema).names)

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="5 minutes"``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with staging_scope():
                self.apply(stage(self.condense(batch), reader=self.spark), batch_id)

        return (
            self.prepare(stream)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()
