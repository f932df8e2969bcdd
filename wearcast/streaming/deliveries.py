"""Jobs that process each row exactly once, however often or late its duplicates arrive.

The checkpointed file stream detects new files. The job records each file's path and maximum
timestamp and reads the files directly, so it needs neither a copy of the table nor per-row state.
Duplicates share a timestamp, so a row can only have a duplicate in an earlier file whose maximum
timestamp is at or after its own.
"""

from abc import abstractmethod
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.layout import FLEET_LAYOUT
from wearcast.sources.outputs import KeyedTable
from wearcast.sources.tables import SCHEMAS, create_small_dataframe
from wearcast.streaming.job import StreamJob, escape_glob, read_table_stream


@dataclass(frozen=True)
class Source:
    """An input table with its deduplication key and a non-null timestamp column."""

    table: str
    key: tuple[str, ...]
    time: str

    def read(self, files: DataFrame) -> DataFrame:
        """Read the Parquet files listed in the ``file`` column of ``files``."""
        spark = files.sparkSession
        schema = SCHEMAS[self.table]
        paths = [
            escape_glob(unquote(file)) for (file,) in files.select("file").collect()
        ]
        if not paths:
            return create_small_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(*paths)


READINGS = Source("readings", FLEET_LAYOUT.key, "received_at")
SCORED_CASES = Source("scored_cases", ("case_id",), "scored_at")


@dataclass(frozen=True)
class FileBatch:
    """The ``rows`` of one batch of files, and the list of previously processed files."""

    source: Source
    rows: DataFrame
    earlier_files: DataFrame | None

    def everything(self) -> DataFrame:
        """Return the rows of this batch and all earlier batches."""
        if self.earlier_files is None:
            return self.rows
        return self.source.read(self.earlier_files).unionByName(self.rows)

    def without_repeats(self, rows: DataFrame) -> DataFrame:
        """Deduplicate a subset of this batch's rows and drop those seen in earlier batches."""
        key = list(self.source.key)
        time_col = F.col(self.source.time)
        deduplicated = rows.dropDuplicates(key)
        if self.earlier_files is None:
            return deduplicated
        min_time = F.timestamp_micros(
            F.lit(rows.agg(F.min(F.unix_micros(time_col))).first()[0])
        )
        history = self.source.read(
            self.earlier_files.filter(F.col("latest") >= min_time)
        )
        return deduplicated.join(
            history.filter(time_col >= min_time).select(*key).distinct(),
            key,
            "left_anti",
        )


class FileBatchJob(StreamJob):
    """Base class for jobs that stream the files of ``source``, which must not be moved or deleted."""

    source: Source

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._files = KeyedTable(spark, f"{folder}/files", ["file"])

    @abstractmethod
    def take(self, file_batch: FileBatch, batch_id: int) -> None:
        """Update the job's output tables with one batch of files."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            F.col("_metadata.file_path").alias("file"), self.source.time
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("file").agg(F.max(self.source.time).alias("latest"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        earlier_files = self._files.read(before=batch_id)
        self.take(
            FileBatch(self.source, self.source.read(batch), earlier_files), batch_id
        )
        self._files.upsert(batch, batch_id)

    def run(self, data_dir: str) -> DataFrame:
        """Process the files that have arrived since the last run, and return all results so far."""
        self.catch_up(
            read_table_stream(self.spark, data_dir, self.source.table, at_once=True)
        )
        return self.result()
