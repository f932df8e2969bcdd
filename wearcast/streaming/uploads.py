"""Sync the latest contents of uploaded workbooks to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.layout import SENSORS
from wearcast.plans.inputs import resolve_output_dir
from wearcast.sources.outputs import DELETED, KeyedTable
from wearcast.sources.staging import stage
from wearcast.sources.workbooks import (
    UPLOAD_COLUMNS,
    DecodedSheets,
    get_latest_upload_per_path,
)
from wearcast.streaming.job import StreamJob, read_table_stream


class WorkbookSyncJob(StreamJob):
    """Upsert the readings from the latest accepted upload for each file path into ``rows``.

    Uploads may arrive out of order. Rejected uploads are only recorded in ``quarantine``.
    """

    result_schema = (
        "file_path string, seq bigint, workbook_id bigint, read_at timestamp, preset_1 int, "
        f"preset_2 int, {', '.join(f'{sensor} double' for sensor in SENSORS)}, fail boolean"
    )

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.current_uploads = KeyedTable(
            spark, f"{job_dir}/current_uploads", ["file_path"]
        )
        self.rows = KeyedTable(spark, f"{job_dir}/rows", ["file_path"])
        self.quarantine = KeyedTable(spark, f"{job_dir}/quarantine", ["workbook_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sheets = DecodedSheets.decode(batch_df)
        accepted_uploads_df = sheets.accepted().uploads().select(*UPLOAD_COLUMNS)
        current_uploads_df = self.current_uploads.read(before=batch_id)
        if current_uploads_df is None:
            new_uploads_df = get_latest_upload_per_path(accepted_uploads_df)
        else:
            latest_df = get_latest_upload_per_path(
                accepted_uploads_df.unionByName(current_uploads_df)
            )
            new_uploads_df = latest_df.join(
                current_uploads_df, "workbook_id", "left_anti"
            )
        new_uploads_df = stage(new_uploads_df)

        # Write a tombstone for each updated path so an empty upload still deletes the old rows.
        tombstones_df = new_uploads_df.select("file_path", F.lit(True).alias(DELETED))
        readings_df = (
            sheets.only(new_uploads_df).readings().withColumn(DELETED, F.lit(False))
        )
        self.rows.upsert(
            readings_df.unionByName(tombstones_df, allowMissingColumns=True), batch_id
        )
        self.quarantine.upsert(sheets.rejected(), batch_id)
        self.current_uploads.upsert(new_uploads_df, batch_id)

    def stored(self) -> DataFrame | None:
        return self.rows.read()


def stream_workbook_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new uploads incrementally and return the current rows for every uploaded file."""
    job = WorkbookSyncJob(
        spark, f"{resolve_output_dir(spark, output_dir)}/workbook_sync"
    )
    job.catch_up(read_table_stream(spark, data_dir, "workbooks"))
    return job.result()
