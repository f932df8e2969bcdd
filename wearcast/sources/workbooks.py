"""Spreadsheet ingestion. Files are decoded once, in parallel, and then typed by Spark."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.columns import typed_literal
from wearcast.functions.dates import from_date_serial
from wearcast.functions.rowwise import count_true
from wearcast.layout import SENSORS
from wearcast.operators.lookups import stage_lookup
from wearcast.settings import SHUFFLE_PARTITIONS
from wearcast.sources import xlsx
from wearcast.sources.staging import stage

UPLOAD_COLUMNS = ("workbook_id", "file_path", "uploaded_at")
ROW_COLUMNS = ("workbook_id", "seq", "file_path")

ACCEPTED = "accepted"
BAD_HEADER = "bad_header"
UNREADABLE = "unreadable"

# Machine log headers that differ from their output column names.
PRESET_HEADERS = {"Preset_1": "preset_1", "Preset_2": "preset_2"}
FAIL_HEADER = "Fail"


def read_workbook_files(
    spark: SparkSession, folder: str, pattern: str = "*.xlsx"
) -> DataFrame:
    """Recursively read the spreadsheet files in a folder into a DataFrame of uploads.

    Spark skips zero-byte files, so they are not reported as rejected.
    """
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("workbook_id"),
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("uploaded_at"),
        "content",
    )


def as_number(cell: Column) -> Column:
    """Return a numeric cell's value regardless of its format. Numeric strings yield null."""
    return F.when(cell["kind"].isin(xlsx.NUMBER, xlsx.DATE), cell["number"])


def as_whole_number(cell: Column) -> Column:
    """Parse a numeric cell as an integer if it has no fractional part."""
    number = as_number(cell)
    return F.when(number == F.rint(number), number.try_cast("int"))


def as_instant(cell: Column) -> Column:
    """Convert a numeric cell from a date serial to a UTC timestamp."""
    return from_date_serial(as_number(cell))


def as_boolean(cell: Column) -> Column:
    """Parse a boolean cell, or a numeric 0 or 1, as a boolean."""
    return F.when(cell["number"] == 1, True).when(cell["number"] == 0, False)


def as_text(cell: Column) -> Column:
    """Return a text cell's value unchanged."""
    return F.when(cell["kind"] == xlsx.TEXT, cell["text"])


# Maps each header to be read to its output column name and cell parser.
SheetColumns = Mapping[str, tuple[str, Callable[[Column], Column]]]

# The declared schema of a fleet machine's log.
LOG_COLUMNS: SheetColumns = {
    "read_at": ("read_at", as_instant),
    **{header: (name, as_whole_number) for header, name in PRESET_HEADERS.items()},
    **{sensor: (sensor, as_number) for sensor in SENSORS},
    FAIL_HEADER: ("fail", as_boolean),
    "note": ("note", as_text),
}


def get_cell_by_header(header: str, columns: SheetColumns = LOG_COLUMNS) -> Column:
    """Return the cell in the leftmost column with exactly this header, or null if there is none."""
    return F.expr(f"get(cells, places[{list(columns).index(header)}])")


def get_latest_upload_per_path(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload for each path, breaking ties by the highest ``workbook_id``."""
    latest = F.max(F.struct("uploaded_at", "workbook_id")).alias("newest")
    return uploads_df.groupBy("file_path").agg(latest).select("file_path", "newest.*")


@dataclass(frozen=True)
class DecodedSheets:
    """The decoded first worksheets of a set of uploads.

    ``records`` has one record with ``seq`` 0 per upload, plus one per non-empty sheet row below
    the headers, where ``seq`` is the row number minus 1.
    """

    records: DataFrame

    @classmethod
    def decode(cls, uploads_df: DataFrame) -> DecodedSheets:
        """Deduplicate and decode uploads. Unreadable files are flagged without failing the job."""
        n_partitions = SHUFFLE_PARTITIONS.get(uploads_df.sparkSession)
        schema = f"workbook_id bigint, file_path string, uploaded_at timestamp, {xlsx.SHEET_SCHEMA}"
        # Zipped files are expensive to decode relative to their size, so repartition explicitly.
        repartitioned_df = uploads_df.select(*UPLOAD_COLUMNS, "content").repartition(
            n_partitions, "workbook_id"
        )
        preset_indices = (
            F.col("places")[list(LOG_COLUMNS).index(name)] for name in PRESET_HEADERS
        )
        has_presets = F.least(*preset_indices) >= 0
        status = (
            F.when(F.col("problem").isNotNull(), UNREADABLE)
            .when(has_presets, ACCEPTED)
            .otherwise(BAD_HEADER)
        )
        decode = partial(xlsx.decode_uploads, list(LOG_COLUMNS))
        decoded_df = repartitioned_df.dropDuplicates(["workbook_id"]).mapInArrow(
            decode, schema
        )
        return cls(stage(decoded_df.withColumn("status", status)))

    def uploads(self) -> DataFrame:
        """Return one row per upload, with its ``status``, any ``problem`` and its ``headers``."""
        return self.records.filter("seq = 0").drop("seq", "cells", "places")

    def rejected(self) -> DataFrame:
        """Return the uploads that are not valid machine logs, with the rejection reason."""
        return self.uploads().filter(F.col("status") != ACCEPTED)

    def accepted(self) -> DecodedSheets:
        """Filter to readable uploads that have both preset headers."""
        return DecodedSheets(self.records.filter(F.col("status") == ACCEPTED))

    def current(self) -> DecodedSheets:
        """Keep the latest accepted upload per path; a rejected upload never supersedes it."""
        accepted = self.accepted()
        return accepted.only(get_latest_upload_per_path(accepted.uploads()))

    def only(self, uploads_df: DataFrame) -> DecodedSheets:
        """Filter to uploads whose ``workbook_id`` appears in ``uploads_df``."""
        return DecodedSheets(
            self.records.join(
                uploads_df.select("workbook_id"), "workbook_id", "left_semi"
            )
        )

    def rows(self) -> DataFrame:
        """Return the sheet rows with their raw ``cells``."""
        return self.records.filter("seq > 0")

    def readings(self, *carry: str, columns: SheetColumns = LOG_COLUMNS) -> DataFrame:
        """Parse sheet rows into typed columns. Missing or wrongly typed cells become null."""
        rows_df = self.rows()
        if columns is not LOG_COLUMNS:
            requested_headers = typed_literal(list(columns), "array<string>")
            indices = F.transform(
                requested_headers, lambda name: F.array_position("headers", name) - 1
            )
            indices_df = self.uploads().select(
                "workbook_id", indices.cast("array<int>").alias("places")
            )
            rows_df = stage_lookup(indices_df, ["workbook_id"]).attach(
                rows_df.drop("places")
            )
        cells = {
            f"_cell_{index}": get_cell_by_header(name, columns)
            for index, name in enumerate(columns)
        }
        parsers = zip(cells, columns.values())
        typed_cols = (parse(F.col(cell)).alias(name) for cell, (name, parse) in parsers)
        return rows_df.withColumns(cells).select(*ROW_COLUMNS, *typed_cols, *carry)

    def audit(self) -> DataFrame:
        """Return each upload's status, with row, sensor and bad sensor cell counts if accepted."""
        invalid_types = (xlsx.TEXT, xlsx.BOOLEAN, xlsx.ERROR)
        n_bad_cells = count_true(
            [
                get_cell_by_header(sensor)["kind"].isin(*invalid_types)
                for sensor in SENSORS
            ]
        )
        counts = {
            "n_rows": F.count_if(F.col("seq") > 0),
            "n_sensors": F.max(
                F.size(F.array_intersect(F.lit(list(SENSORS)), "headers"))
            ),
            "n_bad_cells": F.sum(n_bad_cells),
        }
        is_accepted = F.col("status") == ACCEPTED
        audit_df = self.records.groupBy("workbook_id", "file_path", "status").agg(
            *(F.when(is_accepted, count).alias(name) for name, count in counts.items())
        )
        current_df = get_latest_upload_per_path(self.accepted().uploads())
        current_flags_df = current_df.select(
            "workbook_id", F.lit(True).alias("is_current")
        )
        return audit_df.join(current_flags_df, "workbook_id", "left").fillna(
            {"is_current": False}
        )
