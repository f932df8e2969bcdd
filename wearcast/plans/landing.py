"""Append-only landing table for spreadsheets of any schema, preserving every cell and its type.

Rows are stored sparsely, with one map column per value type, so a very wide upload adds no overhead
to the others. A catalog assigns a permanent column name to each (header, type) pair. A string in a
numeric column therefore adds a second column instead of widening the first to string, and schema
evolution never requires rewriting the files of earlier runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.dates import END_SERIAL
from wearcast.operators.lookups import stage_lookup
from wearcast.sources import xlsx
from wearcast.sources.outputs import AppendTable, VersionedTable
from wearcast.sources.sheet_types import make_unique_column_name
from wearcast.sources.staging import stage
from wearcast.sources.tables import create_small_dataframe
from wearcast.sources.workbooks import (
    UPLOAD_COLUMNS,
    DecodedSheets,
    as_boolean,
    as_instant,
)

_FIXED_COLUMNS = (*UPLOAD_COLUMNS, "seq")
_CATALOG_SCHEMA = "position int, name string, type string, label string"
_CELL_PARSERS = {
    "double": lambda cell: cell["number"],
    "timestamp": as_instant,
    "boolean": as_boolean,
    "string": lambda cell: cell["text"],
}


class LandingTable:
    """Stores the ingested rows, their column catalog and a log of processed uploads."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.rows = AppendTable(spark, f"{path}/rows")
        self.uploads = AppendTable(spark, f"{path}/uploads")
        self.catalog = VersionedTable(spark, f"{path}/columns")

    def read(self, column_names: Sequence[str] | None = None) -> DataFrame | None:
        """Read all rows with the given columns (default: all); null where an upload lacks one."""
        df = self.rows.read()
        if df is None:
            return None
        entries = {entry["name"]: entry for entry in self._columns()}
        selected_entries = (
            entries.values()
            if column_names is None
            else [entries[name] for name in column_names]
        )
        typed_cols = (
            F.col(f"{entry['type']}_cells")[entry["label"]].alias(entry["name"])
            for entry in selected_entries
        )
        return df.select(*_FIXED_COLUMNS, *typed_cols)

    def land(self, uploads: DataFrame) -> None:
        """Append the rows of uploads that have not been ingested yet."""
        # Rows are committed before the upload log, so an interrupted run can leave a batch unlogged.
        unlogged_batches = set(self.rows.batches()) - set(self.uploads.batches())
        for ingested_df in (
            self.uploads.read(),
            self.rows.read_batches(sorted(unlogged_batches)),
        ):
            if ingested_df is not None:
                uploads = uploads.join(
                    ingested_df.select("workbook_id").distinct(), "workbook_id", "anti"
                )
        sheets = DecodedSheets.decode(uploads)
        labels = sheets.uploads().select(
            "workbook_id", _column_labels().alias("labels")
        )
        labelled_df = stage_lookup(labels, ["workbook_id"]).attach(sheets.rows())
        annotated_df = labelled_df.withColumn("cells", _cells_with_metadata())
        staged_df = stage(
            annotated_df.select(*_FIXED_COLUMNS, *map(_cells_of_type, _CELL_PARSERS))
        )
        self._grow_catalog(staged_df)
        batch_id = max(self.rows.batches(), default=-1) + 1
        self.rows.append(staged_df, batch_id)
        self.uploads.append(sheets.uploads(), batch_id)

    def _columns(self) -> list[dict]:
        if self.catalog.version() is None:
            return []
        return self.catalog.read().toArrow().sort_by("position").to_pylist()

    def _grow_catalog(self, df: DataFrame) -> None:
        """Register new columns, most populated first so they take priority in name collisions."""
        columns = self._columns()
        existing_keys = {(entry["type"], entry["label"]) for entry in columns}
        used_names = {*_FIXED_COLUMNS, *(entry["name"] for entry in columns)}
        stack_args = (
            arg
            for value_type in _CELL_PARSERS
            for arg in (F.lit(value_type), F.map_keys(f"{value_type}_cells"))
        )
        cell_counts = (
            df.select(
                F.stack(F.lit(len(_CELL_PARSERS)), *stack_args).alias("type", "labels")
            )
            .select("type", F.explode("labels").alias("label"))
            .groupBy("type", "label")
            .count()
            .collect()
        )
        for value_type, label, _ in sorted(
            cell_counts, key=lambda row: (-row["count"], row.type, row.label)
        ):
            if (value_type, label) not in existing_keys:
                used_names.add(
                    name := make_unique_column_name(
                        label.partition(":")[2], value_type, used_names
                    )
                )
                columns.append(
                    {
                        "position": len(columns),
                        "name": name,
                        "type": value_type,
                        "label": label,
                    }
                )
        if len(columns) > len(existing_keys):
            self.catalog.replace(
                create_small_dataframe(self.spark, columns, _CATALOG_SCHEMA).coalesce(1)
            )


def _column_labels() -> Column:
    """Format each header as ``<occurrence>:<header>`` to disambiguate duplicates."""

    def build_label(header: Column, index: Column) -> Column:
        seen_headers = F.slice("headers", 1, index + 1)
        occurrence = F.size(seen_headers) - F.size(F.array_remove(seen_headers, header))
        return F.concat(occurrence.cast("string"), F.lit(":"), header)

    return F.transform("headers", build_label)


def _cells_with_metadata() -> Column:
    """Add ``type`` and ``label`` to each cell, labelling headerless cells by column number."""

    def annotate_cell(cell: Column, index: Column) -> Column:
        kind, number = cell["kind"], cell["number"]
        value_type = (
            F.when(number.isNull(), "string")
            .when(kind == xlsx.BOOLEAN, "boolean")
            .when((kind == xlsx.DATE) & number.between(0, END_SERIAL - 1), "timestamp")
            .otherwise("double")
        )
        label = F.coalesce(
            F.get("labels", index), F.format_string("0:column %d", index + 1)
        )
        return cell.withField("type", value_type).withField("label", label)

    return F.array_compact(F.transform("cells", annotate_cell))


def _cells_of_type(value_type: str) -> Column:
    matching_cells = F.filter("cells", lambda cell: cell["type"] == value_type)
    entries = F.transform(
        matching_cells,
        lambda cell: F.struct(cell["label"], _CELL_PARSERS[value_type](cell)),
    )
    return F.map_from_entries(entries).alias(f"{value_type}_cells")
