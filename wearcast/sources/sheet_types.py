"""Column type inference for spreadsheets without a declared schema."""

import re
from collections.abc import Container
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.layout import FEATURES, LABEL
from wearcast.sources import xlsx
from wearcast.sources.workbooks import (
    FAIL_HEADER,
    LOG_COLUMNS,
    PRESET_HEADERS,
    ROW_COLUMNS,
    SheetColumns,
    DecodedSheets,
    as_boolean,
    as_instant,
    as_number,
)

# Headers with a predefined role, which are never treated as sensors.
ROLE_HEADERS = (*PRESET_HEADERS, FAIL_HEADER)

# Names reserved for the columns added by training and scoring.
_DERIVED_NAMES = (
    *FEATURES,
    LABEL,
    "label",
    "split",
    "fold",
    "model_id",
    "probability",
    "pred",
)


def _as_any_text(cell: Column) -> Column:
    """Convert any cell to a string, so that mixed-type columns lose no values."""
    number, cell_type = cell["number"], cell["kind"]
    return F.coalesce(
        cell["text"],
        F.when(cell_type == xlsx.BOOLEAN, as_boolean(cell)).cast("string"),
        F.when(number == F.rint(number), number.try_cast("bigint")).cast("string"),
        number.cast("string"),
    )


_CELL_PARSERS = {
    "boolean": as_boolean,
    "timestamp": as_instant,
    "bigint": lambda cell: as_number(cell).try_cast("bigint"),
    "double": as_number,
    "string": _as_any_text,
    "empty": _as_any_text,
}


def infer_column_types(sheets: DecodedSheets) -> DataFrame:
    """Infer the type of each column with a text header, per workbook, from all of its cells.

    Empty and error cells count as missing. A column of integers is ``bigint`` only if it has no
    missing values. Every ``double`` column without a predefined role is treated as a sensor.
    """
    cell_type = F.col("cell.kind")
    number = F.col("cell.number")
    is_numeric = cell_type.isin(xlsx.NUMBER, xlsx.DATE)
    column_key = ["workbook_id", "_place"]
    type_counts_df = (
        sheets.rows()
        .select("workbook_id", F.posexplode("cells").alias("_place", "cell"))
        .groupBy(*column_key)
        .agg(
            F.count_if(cell_type != xlsx.ERROR).alias("n_values"),
            F.count_if(cell_type == xlsx.BOOLEAN).alias("_booleans"),
            F.count_if(cell_type == xlsx.DATE).alias("_dates"),
            F.count_if(is_numeric & (number == F.rint(number))).alias("_wholes"),
            F.count_if(is_numeric).alias("_numbers"),
        )
    )
    row_counts_df = sheets.records.groupBy("workbook_id").agg(
        (F.count("*") - 1).alias("_rows")
    )
    column_stats_df = (
        sheets.uploads()
        .join(row_counts_df, "workbook_id")
        .select(
            "workbook_id", "_rows", F.posexplode("headers").alias("_place", "header")
        )
        .filter("header IS NOT NULL")
        .join(type_counts_df, column_key, "left")
        .fillna(0)
        .withColumn("position", F.col("_place") + 1)
    )
    n_values = F.col("n_values")
    inferred_type = (
        F.when(n_values == 0, "empty")
        .when(n_values == F.col("_booleans"), "boolean")
        .when(n_values == F.col("_dates"), "timestamp")
        .when(F.col("_rows") == F.col("_wholes"), "bigint")
        .when(n_values == F.col("_numbers"), "double")
        .otherwise("string")
    )
    return column_stats_df.select(
        "workbook_id",
        "position",
        "header",
        "n_values",
        (F.col("_rows") - n_values).alias("n_missing"),
        inferred_type.alias("inferred_type"),
        ((inferred_type == "double") & ~F.col("header").isin(*ROLE_HEADERS)).alias(
            "is_sensor"
        ),
    )


def infer_columns(sheets: DecodedSheets) -> SheetColumns:
    """Infer a merged schema for ``DecodedSheets.readings`` covering all headers, without a limit.

    A header is typed as ``double`` if it is a sensor in any workbook. Otherwise it gets the type
    that accounts for most of its values, or string if it has none. For duplicate headers, the
    leftmost column is used.
    """
    leftmost = F.min_by(F.struct("inferred_type", "n_values"), "position").alias(
        "column"
    )
    value_type = F.col("column.inferred_type")
    preferred_type = F.max(F.struct(F.col("type") == "double", "size", "type"))["type"]
    header_types = (
        infer_column_types(sheets)
        .filter(~F.col("header").isin(*ROLE_HEADERS))
        .groupBy("workbook_id", "header")
        .agg(leftmost)
        .groupBy("header", value_type.alias("type"))
        .agg(F.sum("column.n_values").alias("size"))
        .groupBy("header")
        .agg(preferred_type)
        .collect()
    )
    columns = {header: LOG_COLUMNS[header] for header in ROLE_HEADERS}
    used_names = {
        *ROW_COLUMNS,
        *_DERIVED_NAMES,
        *(name for name, _ in columns.values()),
    }
    used_names |= {
        f"flag_{_normalise_header(header)}"
        for header, dtype in header_types
        if dtype == "double"
    }
    for header, dtype in sorted(header_types):
        used_names.add(name := make_unique_column_name(header, dtype, used_names))
        columns[header] = (name, _CELL_PARSERS[dtype])
    return columns


def make_unique_column_name(
    header: str, value_type: str, used_names: Container[str]
) -> str:
    """Normalise a header to a column name, appending its type and then a number on collision."""
    base_name = _normalise_header(header)
    numbered_names = (f"{base_name}_{value_type}_{suffix}" for suffix in count(2))
    candidates = chain([base_name, f"{base_name}_{value_type}"], numbered_names)
    return next(name for name in candidates if name not in used_names)


def _normalise_header(header: str) -> str:
    return re.sub(r"\W+", "_", header.lower()).strip("_") or "unnamed"
