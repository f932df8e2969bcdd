"""The input tables. Each is a Parquet file or folder named ``<table>.parquet`` in a data folder."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearcast.errors import SchemaError
from wearcast.layout import SENSORS

_MEASUREMENT_COLUMNS_DDL = (
    "preset_1 int, preset_2 int, "
    + "".join(f"{sensor} double, " for sensor in SENSORS)
    + "fail boolean, note string"
)

SCHEMAS = {
    "readings": (
        f"asset_id bigint, seq bigint, read_at timestamp, received_at timestamp, {_MEASUREMENT_COLUMNS_DDL}"
    ),
    "reading_corrections": (
        "correction_id bigint, asset_id bigint, seq bigint, issued_at timestamp, "
        f"withdrawn boolean, read_at timestamp, {_MEASUREMENT_COLUMNS_DDL}"
    ),
    "workbooks": "workbook_id bigint, file_path string, uploaded_at timestamp, content binary",
    "scored_cases": (
        "case_id bigint, classifier_id bigint, asset_id bigint, scored_at timestamp, "
        "prob_pos double, target int"
    ),
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as stored, without deduplication."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_validated_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, raising SchemaError if a declared column is missing or has the wrong type."""
    df = read_table(spark, data_dir, table_name)
    mismatches = find_schema_mismatches(df, SCHEMAS[table_name])
    if mismatches:
        raise SchemaError(
            f"Table {table_name} does not match its schema: " + "; ".join(mismatches)
        )
    return df


def find_schema_mismatches(df: DataFrame, expected_schema: str) -> list[str]:
    """List missing columns and type mismatches against a schema. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = []
    for field in StructType.fromDDL(expected_schema):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            mismatches.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            mismatches.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return mismatches


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        list(records), schema=to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema)
