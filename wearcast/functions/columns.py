"""General helpers for column selection, typed literals and binary search."""

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
)


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def continuous_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of float and double columns not in ``exclude``, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
        and field.name not in exclude
    ]


def matching_columns(df: DataFrame, substring: str) -> list[str]:
    """Return the column names containing ``substring`` (case-sensitive), in schema order."""
    return [name for name in df.columns if substring in name]


def typed_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a typed array, map or struct literal. Unlike ``lit``, it is one node at any size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def summary_window(keys: Sequence[str], always_true: Column) -> WindowSpec:
    """Return a window over each group's few summary rows, such as one row per slice.

    Without keys, Spark warns about moving all data to a single partition, which is misleading for
    a summary of bounded size. Partitioning by an always-true condition suppresses the warning.
    """
    return Window.partitionBy(*keys) if keys else Window.partitionBy(always_true)


def count_leading_true(predicate: Callable[[Column], Column], limit: int) -> Column:
    """Count the integers from 1 to ``limit`` that satisfy ``predicate``, using binary search.

    ``predicate`` must be monotonic: once false or null, it must not be true for any larger integer.
    """

    def search_step(count: Column, stride: Column) -> Column:
        probe = count + stride
        return F.when((probe <= limit) & predicate(probe), probe).otherwise(count)

    strides = [1 << power for power in reversed(range(limit.bit_length()))]
    return F.aggregate(typed_literal(strides, "array<int>"), F.lit(0), search_step)


def with_leading_true_count(
    df: DataFrame, name: str, predicate: Callable[[Column], Column], limit: int
) -> DataFrame:
    """Add ``count_leading_true`` as a column, using one projection per step to enable codegen.

    ``predicate`` must not be true beyond ``limit``.
    """
    count = F.lit(0)
    for power in reversed(range(limit.bit_length())):
        stride = 1 << power
        df = df.withColumn(
            name, count + F.when(predicate(count + stride), stride).otherwise(0)
        )
        count = F.col(name)
    # The explode blocks predicate pushdown, which would double the filter expression at each step.
    return df.withColumn(name, F.explode(F.array(count)))


def estimate_row_bytes(
    schema: StructType, prefix: str = ""
) -> tuple[int, list[Column]]:
    """Estimate in-memory row size as fixed bytes plus expressions for variable-length fields."""
    fixed_bytes = 8 * (1 + len(schema))
    variable_sizes = []
    for field in schema:
        path = f"{prefix}`{field.name.replace('`', '``')}`"
        if isinstance(field.dataType, StructType):
            nested_bytes, nested_sizes = estimate_row_bytes(field.dataType, f"{path}.")
            fixed_bytes = fixed_bytes + nested_bytes
            variable_sizes = variable_sizes + nested_sizes
        elif isinstance(field.dataType, (ArrayType, MapType)):
            variable_sizes.append(8 * F.size(path) + F.octet_length(F.to_json(path)))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            variable_sizes.append(F.octet_length(path))
    return fixed_bytes, variable_sizes


def count_at_or_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the integer bounds less than or equal to ``value``. ``bounds`` must be sorted."""
    bounds_array = typed_literal(list(bounds), "array<bigint>")
    return count_leading_true(
        lambda pos: F.get(bounds_array, pos - 1) <= value, len(bounds)
    )
