"""Lookup joins that add statistics and attributes to rows, handling large tables and key skew."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearcast.functions.columns import typed_literal, estimate_row_bytes
from wearcast.settings import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    SHUFFLE_PARTITIONS,
)
from wearcast.sources.staging import stage_with_metrics


class Lookup(Protocol):
    """A source of values used to enrich a DataFrame."""

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add the lookup columns, with nulls for unmatched rows."""


@dataclass(frozen=True)
class Constants:
    """Values shared by all rows, added to the query plan as literals without a join."""

    values: Mapping[str, object]
    schema: StructType | str

    @classmethod
    def of(cls, df: DataFrame) -> "Constants":
        """Create constants from a DataFrame with at most one row; all are null if it is empty."""
        json_rows = df.select(F.to_json(F.struct("*"))).collect()
        values = json.loads(json_rows[0][0]) if json_rows else {}
        return cls(dict.fromkeys(df.columns) | values, df.schema)

    def attach(self, rows: DataFrame) -> DataFrame:
        record = typed_literal(dict(self.values), self.schema)
        return rows.withColumns({name: record[name] for name in self.values})


@dataclass(frozen=True)
class KeyedLookup:
    """A lookup table with one row, or a small fixed number, per key. Null keys never match.

    Attributes:
        table: the lookup data; should be cheap to compute, such as a plain scan.
        keys: the join key columns.
        max_rows: a guaranteed upper bound on the table's row count.
        varying_bytes: the total size of its strings and arrays; computed on demand if omitted.
    """

    table: DataFrame
    keys: Sequence[str]
    max_rows: int
    varying_bytes: int | None = None

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "KeyedLookup":
        """Create a lookup, running an aggregation to measure its size."""
        return cls(
            table, keys, *table.agg(F.count("*"), _variable_width_bytes(table)).first()
        )

    def union(self, other: "KeyedLookup") -> "KeyedLookup":
        """Return the union of two lookups, whose keys must be disjoint."""
        table = self.table.unionByName(other.table)
        return KeyedLookup(table, self.keys, self.max_rows + other.max_rows)

    @cached_property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast row and byte limits."""
        spark = self.table.sparkSession
        varying_bytes = self.varying_bytes
        if self.max_rows > MAX_BROADCAST_ROWS.get(spark):
            return False
        fixed_bytes, size_exprs = estimate_row_bytes(self.table.schema)
        if varying_bytes is None:
            varying_bytes = (
                self.table.agg(_variable_width_bytes(self.table)).first()[0]
                if size_exprs
                else 0
            )
        return self.max_rows * fixed_bytes + varying_bytes <= MAX_BROADCAST_BYTES.get(
            spark
        )

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup to ``rows``, using a broadcast join if the table is small enough.

        Otherwise, hot keys use a broadcast join and the remaining rows use a shuffle join, which
        requires reading ``rows`` more than once.
        """
        keys = list(self.keys)
        if self.is_small:
            return rows.join(F.broadcast(self.table), keys, how)
        hot_keys = _find_hot_keys(rows, keys)
        if hot_keys is None:
            return rows.join(self.table, keys, how)
        hot_lookup = F.broadcast(self.table.join(hot_keys, keys, "left_semi"))
        hot_rows = join_null_safe(rows, hot_keys, keys, "left_semi").join(
            hot_lookup, keys, how
        )
        other_rows = join_null_safe(rows, hot_keys, keys, "left_anti").join(
            self.table, keys, how
        )
        return hot_rows.unionByName(other_rows)


def stage_lookup(statistics: DataFrame, keys: Sequence[str]) -> Constants | KeyedLookup:
    """Materialise an aggregate grouped by ``keys`` as a reusable lookup."""
    if not keys:
        return Constants.of(statistics)
    table, *size_metrics = stage_with_metrics(
        statistics, _variable_width_bytes(statistics)
    )
    return KeyedLookup(table, keys, *size_metrics)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    aliases = {key: f"_other_{index}" for index, key in enumerate(keys)}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _variable_width_bytes(table: DataFrame) -> Column:
    zero_agg = F.count(F.lit(None))
    return sum(
        (
            F.coalesce(F.sum(size), F.lit(0))
            for size in estimate_row_bytes(table.schema)[1]
        ),
        zero_agg,
    )


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the keys with more rows than an average shuffle partition, or None if there are none.

    There are always fewer hot keys than shuffle partitions.
    """
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    sizes, n_keys, n_rows, max_size = stage_with_metrics(
        key_counts, F.sum("_rows"), F.max("_rows")
    )
    rows_per_partition = (n_rows or 0) / SHUFFLE_PARTITIONS.get(rows.sparkSession)
    if not n_keys or max_size <= rows_per_partition:
        return None
    return F.broadcast(sizes.filter(F.col("_rows") > rows_per_partition).select(*keys))
