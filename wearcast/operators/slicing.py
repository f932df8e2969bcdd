"""Skew-resistant window operations for groups of any size.

A window partitioned by machine sends all rows of the busiest machine to one task. This module
range-partitions large groups into roughly equal slices, and partitions windows by group and slice:

* ``windowed`` replicates rows near a boundary into the adjacent slice, so that lags, leads and
  rolling frames give the same results as on the unsplit group;
* ``running`` merges the running aggregates within a slice with the totals of the other slices.

    series    a b c d e f g h i j k l        (frame: two rows preceding, one following)
    slice 1   a b c d(e)
    slice 2      (c d)e f g h(i)             overlap rows, in brackets, are dropped afterwards
    slice 3              (g h)i j k l

Both shuffle the rows once. Slice boundaries come from a sample of bounded size. They affect only
the partitioning: every row is processed, and results do not depend on them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearcast.functions.columns import (
    typed_literal,
    summary_window,
    with_leading_true_count,
)
from wearcast.operators.lookups import join_null_safe
from wearcast.settings import MIN_SLICE_ROWS, SHUFFLE_PARTITIONS, task_count
from wearcast.sources.staging import stage

# One-based slice number within a group. Unsplit groups use slice 0.
SLICE = "_slice"

# Slices are hash-partitioned, so each partition needs several for the load to be balanced.
SLICES_PER_PARTITION = 8

# Together these cap the sample at about two million positions, regardless of table size.
MAX_SLICES = 32_768
BOUNDARY_SAMPLES_PER_SLICE = 64

_FIRST_CUT = "_first_cut"
_CUT_COUNT = "_cut_count"
_HOME = "_home"


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged across slices."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Return a mergeable sum. ``value`` must not be null."""
    return MergeableAggregate(
        value, F.sum, lambda partial, carry: partial + F.coalesce(carry, F.lit(0))
    )


def min_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable minimum that ignores nulls."""
    return MergeableAggregate(value, F.min, F.least)


def max_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum that ignores nulls."""
    return MergeableAggregate(value, F.max, F.greatest)


@dataclass(frozen=True)
class SliceBoundaries:
    """The slice boundaries of all split groups, at most about ``MAX_SLICES`` in total.

    Attributes:
        groups: for each split group, its offset into the arrays and its boundary count.
        most: the maximum number of boundaries in any group.
        at: for each boundary, the position of the first row after it.
        lend_from: rows from this position up to the boundary are replicated to the next slice.
        lend_until: rows from the boundary to this position are replicated to the previous slice.
    """

    groups: DataFrame
    most: int
    at: Column
    lend_from: Column
    lend_until: Column


@dataclass(frozen=True)
class Slicing:
    """A plan for splitting a table's groups into slices. Create one with ``Slicing.plan``.

    Attributes:
        keys: the grouping columns; empty if the table is a single group.
        order: the non-null numeric or timestamp column that gives a row's position in its group.
        cuts: the slice boundaries, or None if no group needs splitting.
        crowded: whether duplicate positions skew the data so much that rows must be
            pre-aggregated before they are shuffled to their slices.
        n_tasks: the number of partitions to spread the slices over; 1 lets Spark decide.
    """

    keys: tuple[str, ...]
    order: str
    cuts: SliceBoundaries | None = None
    crowded: bool = False
    n_tasks: int = 1

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_col: str,
        *,
        before: int = 0,
        after: int = 0,
        n_rows: int | None = None,
    ) -> Slicing:
        """Choose slice boundaries for ``df``, reading only its key and order columns.

        ``before`` and ``after`` are the maximum lookback and lookahead, in rows, available in
        ``windowed``. Pass ``n_rows`` to avoid counting ``df``.
        """
        spark, keys = df.sparkSession, tuple(keys)
        n_rows = df.count() if n_rows is None else n_rows
        n_tasks = task_count(spark, n_rows)
        n_partitions = max(SHUFFLE_PARTITIONS.get(spark), n_tasks)
        n_slices = min(SLICES_PER_PARTITION * n_partitions, MAX_SLICES)
        slice_size = max(
            n_rows // n_slices, MIN_SLICE_ROWS.get(spark), before + after, 1
        )
        if n_rows <= slice_size:
            return cls(keys, order_col)

        profile_df = _profile_groups(df, keys, order_col, slice_size, before, after)
        profile_table = profile_df.toArrow()
        is_skewed = any(profile_table["_crowded"].to_pylist())
        return cls(
            keys,
            order_col,
            _collect_slice_boundaries(profile_df, profile_table, keys),
            is_skewed,
            n_tasks,
        )

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by group and slice, ordered by position."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(self.order)

    @property
    def across_slices(self) -> WindowSpec:
        """A window over all slices of a group, for a DataFrame with one row per slice."""
        return summary_window(self.keys, F.col(SLICE) >= 0)

    @property
    def opens_slice(self) -> Column:
        """Whether a row starts a slice of a split group, so its ``onward`` aggregates cover it."""
        return (F.col(SLICE) > 0) & F.lead(self.order).over(
            self._in_slice(F.desc)
        ).isNull()

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the slice column."""
        return self._locate(df).drop(_FIRST_CUT, _CUT_COUNT)

    def deal(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Repartition by slice to bound task size. ``extra_keys`` subdivide each slice."""
        partition_args = [self.n_tasks] if self.n_tasks > 1 else []
        return df.repartition(*partition_args, *self.keys, SLICE, *extra_keys)

    def tally(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate sliced rows by position, in a single shuffle unless the data is skewed.

        The aggregates must also work on their own output, like a sum aliased to its input name.
        """
        group_cols = [*self.keys, SLICE, self.order]
        if self.crowded:
            df = self.deal(df.withColumn("_origin", F.spark_partition_id()), "_origin")
            df = df.groupBy(*group_cols, "_origin").agg(*aggregates)
        return self.deal(df).groupBy(*group_cols).agg(*aggregates)

    def windowed(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, WindowSpec], DataFrame] | None = None,
        merge: Sequence[Column] = (),
    ) -> DataFrame:
        """Slice the rows, deduplicate by position, and apply ``transform`` to add window columns.

        ``df`` must contain every position the plan was built from. Rows at the same position are
        combined with the ``merge`` aggregates; if there are none, one of the duplicates is kept.
        """
        if merge:
            df = self.tally(self._overlap(df), F.first(_HOME).alias(_HOME), *merge)
        elif self.crowded:
            df = self.deal(self._overlap(df.dropDuplicates([*self.keys, self.order])))
        else:
            is_duplicate = (
                F.lag(self.order).over(self.window).eqNullSafe(F.col(self.order))
            )
            df = self.deal(self._overlap(df))
            df = df.withColumn("_copy", is_duplicate).filter("NOT _copy").drop("_copy")
        if transform is not None:
            df = transform(df, self.window)
        return df.filter(f"{SLICE} = {_HOME}").drop(_HOME)

    def running(
        self,
        df: DataFrame,
        onward: Mapping[str, MergeableAggregate] | None = None,
        overall: Mapping[str, MergeableAggregate] | None = None,
        source: DataFrame | None = None,
        *,
        backward: bool = False,
    ) -> DataFrame:
        """Add running and whole-group aggregates to sliced rows with distinct positions.

        Args:
            onward: aggregates over the current and all following rows; with ``backward``, over the
                current and all preceding rows.
            overall: aggregates over the whole group.
            source: the input before slicing, provided the aggregates give the same totals on it.
                Computing the per-slice totals then takes a scan instead of a second shuffle.
        """
        onward, overall = onward or {}, overall or {}
        direction = F.asc if backward else F.desc
        partial_df = self.within_slices(df, onward, overall, backward=backward)
        if self.cuts is None:
            return partial_df

        sliced_df = df if source is None else self.assign(source)
        carry_df = self._carry(sliced_df, onward, overall, direction(SLICE))
        return self._merge(partial_df, carry_df, onward, overall)

    def running_where(
        self,
        df: DataFrame,
        onward: Mapping[str, MergeableAggregate],
        row_filter: Column,
    ) -> DataFrame:
        """Like ``running`` followed by a selective filter, but evaluate ``df`` only once.

        Matching rows are staged with the per-slice totals, so pass only the columns needed later.
        """
        result_df = self.within_slices(df.withColumn("_wanted", row_filter), onward)
        if self.cuts is not None:
            result_df = stage(
                result_df.withColumn("_opens", self.opens_slice).filter(
                    "_wanted OR _opens"
                )
            )
            totals = {
                name: agg._replace(value=F.col(name)) for name, agg in onward.items()
            }
            carry_df = self._carry(
                result_df.filter("_opens"), totals, {}, F.desc(SLICE)
            )
            result_df = self._merge(result_df.drop("_opens"), carry_df, onward, {})
        return result_df.filter("_wanted").drop("_wanted")

    def within_slices(
        self,
        df: DataFrame,
        onward: Mapping[str, MergeableAggregate],
        overall: Mapping[str, MergeableAggregate] | None = None,
        *,
        backward: bool = False,
    ) -> DataFrame:
        """Like ``running``, but aggregate only within each row's slice."""
        overall = overall or {}
        slice_window = self._in_slice(F.asc if backward else F.desc)
        running_frame = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_frame = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                name: agg.aggregate(agg.value).over(running_frame)
                for name, agg in onward.items()
            }
            | {
                name: agg.aggregate(agg.value).over(full_frame)
                for name, agg in overall.items()
            }
        )

    def _in_slice(self, direction: Callable[[str], Column]) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE).orderBy(direction(self.order))

    def _merge(
        self,
        partial_df: DataFrame,
        carry_df: DataFrame,
        onward: Mapping[str, MergeableAggregate],
        overall: Mapping[str, MergeableAggregate],
    ) -> DataFrame:
        """Merge each slice's partial aggregates with those carried over from other slices."""
        carry = F.col("_carried")
        merged_cols = {
            name: agg.merge(F.col(name), carry[name]) for name, agg in onward.items()
        }
        merged_cols |= {name: F.coalesce(carry[name], name) for name in overall}
        joined = join_null_safe(
            partial_df, F.broadcast(carry_df), [*self.keys, SLICE], "left"
        )
        return joined.withColumns(merged_cols).drop("_carried")

    def _carry(
        self,
        df: DataFrame,
        onward: Mapping[str, MergeableAggregate],
        overall: Mapping[str, MergeableAggregate],
        slice_order: Column,
    ) -> DataFrame:
        """Return one row of carry-over aggregates for each slice of a split group.

        ``onward`` covers the slices that precede it in ``slice_order``; ``overall`` covers all.
        """
        aggregates = {**onward, **overall}
        all_slices = self.across_slices
        preceding = all_slices.orderBy(slice_order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_cols = (
            agg.aggregate(F.col(name))
            .over(preceding if name in onward else all_slices)
            .alias(name)
            for name, agg in aggregates.items()
        )
        return (
            df.filter(f"{SLICE} > 0")
            .groupBy(*self.keys, SLICE)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .select(*self.keys, SLICE, F.struct(*carry_cols).alias("_carried"))
        )

    def _locate(self, df: DataFrame) -> DataFrame:
        """Find each row's slice by binary search over its group's boundaries."""
        boundaries = self.cuts
        if boundaries is None:
            return df.withColumn(SLICE, F.lit(0))
        if self.keys:
            df = join_null_safe(df, F.broadcast(boundaries.groups), self.keys, "left")
        else:
            df = df.withColumns(
                {_FIRST_CUT: F.lit(0), _CUT_COUNT: F.lit(boundaries.most)}
            )
        offset = F.col(_FIRST_CUT)
        count = F.col(_CUT_COUNT)
        indexed_df = with_leading_true_count(
            df,
            SLICE,
            lambda i: (i <= count)
            & (F.get(boundaries.at, offset + i - 1) <= F.col(self.order)),
            boundaries.most,
        )
        return indexed_df.withColumn(
            SLICE, F.when(count > 0, F.col(SLICE) + 1).otherwise(0)
        )

    def _overlap(self, df: DataFrame) -> DataFrame:
        """Assign each row a primary slice; replicate rows near a boundary to the adjacent slice."""
        df = self._locate(df).withColumnRenamed(SLICE, _HOME)
        slice_id = F.col(_HOME)
        position = F.col(self.order)
        if self.cuts is None:
            return df.withColumn(SLICE, slice_id)
        next_boundary = F.col(_FIRST_CUT) + slice_id - 1
        overlaps_next = (slice_id <= F.col(_CUT_COUNT)) & (
            position >= F.get(self.cuts.lend_from, next_boundary)
        )
        overlaps_prev = (slice_id > 1) & (
            position <= F.get(self.cuts.lend_until, next_boundary - 1)
        )
        target_slices = (
            F.when(overlaps_next, F.array(slice_id, slice_id + 1))
            .when(overlaps_prev, F.array(slice_id, slice_id - 1))
            .otherwise(F.array(slice_id))
        )
        return df.withColumn(SLICE, F.explode(target_slices)).drop(
            _FIRST_CUT, _CUT_COUNT
        )


def deduplicate_positions(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Keep one row per group and position.

    Map-side deduplication holds a whole input split in memory, so a large table is repartitioned
    first to bound task size. Tables heavily skewed by duplicates are still deduplicated map-side.
    """
    n_rows = df.count()
    n_tasks = task_count(df.sparkSession, n_rows)
    if n_tasks > 1 and not Slicing.plan(df, keys, order_col, n_rows=n_rows).crowded:
        df = df.repartition(n_tasks, *keys, order_col)
    return df.dropDuplicates([*keys, order_col])


def _profile_groups(
    df: DataFrame,
    keys: tuple[str, ...],
    order_col: str,
    slice_size: int,
    before: int,
    after: int,
) -> DataFrame:
    """Return the groups that need splitting or are skewed by duplicates, with their boundaries.

    Two samples are taken at the same rate. Boundary candidates are sampled by hashing the position,
    so duplicates do not bias them, and boundaries are picked from them at a fixed stride. Each
    candidate is an actual row, so the range from the n-th candidate before a boundary covers at
    least the n preceding rows. The second sample is a random sample of rows, used to detect groups
    where many rows share few positions.
    """
    stride = max(min(BOUNDARY_SAMPLES_PER_SLICE, slice_size), before + after)
    sample_rate = stride / slice_size
    position = F.col(order_col)
    sample_df = df.select(
        *keys,
        F.when(
            F.xxhash64(*keys, order_col) / 2.0**64 + 0.5 <= sample_rate, position
        ).alias("_landmark"),
        F.when(F.rand(0) <= sample_rate, position).alias("_drawn"),
    ).dropna("all", subset=["_landmark", "_drawn"])
    group_stats = sample_df.groupBy(*keys).agg(
        F.sort_array(F.collect_set("_landmark")).alias("_landmarks"),
        F.count("_drawn").alias("_draws"),
        F.size(F.collect_set("_drawn")).alias("_positions"),
    )

    candidates = F.col("_landmarks")
    n_sampled = F.col("_draws")
    n_boundaries = ((F.size(candidates) - max(stride // 2, after, 1)) / stride).cast(
        "int"
    )

    def get_boundary_positions(offset: int) -> Column:
        indices = F.sequence(F.lit(1), n_boundaries)
        return F.when(
            n_boundaries > 0,
            F.transform(indices, lambda i: candidates[i * stride + offset]),
        )

    is_skewed = (
        n_sampled > F.least(F.col("_positions"), 2 * F.size(candidates)) + stride
    )
    return group_stats.filter((n_boundaries > 0) | is_skewed).select(
        *keys,
        is_skewed.alias("_crowded"),
        get_boundary_positions(0).alias("_at"),
        get_boundary_positions(-before).alias("_lend_from"),
        get_boundary_positions(after - 1).alias("_lend_until"),
    )


def _collect_slice_boundaries(
    profile_df: DataFrame, profile_table: pa.Table, keys: tuple[str, ...]
) -> SliceBoundaries | None:
    """Flatten the boundaries of all groups into array literals for binary search."""
    profile_table = profile_table.filter(profile_table["_at"].is_valid())
    if profile_table.num_rows == 0:
        return None
    counts = [len(boundaries) for boundaries in profile_table["_at"]]
    index = {key: profile_table[key] for key in keys}
    index |= {_FIRST_CUT: list(accumulate(counts[:-1], initial=0)), _CUT_COUNT: counts}
    schema = StructType([profile_df.schema[key] for key in keys])
    schema.add(_FIRST_CUT, "integer").add(_CUT_COUNT, "integer")
    groups = profile_df.sparkSession.createDataFrame(pa.table(index), schema)

    def flatten_to_literal(name: str) -> Column:
        positions = [
            str(pos)
            for boundaries in profile_table[name].to_pylist()
            for pos in boundaries
        ]
        return typed_literal(positions, "array<string>").cast(
            dict(profile_df.dtypes)[name]
        )

    return SliceBoundaries(
        groups,
        max(counts),
        *map(flatten_to_literal, ("_at", "_lend_from", "_lend_until")),
    )
