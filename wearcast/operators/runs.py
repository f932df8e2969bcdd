"""Runs of consecutive readings (gaps and islands) and row distances within a series.

All functions expect sliced, deduplicated readings. A run can span a whole series, so rows are
assigned to runs with a running minimum and no run is ever collected into one task. If a condition
uses only raw columns, pass the raw readings as ``source``; see ``Slicing.running``. Otherwise the
rows in the runs are staged, so select only the required columns first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.operators.lookups import join_null_safe
from wearcast.operators.slicing import (
    SLICE,
    Slicing,
    max_aggregate,
    min_aggregate,
    total,
)


def mark_run_ends(
    df: DataFrame,
    slicing: Slicing,
    ends_run: Column,
    row_filter: Column,
    source: DataFrame | None = None,
) -> DataFrame:
    """Return the rows matching ``row_filter``, with an ``ended_by`` column.

    ``ended_by`` is the first position at or after the row where ``ends_run`` is true.
    """
    run_end_agg = {"ended_by": min_aggregate(F.when(ends_run, F.col(slicing.order)))}
    if source is None:
        return slicing.running_where(df, run_end_agg, row_filter)
    return slicing.running(df, run_end_agg, source=source).filter(row_filter)


def summarise_runs(
    df: DataFrame,
    slicing: Slicing,
    condition: Column,
    *aggregates: Column,
    source: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each maximal run of consecutive rows matching ``condition`` into one row.

    Returns the series keys, ``start_seq``, ``end_seq``, ``n_readings``, the given aggregates, and
    ``ended_by``: the position of the row after the run, or null if the run ends the series.
    """
    in_run = condition.eqNullSafe(True)
    return (
        mark_run_ends(df, slicing, ~in_run, in_run, source)
        .groupBy(*slicing.keys, "ended_by")
        .agg(
            F.min(slicing.order).alias("start_seq"),
            F.max(slicing.order).alias("end_seq"),
            F.count("*").alias("n_readings"),
            *aggregates,
        )
    )


def with_distance_to_failure(
    df: DataFrame, slicing: Slicing, is_failure: Column
) -> DataFrame:
    """Add ``failure_seq``, ``steps_to_failure`` and ``steps_to_end``.

    Uses the first failure at or after each row. Steps are row counts, not position differences.
    """
    with_remaining = slicing.within_slices(df, {"_left": total(F.lit(1))})
    with_next_failure = slicing.within_slices(
        with_remaining,
        {
            "failure_seq": min_aggregate(F.when(is_failure, F.col(slicing.order))),
            "_left_at_failure": max_aggregate(F.when(is_failure, F.col("_left"))),
        },
    )
    if slicing.cuts is not None:
        with_next_failure = _propagate_across_slices(with_next_failure, slicing)
    return with_next_failure.withColumns(
        {
            "steps_to_failure": F.col("_left") - F.col("_left_at_failure"),
            "steps_to_end": F.col("_left") - 1,
        }
    ).drop("_left", "_left_at_failure")


def with_late_flag(
    df: DataFrame, slicing: Slicing, source: DataFrame | None = None
) -> DataFrame:
    """Add ``late``: whether a later reading of the same series was received strictly earlier."""
    with_earliest = slicing.running(
        df, {"_earliest": min_aggregate(F.col("received_at"))}, source=source
    )
    return with_earliest.withColumn("late", F.expr("_earliest < received_at")).drop(
        "_earliest"
    )


def _propagate_across_slices(df: DataFrame, slicing: Slicing) -> DataFrame:
    """Extend the per-slice remaining row counts and next failure to the rest of the series."""
    join_keys = [*slicing.keys, SLICE]
    n_later = F.coalesce("_n_later", F.lit(0))
    later_slices = slicing.across_slices.orderBy(F.desc(SLICE)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_at_failure = F.col("_left_at_failure") + n_later
    carry_df = (
        df.withColumn("_opens", slicing.opens_slice)
        .filter("_opens")
        .withColumn("_n_later", F.sum("_left").over(later_slices))
        .select(
            *join_keys,
            "_n_later",
            F.min("failure_seq").over(later_slices).alias("_later_seq"),
            F.max(remaining_at_failure).over(later_slices).alias("_later_left"),
        )
    )
    merged_cols = {
        "_left": F.col("_left") + n_later,
        "failure_seq": F.coalesce("failure_seq", "_later_seq"),
        "_left_at_failure": F.coalesce(remaining_at_failure, "_later_left"),
    }
    joined = join_null_safe(df, F.broadcast(carry_df), join_keys, "left")
    return joined.withColumns(merged_cols).drop("_n_later", "_later_seq", "_later_left")
