"""Range-partitioning groups into slices preserves results and bounds task size."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from wearcast.operators.slicing import (
    SLICE,
    Slicing,
    max_aggregate,
    min_aggregate,
    total,
)

SPACINGS = {
    "dense": lambda i: i,
    "bursts": lambda i: i + 10**14 * (i // 50),
    "geometric": lambda i: i + int(1.07**i) - 2**62,
}


def series(spark, spacing, n_duplicates=0):
    rng = random.Random(1)
    row_counts = {"busy": 600, "short": 3, None: 90}
    rows = [
        (machine, spacing(i), rng.randrange(50))
        for machine, n_rows in row_counts.items()
        for i in range(n_rows)
    ]
    rows += rng.sample(rows, 5) + [rows[300]] * n_duplicates
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "machine string, seq bigint, value bigint")


def neighbours(rows, window):
    return rows.withColumns(
        {
            "back": F.lag("value", 4).over(window),
            "ahead": F.lead("value", 2).over(window),
        }
    )


@pytest.mark.parametrize("copies", [0, 400])
@pytest.mark.parametrize("spacing", SPACINGS)
def test_windows_span_slice_boundaries(spark, tight_limits, spacing, copies):
    df = series(spark, SPACINGS[spacing], copies)
    slicing = Slicing.plan(df, ["machine"], "seq", before=4, after=2)

    assert slicing.cuts.most > 20
    assert slicing.crowded == bool(copies)
    expected = neighbours(df.distinct(), Window.partitionBy("machine").orderBy("seq"))
    assert_same_rows(slicing.windowed(df, neighbours).drop(SLICE), expected)


@pytest.mark.parametrize(
    "order", ["id * id", "sqrt(id)", "timestamp_micros(id * id * 999983)"]
)
def test_windows_span_sampled_boundaries_without_partition_keys(spark, order):
    df = spark.range(30_000).selectExpr(f"{order} AS seq", "hash(id) % 100 AS value")
    slicing = Slicing.plan(df, [], "seq", before=4, after=2)

    assert slicing.cuts.most > 20
    expected = neighbours(df, Window.orderBy("seq"))
    assert_same_rows(slicing.windowed(df, neighbours).drop(SLICE), expected)


def test_running_aggregates_span_slice_boundaries(spark, tight_limits):
    df = series(spark, SPACINGS["bursts"])
    value = F.col("value")
    seq_if_zero = F.when(F.col("value") == 0, F.col("seq"))
    slicing = Slicing.plan(df, ["machine"], "seq")
    actual = slicing.running(
        slicing.windowed(df),
        onward={"left": total(value), "next_zero": min_aggregate(seq_if_zero)},
        overall={"all": total(value), "last_zero": max_aggregate(seq_if_zero)},
    )

    group_window = Window.partitionBy("machine")
    following_window = group_window.orderBy(F.desc("seq"))
    expected = df.distinct().withColumns(
        {
            "left": F.sum(value).over(following_window),
            "next_zero": F.min(seq_if_zero).over(following_window),
            "all": F.sum(value).over(group_window),
            "last_zero": F.max(seq_if_zero).over(group_window),
        }
    )
    assert_same_rows(actual.drop(SLICE), expected)


@pytest.mark.parametrize("wanted", ["value < 5", "nullif(value, 1) < 3", "false"])
def test_running_where_aggregates_over_unfiltered_rows(spark, tight_limits, wanted):
    df = series(spark, SPACINGS["bursts"])
    value = F.col("value")
    aggs = {
        "left": total(value),
        "next_zero": min_aggregate(F.when(value == 0, F.col("seq"))),
    }
    slicing = Slicing.plan(df, ["machine"], "seq")
    actual = slicing.running_where(slicing.windowed(df), aggs, F.expr(wanted))

    following_window = Window.partitionBy("machine").orderBy(F.desc("seq"))
    agg_exprs = {
        name: agg.aggregate(agg.value).over(following_window)
        for name, agg in aggs.items()
    }
    assert_same_rows(
        actual.drop(SLICE), df.distinct().withColumns(agg_exprs).filter(wanted)
    )


def test_skewed_key_is_spread_evenly_across_slices(spark):
    machine_expr = "if(id % 3 = 0, -1, id % 999) AS machine"
    df = spark.range(300_000).selectExpr(machine_expr, "id * id AS seq")
    slicing = Slicing.plan(df, ["machine"], "seq")
    slice_sizes_df = slicing.assign(df).groupBy("machine", SLICE).count()

    assert slice_sizes_df.agg(F.max("count")).first()[0] < 300_000 / 32
    assert slice_sizes_df.filter(f"machine >= 0 AND {SLICE} > 0").isEmpty()
