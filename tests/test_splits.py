"""Holdout splits have exact sizes and are independent of row order and partitioning."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_pandas
from wearcast.operators.splits import split_at_random, with_folds
from wearcast.plans.preparation import holdout_split


def test_holdout_is_uniform_20_percent_sample_of_usable_readings(spark, medium_dir):
    actual = to_pandas(holdout_split(spark, medium_dir), "asset_id", "seq")
    usable = brute_force.load_history(medium_dir).query("usable").reset_index()
    is_test = actual["split"] == "test"

    assert_same_rows(actual.drop(columns="split"), usable[["asset_id", "seq", "label"]])
    assert is_test.sum() == math.ceil(len(usable) / 5)
    for column in ("asset_id", "label", "month"):
        group_stats = (
            is_test.groupby(usable[column]).agg(["size", "mean"]).query("size >= 200")
        )
        assert (
            (group_stats["mean"] - 0.2).abs() <= 2.5 / group_stats["size"] ** 0.5
        ).all()


def test_random_split_depends_on_seed_but_not_on_order_or_partitioning(spark):
    df = spark.range(501)
    split_df = split_at_random(df, ["id"])

    assert_same_rows(
        split_at_random(df.orderBy(F.desc("id")).repartition(5), ["id"]), split_df
    )
    assert not split_at_random(df, ["id"], seed=1).exceptAll(split_df).isEmpty()


@pytest.mark.parametrize(
    ("size", "share", "held_out"),
    [(1, 0.2, 1), (15, 0.2, 3), (100, 0.07, 7), (9, 0, 0), (9, 1, 9)],
)
def test_holdout_size_rounds_up_without_float_error(spark, size, share, held_out):
    split_df = split_at_random(spark.range(size), ["id"], share)

    assert split_df.where("split = 'test'").count() == held_out


def test_folds_are_stratified_by_label_with_string_keys(spark):
    df = spark.range(30).selectExpr(
        "'m' || id % 4 AS machine", "id", "int(id < 7) AS label"
    )
    folds_df = with_folds(df, "label", ["machine", "id"], halvings=2)
    fold_sizes = (
        folds_df.groupBy("label", "fold").count().orderBy("label", "fold").collect()
    )

    assert [row["count"] for row in fold_sizes] == [6, 6, 6, 5, 2, 2, 2, 1]
