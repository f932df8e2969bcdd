"""Task count grows with the input while task size stays bounded."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, run_reference_sql
from wearcast.operators.evaluation import score_steps, summarise_scores
from wearcast.plans import model_checks
from wearcast.settings import MAX_TASK_ROWS, MIN_SLICE_ROWS


@pytest.mark.parametrize("n_tied", [0, 6000])
def test_score_aggregation_has_bounded_task_size(spark, limits, n_tied):
    scores_df = spark.range(6000 + n_tied).selectExpr(
        "least(id, 6000) / 6000D AS probability", "int(id % 3 = 0) AS target"
    )
    expected = score_steps(scores_df, []).drop("_slice")
    limits({MAX_TASK_ROWS: 400, MIN_SLICE_ROWS: 8})
    actual = score_steps(scores_df, [])

    partition_ids = actual.select("*", F.spark_partition_id().alias("task")).toPandas()[
        "task"
    ]
    assert partition_ids.value_counts().max() <= 1200
    assert_same_rows(actual.drop("_slice"), expected)


def test_model_comparison_has_bounded_task_size(
    spark, awkward_dir, limits, monkeypatch
):
    partition_sizes = []

    def spy_summarise_scores(df, *args):
        partition_sizes.extend(
            df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
        )
        return summarise_scores(df, *args)

    monkeypatch.setattr(model_checks, "summarise_scores", spy_summarise_scores)
    limits({MAX_TASK_ROWS: 100, MIN_SLICE_ROWS: 8})
    original_conf = spark.conf.getAll
    actual = model_checks.compare_models(spark, awkward_dir)

    assert max(partition_sizes) <= 100
    assert spark.conf.getAll == original_conf
    assert_same_rows(actual, run_reference_sql("compare_models", awkward_dir))


def test_summary_prunes_columns_before_shuffle_and_sort(spark, tight_limits, capsys):
    scores_df = spark.range(100).selectExpr(
        "id % 2 AS model", "id / 100D AS probability", "int(id % 3 = 0) AS target"
    )
    summarise_scores(scores_df, ["model"]).explain("formatted")
    plan = capsys.readouterr().out

    def get_non_key_columns(operator: str) -> set[str]:
        inputs = re.findall(rf"\) {operator}\nInput .*probability.*", plan)
        return set(re.findall(r"(\w+)#", "".join(inputs))) - {
            "model",
            "_slice",
            "probability",
        }

    assert get_non_key_columns("Exchange") == {"target"}
    assert get_non_key_columns("Sort") == {"n_positive", "n_negative"}


@pytest.mark.parametrize("n_copies", [1, 300])
def test_summary_counts_null_groups_ties_and_duplicates(spark, tight_limits, n_copies):
    cases = "(NULL, 0.2D, 0), (NULL, 0.7D, 0), (NULL, 0.7D, 1), (1, 0.9D, 1)"
    scores_df = spark.sql(
        f"FROM VALUES {cases} AS t(model, probability, target), range({n_copies})"
    )

    def collect_summary(df) -> set[tuple]:
        summary_df = summarise_scores(df, ["model"]).select(
            "model", "tn", "fp", "fn", "tp", "auc"
        )
        return set(map(tuple, summary_df.collect()))

    n = n_copies
    assert collect_summary(scores_df) == {
        (None, n, n, 0, n, 0.75),
        (1, 0, 0, 0, n, None),
    }
    assert collect_summary(scores_df.where("id < 0")) == set()
