"""Test that physical plans use shuffles, joins and scans that scale to large clusters."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.support.compare import assert_same_rows, run_reference_sql
from wearcast.catalog import discover_jobs
from wearcast.layout import FLEET_LAYOUT, Layout
from wearcast.operators.features import build_series_features
from wearcast.operators.lookups import KeyedLookup, stage_lookup
from wearcast.plans.inputs import newest_scorer
from wearcast.settings import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS, Setting
from wearcast.sources import workbooks
from wearcast.sources.staging import stage
from wearcast.sources.tables import read_table

NO_BROADCAST = {
    MAX_BROADCAST_ROWS: 0,
    Setting("spark.sql.autoBroadcastJoinThreshold", 0): -1,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_scoring_shuffles_once_and_stays_in_jvm(spark, medium_dir, plan_of):
    readings = read_table(spark, medium_dir, "readings")
    plan = plan_of(newest_scorer(spark, medium_dir).score(readings))

    (shuffle,) = re.findall(r"- Exchange .*", plan)
    assert "asset_id" in shuffle and "_slice" in shuffle
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan)


def test_single_series_avoids_single_partition(spark, medium_dir, plan_of):
    readings = read_table(spark, medium_dir, "rig_readings")
    plan = plan_of(build_series_features(readings, Layout.infer(readings)))

    assert "SinglePartition" not in plan and "hashpartitioning(_slice" in plan


def test_slice_lookup_supports_codegen(spark, medium_dir, plan_of):
    plan = plan_of(
        build_series_features(read_table(spark, medium_dir, "readings"), FLEET_LAYOUT)
    )
    pre_shuffle_plan = plan.partition("- Exchange")[2]

    assert "_cut_count" in pre_shuffle_plan and "lambda" not in pre_shuffle_plan


def test_workbook_bytes_are_shuffled_once(spark, small_dir, plan_of, monkeypatch):
    monkeypatch.setattr(workbooks, "stage", lambda df: df)
    plan = plan_of(
        workbooks.DecodedSheets.decode(
            read_table(spark, small_dir, "workbooks")
        ).records
    )

    assert plan.count("- Exchange") == plan.count("- Sort [") == 1


def test_lookup_over_byte_limit_is_not_broadcast(spark, limits):
    limits({MAX_BROADCAST_BYTES: 10_000})
    for length, is_small in ((10, True), (5000, False)):
        for value_expr in (
            f"struct(repeat('x', {length}))",
            f"array_repeat(id, {length})",
        ):
            lookup_df = spark.range(3).selectExpr("id", f"{value_expr} AS value")
            assert KeyedLookup(lookup_df, ["id"], 3).is_small == is_small
            assert stage_lookup(lookup_df, ["id"]).is_small == is_small


@pytest.mark.parametrize("name", ["feature_table", "score_readings"])
def test_results_match_reference_with_sensor_array(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("wearcast.layout.MAX_SENSOR_COLUMNS", 0)

    assert_same_rows(
        discover_jobs()[name](spark, awkward_dir), run_reference_sql(name, awkward_dir)
    )


def test_label_query_prunes_sensor_columns(spark, medium_dir, plan_of):
    features = build_series_features(
        read_table(spark, medium_dir, "readings"), FLEET_LAYOUT
    )

    plan = plan_of(features.select("verge_of_failing"))
    assert "ReadSchema: struct<asset_id:bigint,seq:bigint,fail:boolean>" in plan


def test_assets_at_risk_applies_top_n_before_shuffle(spark, medium_dir, plan_of):
    plan = plan_of(discover_jobs()["assets_at_risk"](spark, medium_dir))

    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_uses_shuffle_join_except_for_hot_keys(
    spark, limits, plan_of, how
):
    limits(NO_BROADCAST)
    key_expr = "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    df = spark.range(900).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 600, 2).selectExpr("id AS key", "-id AS value")
    joined_df = KeyedLookup.of(lookup_df, ["key"]).attach(df, how)

    assert "SortMergeJoin" in plan_of(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("n_rows", [0, 900])
def test_large_lookup_uses_single_join_without_hot_keys(
    spark, limits, plan_of, how, n_rows
):
    limits(NO_BROADCAST)
    df = spark.range(n_rows).selectExpr("id", "nullif(id % 300, 7) AS key")
    lookup_df = spark.range(0, 600, 2).selectExpr("id AS key", "-id AS value")
    joined_df = KeyedLookup.of(lookup_df, ["key"]).attach(df, how)

    assert "Union" not in plan_of(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("name", "n_passes"),
    [
        ("alert_episodes", 1),
        ("early_warning_lead", 1),
        ("frozen_sensor_runs", 1),
        ("horizon_labels", 2),
    ],
)
def test_scan_count_for_cross_slice_jobs(
    spark, medium_dir, plan_of, monkeypatch, name, n_passes
):
    plans = []

    def stage_spy(df: DataFrame) -> DataFrame:
        plans.append(plan_of(df))
        return stage(df)

    monkeypatch.setattr("wearcast.operators.slicing.stage", stage_spy)
    plans.append(plan_of(discover_jobs()[name](spark, medium_dir)))

    assert len(re.findall(r"FileScan.*readings\.parquet", "".join(plans))) == n_passes


@pytest.mark.parametrize(
    "name",
    [
        "feature_table",
        "asset_baseline_features",
        "alert_episodes",
        "metrics_by_asset_kind",
    ],
)
def test_results_match_reference_with_broadcast_disabled(
    spark, awkward_dir, limits, name
):
    limits(NO_BROADCAST)

    assert_same_rows(
        discover_jobs()[name](spark, awkward_dir), run_reference_sql(name, awkward_dir)
    )
