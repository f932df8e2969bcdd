"""Test that fleets too large to broadcast get the same models and scores with few shuffles."""

import re

import pytest

from tests.support.compare import assert_same_rows
from wearcast.layout import FLEET_LAYOUT, HIGH_COUNT, REGIME_DEVIATION
from wearcast.operators.baselines import fit_series_baselines
from wearcast.plans.inputs import stage_baseline_inputs
from wearcast.plans.machine_models import score_per_asset
from wearcast.settings import MAX_BROADCAST_ROWS, SHUFFLE_PARTITIONS, Setting

LARGE_FLEET_SETTINGS = {
    MAX_BROADCAST_ROWS: 2,
    Setting("spark.sql.autoBroadcastJoinThreshold", 0): -1,
    SHUFFLE_PARTITIONS: 1,
}


@pytest.fixture(scope="module")
def scores(spark, awkward_dir):
    return score_per_asset(spark, awkward_dir)


def test_per_asset_baseline_features_avoid_join(spark, awkward_dir, capsys):
    df = stage_baseline_inputs(spark, awkward_dir)
    features = (REGIME_DEVIATION, HIGH_COUNT)
    actual = fit_series_baselines(df, FLEET_LAYOUT, keep=features).measured
    joined_df = fit_series_baselines(df, FLEET_LAYOUT).measure(df, FLEET_LAYOUT)
    actual.explain()

    assert "Join" not in capsys.readouterr().out
    assert_same_rows(actual, joined_df.select(*FLEET_LAYOUT.key, *features))


def test_large_fleet_is_scored_in_single_scan(
    spark, awkward_dir, scores, limits, capsys
):
    limits(LARGE_FLEET_SETTINGS)
    actual = score_per_asset(spark, awkward_dir)
    actual.explain("formatted")

    assert len(re.findall("ReadSchema: .*temperature", capsys.readouterr().out)) == 1
    assert_same_rows(actual, scores)
