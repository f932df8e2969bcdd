"""Test that gap repair rescores only readings near a gap and matches a full rescore."""

import math
from dataclasses import replace
from unittest.mock import Mock

import pytest

from tests.support import tables
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.tables import make_reading
from wearcast.layout import FLEET_LAYOUT, SENSORS, FeatureSettings
from wearcast.operators.scoring import PRED, PROBABILITY, Scorer
from wearcast.operators.slicing import Slicing
from wearcast.plans import upkeep
from wearcast.plans.inputs import load_latest_model
from wearcast.sources.staging import stage
from wearcast.sources.tables import read_table


def series(asset_id: int | None, length: int, overrides: dict[int, dict]) -> list[dict]:
    """Generate synthetic readings, applying the column ``overrides`` keyed by sequence number."""
    return [
        make_reading(asset_id, seq, 8 + seq * 7 % 5, **overrides.get(seq, {}))
        for seq in range(length)
    ]


def test_rescores_only_readings_near_gaps(spark, tmp_path, monkeypatch):
    rows = series(1, 40, {20: {"pressure": None}}) + series(2, 40, {})
    data_dir = tables.write(
        tmp_path, readings=rows, stored_models=tables.stored_models()
    )
    original_score = Scorer.score
    score_inputs = []
    plan_spy = Mock(wraps=Slicing.plan)
    monkeypatch.setattr(
        Scorer,
        "score",
        lambda *a, **kw: score_inputs.append(a[1]) or original_score(*a, **kw),
    )
    monkeypatch.setattr(Slicing, "plan", plan_spy)
    actual = upkeep.repair_sensor_gaps(spark, data_dir)

    (rescored_df,) = score_inputs
    assert sorted(rescored_df.select(*FLEET_LAYOUT.key).collect()) == [
        (1, seq) for seq in range(17, 24)
    ]
    assert plan_spy.call_count == 1
    assert_same_rows(actual, run_reference_sql("repair_sensor_gaps", data_dir))


@pytest.mark.parametrize("window", [1, 4, 7])
def test_matches_full_rescore_with_edge_cases_and_slice_boundaries(
    spark, tmp_path, tight_limits, monkeypatch, window
):
    gaps = {seq: {"pressure": math.nan} for seq in range(0, 1500, 19)}
    gaps |= {seq: {"flow_rate": None, "preset_1": None} for seq in range(700, 800)}
    rows = series(1, 1500, gaps) + series(None, 200, gaps) + series(2, 9, {})
    rows += series(3, 1, {0: dict.fromkeys(SENSORS)})
    duplicates = rows[::5] + [rows[19]] * 300
    data_dir = tables.write(
        tmp_path, readings=rows + duplicates, stored_models=tables.stored_models()
    )
    feature_settings = FeatureSettings(window, window, min_count=1)
    scorer = Scorer.of(
        replace(load_latest_model(spark, data_dir), features=feature_settings),
        FLEET_LAYOUT,
    )
    monkeypatch.setattr(upkeep, "newest_scorer", lambda *_: scorer)
    actual = stage(upkeep.repair_sensor_gaps(spark, data_dir))

    rows_by_key = {(row["asset_id"], row["seq"]): row for row in rows}
    repaired_rows = [
        rows_by_key[row.asset_id, row.seq] | row.asDict() for row in actual.collect()
    ]
    repaired_dir = tables.write(tmp_path / "repaired", readings=repaired_rows)
    expected = scorer.score(read_table(spark, repaired_dir, "readings"))
    columns = (*FLEET_LAYOUT.key, PROBABILITY, PRED)
    assert actual.dropna(subset=list(SENSORS)).count() == len(rows)
    assert_same_rows(actual.select(*columns), expected.select(*columns), 0)
