"""Tests that each incremental scoring step reads only the rows it needs from a batch."""

from unittest.mock import DEFAULT, Mock

from tests.support import tables
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.tables import make_reading
from wearcast.layout import FLEET_LAYOUT, LABEL
from wearcast.operators.slicing import Slicing
from wearcast.plans.inputs import newest_scorer
from wearcast.settings import MIN_SLICE_ROWS
from wearcast.sources.tables import read_table
from wearcast.streaming import arrival_order
from wearcast.streaming.scoring import score_incremental


def test_slice_planning_and_last_readings_avoid_extra_full_scans(
    spark, tmp_path, limits, monkeypatch
):
    def spy_on_input_counts(target, name: str) -> list[int]:
        row_counts = []

        def record_row_count(df, *_, **__):
            row_counts.append(df.count())
            return DEFAULT

        monkeypatch.setattr(
            target,
            name,
            Mock(wraps=getattr(target, name), side_effect=record_row_count),
        )
        return row_counts

    rows = [make_reading(0, seq, seq % 17) for seq in range(300)]
    rows += [
        make_reading(asset_id, seq) for asset_id in range(1, 21) for seq in range(35)
    ]
    data_dir = tables.write(
        tmp_path, readings=rows, stored_models=tables.stored_models()
    )
    limits({MIN_SLICE_ROWS: 100})
    plan_counts = spy_on_input_counts(Slicing, "plan")
    last_readings_counts = spy_on_input_counts(arrival_order, "last_readings")
    actual = score_incremental(spark, data_dir)

    assert sum(plan_counts) <= len(rows) + 300 and sum(last_readings_counts) < 100
    assert_same_rows(actual, run_reference_sql("score_incremental", data_dir))


def test_handles_dirty_and_late_data_across_slice_boundaries(
    spark, tmp_path, tight_limits
):
    # Synthetic edge cases: a null asset ID, many duplicates and a null arrival timestamp.
    on_time_rows, late_rows = [], []
    for asset_id in (1, None):
        for seq in range(200):
            is_late = seq % 3 == 0 or 60 <= seq < 110 or 170 <= seq < 198
            row = make_reading(
                asset_id, seq, 8 + seq * 7 % 5, hour=999 if is_late else seq
            )
            (late_rows if is_late else on_time_rows).append(row)
    rows = (
        on_time_rows * 2
        + late_rows
        + [late_rows[0]] * 200
        + [make_reading(1, 200, received_at=None)]
    )
    data_dir = tables.write(
        tmp_path, readings=rows, stored_models=tables.stored_models()
    )
    score_incremental(spark, data_dir, str(tmp_path))
    predictions, late_readings, last_readings = (
        spark.read.parquet(f"{tmp_path}/incremental_scoring/{name}")
        for name in ("predictions", "late_readings", "last_readings")
    )

    on_time_df = read_table(
        spark, tables.write(tmp_path / "punctual", readings=on_time_rows), "readings"
    )
    expected = newest_scorer(spark, data_dir).score(on_time_df).drop(LABEL)
    assert_same_rows(predictions.select(*expected.columns), expected, 0)
    assert late_readings.count() == len(late_rows)
    expected_keys = {
        (asset_id, seq) for asset_id in (1, None) for seq in (166, 167, 169, 199)
    }
    assert set(last_readings.select(*FLEET_LAYOUT.key).collect()) == expected_keys
