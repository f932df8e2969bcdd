"""Test that approximate statistics stay within their documented error bounds."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force, tables
from tests.support.compare import assert_same_rows, run_reference_sql, to_pandas
from wearcast.layout import DEVIATION, HIGH_COUNT, REGIME_DEVIATION, SENSORS, SUM
from wearcast.operators.estimates import compute_bootstrap_intervals
from wearcast.plans import estimates


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_rank_error(
    estimate: float, values: pd.Series, quantile: float, rank_error: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_sensor_quantiles(spark, data_dir):
    readings = brute_force.load_history(data_dir)
    actual = estimates.approx_sensor_quantiles(spark, data_dir).collect()

    assert len(actual) == 18
    for sensor, percentile, count, estimate in actual:
        assert count == readings[sensor].count()
        assert_within_rank_error(
            estimate, readings[sensor].dropna(), percentile / 100, 0.001
        )


def test_sensor_quantiles_return_null_estimates_for_empty_input(spark, empty_dir):
    actual = estimates.approx_sensor_quantiles(spark, empty_dir)

    assert actual.select("n", "estimate").collect() == [(0, None)] * 18


def test_regime_medians(spark, data_dir):
    sums_by_regime = dict(
        iter(brute_force.load_history(data_dir).groupby(brute_force.PRESETS)[SUM])
    )
    actual = estimates.approx_regime_medians(spark, data_dir).collect()

    assert {row[:2]: row.n for row in actual} == {
        key: len(sums) for key, sums in sums_by_regime.items()
    }
    for row in actual:
        assert_within_rank_error(row.estimate, sums_by_regime[row[:2]], 0.5, 0.001)


def test_baseline_features(spark, data_dir):
    readings = brute_force.load_history(data_dir)
    actual = to_pandas(
        estimates.approx_baseline_features(spark, data_dir), "asset_id", "seq"
    )

    (global_median,) = set(actual[SUM] - actual[DEVIATION])
    assert_within_rank_error(global_median, readings[SUM], 0.5, 0.001)
    for _, sums in readings.groupby(brute_force.PRESETS)[SUM]:
        (regime_median,) = set(sums - actual[REGIME_DEVIATION][sums.index])
        assert_within_rank_error(regime_median, sums, 0.5, 0.001)
    sensors = readings[list(SENSORS)]
    tol = 0.001 + 2 / len(readings)
    lower, upper = (
        (sensors >= sensors.quantile(0.85 + offset)).sum(axis=1)
        for offset in (tol, -tol)
    )
    assert actual[HIGH_COUNT].between(lower, upper).all()


def test_trailing_thresholds(spark, data_dir):
    readings = brute_force.load_history(data_dir).set_index("received_on").sort_index()
    actual = estimates.approx_trailing_thresholds(spark, data_dir).collect()

    assert len(actual) == len(SENSORS) * readings.index.nunique()
    for sensor, day, count, threshold in actual:
        window = readings.loc[day - timedelta(days=29) : day, sensor].dropna()
        assert count == len(window)
        assert_within_rank_error(threshold, window, 0.85, 0.01)


def test_incremental_thresholds_reuse_stored_sketches(spark, tmp_path):
    rows = [
        tables.make_reading(1, hour, hour % 37, flow_rate=None)
        for hour in range(0, 1100, 5)
    ]
    output_dir = str(tmp_path / "output")
    initial_dir = tables.write(tmp_path / "a", readings=rows[:200])
    estimates.approx_trailing_thresholds(spark, initial_dir, output_dir)
    incremental_dir = tables.write(tmp_path / "b", readings=rows[190:])
    refreshed = estimates.approx_trailing_thresholds(spark, incremental_dir, output_dir)

    full_dir = tables.write(tmp_path / "c", readings=rows)
    assert_same_rows(refreshed, estimates.approx_trailing_thresholds(spark, full_dir))
    null_sensor_df = refreshed.where("sensor = 'flow_rate'").select("n", "threshold")
    assert null_sensor_df.distinct().collect() == [(0, None)]


def test_auc(spark, data_dir):
    actual = to_pandas(estimates.approx_roc_auc(spark, data_dir), "classifier_id")
    exact = to_pandas(run_reference_sql("roc_auc", data_dir), "classifier_id")

    np.testing.assert_allclose(actual, exact, rtol=0, atol=0.002)


def test_roc_curve(spark, data_dir):
    actual = to_pandas(
        estimates.approx_roc_curve(spark, data_dir), "classifier_id", "fpr_percent"
    )
    steps = to_pandas(run_reference_sql("score_steps", data_dir)).query(
        "n_positive > 0 and n_negative > 0"
    )

    assert set(actual["classifier_id"]) == set(steps["classifier_id"])
    for classifier_id, exact in steps.groupby("classifier_id"):
        tpr = actual.loc[actual["classifier_id"] == classifier_id, "tpr"].to_numpy()
        exact_fpr = (exact["fp"] / exact["n_negative"]).to_numpy()
        exact_tpr = (exact["tp"] / exact["n_positive"]).to_numpy()
        lower, upper = (
            [
                exact_tpr[exact_fpr <= x / 100 + offset].max(initial=0) + offset
                for x in range(101)
            ]
            for offset in (-0.005, 0.005)
        )
        assert ((lower <= tpr) & (tpr <= upper)).all()
        assert (np.diff(tpr) >= 0).all() and tpr[0] >= 0 and tpr[-1] == 1


@pytest.mark.parametrize(
    "cells", [(0, 20, 20, 20), (900, 20, 5000, 20), (10**6, 20, 31, 4000)]
)
def test_bootstrap_intervals_match_multinomial_resampling(spark, cells):
    counts = spark.createDataFrame(
        [cells], "tn bigint, fp bigint, fn bigint, tp bigint"
    )
    actual = {
        row.metric: (row.low, row.high)
        for row in compute_bootstrap_intervals(counts, []).collect()
    }

    probabilities = np.array(cells) / sum(cells)
    _, fp, fn, tp = (
        np.random.default_rng(0).multinomial(sum(cells), probabilities, 100_000).T
    )
    samples = {"precision": tp / (tp + fp), "recall": tp / (tp + fn)}
    samples["f1"] = 2 * tp / (2 * tp + fp + fn)
    for metric, values in samples.items():
        low, high = np.quantile(values, [0.025, 0.975])
        assert actual[metric] == pytest.approx((low, high), abs=(high - low) / 20)


def test_intervals_require_minimum_sample_size(spark, awkward_dir):
    actual = to_pandas(estimates.metric_intervals(spark, awkward_dir))
    exact = to_pandas(run_reference_sql("classification_metrics", awkward_dir)).query(
        "n > 0"
    )

    expected = exact.melt("classifier_id", ["precision", "recall", "f1"], "metric")
    assert_same_rows(actual.drop(columns=["low", "high"]), expected)
    assert set(actual.dropna()["classifier_id"]) == {1, 2}
