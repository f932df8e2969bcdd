"""Tests comparing report output on a small synthetic dataset with hand-computed results."""

from datetime import date
from math import exp, log, sqrt

import pytest

from tests.support import tables
from wearcast.catalog import discover_jobs
from wearcast.layout import SUM

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)

# (asset_id, seq, arrival hour, preset_2, fail, sensor value).
# Only one sensor is populated, so its value is also the sensor sum.
READINGS = [
    (1, 1, 1, 1, False, 1),
    (1, 2, 2, 1, False, 2),
    (1, 3, 3, 1, False, 6),
    (1, 3, 3, 1, False, 6),
    (1, 5, 5, 2, True, 9),
    (1, 6, 6, 2, True, 8),
    (1, 7, 7, 1, False, 3),
    (2, 1, 502, 1, False, 4),
    (2, 2, 501, 1, None, None),
    (2, 3, 503, 1, True, 7),
]

# Maps each classifier ID to (scores of positive cases, scores of negative cases).
SCORES = {
    1: ([0.9, 0.8, 0.5, 0.2], [0.7, 0.5, 0.3, 0.1]),
    2: ([0.9, 0.8, 0.7], [0.2, 0.1]),
    3: ([], [0.25, 0.25, 7.0]),
}


def expected_probability(sensor_sum: float) -> float:
    """Return the probability that the latest model predicts for a sensor sum."""
    return 1 / (1 + exp(5 - sensor_sum))


def stability_index(counts: list[int], baseline: list[int]) -> float:
    proportions = (
        [(count + 0.5) / (sum(hist) + 5) for count in hist]
        for hist in (counts, baseline)
    )
    return sum((p - q) * log(p / q) for p, q in zip(*proportions))


# Maps (job name, filter condition) to the expected rows in sorted order.
EXPECTED = {
    ("confusion_matrix", "classifier_id = 1"): [
        (1, 0, 0, "True Negatives", 3),
        (1, 0, 1, "False Positives", 1),
        (1, 1, 0, "False Negatives", 2),
        (1, 1, 1, "True Positives", 2),
    ],
    ("classification_metrics", "true"): [
        (1, 8, 0, 2 / 3, 1 / 2, 4 / 7, 1 / 4, 5 / 8),
        (2, 5, 0, 1, 1, 1, 0, 1),
        (3, 2, 1, None, None, None, 0, 1),
    ],
    ("score_histogram", "n > 0 AND (classifier_id, target) IN ((1L, 1), (3L, 0))"): [
        (1, 1, 0, 0.2, 0.228, 1, 1 / 0.112),
        (1, 1, 10, 0.48, 0.508, 1, 1 / 0.112),
        (1, 1, 21, 0.788, 0.816, 1, 1 / 0.112),
        (1, 1, 24, 0.872, 0.9, 1, 1 / 0.112),
        (3, 0, 12, 0.23, 0.27, 2, 25),
    ],
    ("roc_curve", "true"): [
        (1, 0, 0, None, 0, 0),
        (1, 0, 1, 0.9, 0, 0.25),
        (1, 0, 2, 0.8, 0, 0.5),
        (1, 1, 2, 0.7, 0.25, 0.5),
        (1, 2, 3, 0.5, 0.5, 0.75),
        (1, 3, 3, 0.3, 0.75, 0.75),
        (1, 3, 4, 0.2, 0.75, 1),
        (1, 4, 4, 0.1, 1, 1),
        (2, 0, 0, None, 0, 0),
        (2, 0, 1, 0.9, 0, 1 / 3),
        (2, 0, 3, 0.7, 0, 1),
        (2, 2, 3, 0.1, 1, 1),
        (3, 0, 0, None, 0, None),
        (3, 2, 0, 0.25, 1, None),
    ],
    ("roc_auc", "true"): [(1, 4, 4, 0.71875), (2, 3, 2, 1), (3, 0, 2, None)],
    ("precision_recall_curve", "classifier_id = 1"): [
        (1, 1, 0, 0.9, 1, 0.25, 111 / 140),
        (1, 2, 0, 0.8, 1, 0.5, 111 / 140),
        (1, 3, 2, 0.5, 3 / 5, 0.75, 111 / 140),
        (1, 4, 3, 0.2, 4 / 7, 1, 111 / 140),
    ],
    ("threshold_sweep", "best"): [
        (1, 10, 1, 3, 0, 4, 8 / 11, True),
        (2, 20, 2, 0, 0, 3, 1, True),
    ],
    ("calibration_table", "n > 1"): [
        (1, 5, 2, 0.5, 0.5, 0.25),
        (3, 2, 2, 0.25, 0, 0.0625),
    ],
    ("metrics_by_asset_kind", "classifier_id < 3"): [
        (1, "pump", JANUARY, 8, 2 / 3, 1 / 2, 4 / 7, 0.71875),
        (2, "unknown", JANUARY, 5, 1, 1, 1, 1),
    ],
    ("alert_episodes", "true"): [
        (1, 3, 6, 3, expected_probability(9), True),
        (2, 3, 3, 1, expected_probability(7), True),
    ],
    ("early_warning_lead", "true"): [(1, 5, 1, "warned"), (2, 3, 0, "detected")],
    ("assets_at_risk", "true"): [
        ("West", 1, 1, 7, expected_probability(3), 0),
        ("unknown", 1, 2, 3, expected_probability(7), 1),
    ],
    ("alert_explanations", "true"): [
        (1, 3, 1, SUM, 6, ""),
        (1, 5, 4, SUM, 9, "temperature"),
        (1, 6, 3, SUM, 8, "temperature"),
        (2, 3, 2, SUM, 7, ""),
    ],
    ("compare_models", "true"): [
        (1, 2, 0, 2, 2, 2 / 3, 1, 2, False),
        (2, 2, 0, 0, 4, 1, 1, 0, True),
    ],
    ("regime_medians", "true"): [(1, 1, 7, 3, 4), (1, 2, 2, 8.5, 4)],
    ("sensor_quantiles", "sensor IN ('pressure', 'temperature')"): [
        ("pressure", 0, None, 0),
        ("temperature", 8, 7.95, 2),
    ],
    ("asset_baseline_features", "seq IN (2, 3, 5)"): [
        (1, 2, -2.5, -0.5, 0),
        (1, 3, 1.5, 3.5, 0),
        (1, 5, 4.5, 0.5, 1),
        (2, 2, -4, -4, 0),
        (2, 3, 3, 3, 1),
    ],
    ("point_in_time_baselines", "seq = 3"): [
        (1, 3, JANUARY, None, None, None),
        (2, 3, FEBRUARY, 2.5, 4.5, 0),
    ],
    ("asset_reliability", "true"): [
        (1, "West", 6, 2, 1, 2 / 3, 4, 2),
        (2, None, 3, 1, 1, 1 / 2, 1, 1),
        (3, "East", 0, 0, 0, None, None, None),
    ],
    ("failure_free_survival", "true"): [
        ("pump", 1, 2, 0, 1, 1),
        ("pump", 3, 1, 1, 0, 0),
        ("unknown", 1, 1, 0, 1, 1),
    ],
    ("regime_failure_rates", "level != 'preset_2'"): [
        ("all", None, None, 8, 3, 3 / 8, 1),
        ("pair", 1, 1, 6, 1, 1 / 6, 4 / 9),
        ("pair", 1, 2, 2, 2, 1, 8 / 3),
        ("preset_1", 1, None, 8, 3, 3 / 8, 1),
    ],
    ("preset_change_risk", "true"): [(1, 1, 1, 1, 2, 0, 0), (1, 1, 1, 2, 1, 1, 1)],
    ("pre_failure_deviations", "true"): [(1, 3, 5, 6, 3, 3, 3), (2, 2, 3, 0, 2, 3, -3)],
    ("pre_failure_trend", "true"): [
        (0, 2, 8, 49 / 12, sqrt(37 / 3), 2.25),
        (1, 2, 3, 2.5, (sqrt(7) + sqrt(8)) / 2, 0),
        (2, 2, 3, 1.5, sqrt(1 / 2), 0),
        (3, 1, 1, None, None, -2),
    ],
    ("exceedance_patterns", "true"): [
        ("none", 0, 5, 3, 0.6),
        ("temperature", 1, 2, 2, 1),
    ],
    ("horizon_labels", "seq IN (1, 6, 7)"): [
        (1, 1, 5, 3, 5),
        (1, 6, 6, 0, 1),
        (1, 7, None, None, 0),
        (2, 1, 3, 2, 2),
    ],
    ("sensor_rolling_stats", "value IN (4, 7, 9)"): [
        (1, 5, "temperature", 9, 3, 8, 4.5, sqrt(37 / 3)),
        (2, 1, "temperature", 4, None, None, None, None),
        (2, 3, "temperature", 7, None, None, 5.5, sqrt(4.5)),
    ],
    ("class_weights", "weight_0 = 0.25"): [
        (0.25, 0, 0.25, 2, 0.5, 1 / 7),
        (0.25, 1, 0.75, 4, 3, 6 / 7),
    ],
    ("sensor_profile_by_state", "true"): [
        ("temperature", "failing", 3, 8, 1, 8, 8.7),
        ("temperature", "healthy", 2, 1.5, sqrt(1 / 2), 1.5, 1.85),
        ("temperature", "unknown", 2, 3.5, sqrt(1 / 2), 3.5, 3.85),
        ("temperature", "verge", 1, 6, None, 6, 6),
    ],
    ("input_correlations", f"variable_a = '{SUM}' AND variable_b = 'label'"): [
        (SUM, "label", 6, 8 / sqrt(53.5 * 4 / 3))
    ],
    ("sensor_drift", "psi > 0"): [
        (
            "temperature",
            FEBRUARY,
            2,
            stability_index(
                [0, 0, 0, 0, 1, 0, 0, 1, 0, 0], [1, 0, 1, 0, 1, 0, 1, 0, 1, 1]
            ),
        )
    ],
    ("baseline_drift", "true"): [
        (JANUARY, 1, 1, 4, 2.5, False, 2, 0.5),
        (JANUARY, 1, 2, 2, 8.5, True, 4, 4.5),
        (FEBRUARY, 1, 1, 3, 4, False, 2, 2),
    ],
    ("validate_readings", "true"): [
        (1, 7, 6, 30, 0, 0, 0, 1, 0),
        (2, 3, 3, 16, 1, 0, 1, 0, 1),
    ],
    ("repair_sensor_gaps", "n_carried + n_from_median > 0"): [
        (2, 2, 4, None, None, None, None, None, 1, 0, expected_probability(4), 0, None)
    ],
    ("count_matching_flags", "true"): [
        (1, 2, "flag_manual,was_flagged"),
        (2, 0, ""),
        (3, 0, ""),
    ],
    ("profile_continuous", "n_present > 0"): [
        ("torque", 2, 1, 1, 4, 2.5, sqrt(4.5), 2.5)
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    model_params = {
        "coefficients": [1] + [0] * 6,
        "means": [0] * 7,
        "scales": [1] * 7,
        "median_sum": 4,
    }
    model_params |= {"thresholds": [8] * 6}
    model_params |= {
        "regime_medians": [{"preset_1": 1, "preset_2": 1, "median_sum": 2}]
    }
    cases = [
        {
            "classifier_id": classifier_id,
            "asset_id": classifier_id,
            "prob_pos": score,
            "target": target,
        }
        for classifier_id, scores_by_class in SCORES.items()
        for target, scores in zip((1, 0), scores_by_class)
        for score in scores
    ]
    return tables.write(
        tmp_path_factory.mktemp("by_hand"),
        readings=[
            tables.make_reading(
                asset_id, seq, None, hour, preset_2=preset, fail=fail, temperature=value
            )
            for asset_id, seq, hour, preset, fail, value in READINGS
        ],
        assets=[
            {"asset_id": 1, "kind": " Pump ", "site": "West"},
            {"asset_id": 3, "site": "East"},
        ],
        stored_models=[
            tables.make_model_record(1, intercept=-7.5, **model_params),
            tables.make_model_record(2, intercept=-5, **model_params),
        ],
        scored_cases=[
            row | {"case_id": case_id, "scored_at": tables.START}
            for case_id, row in enumerate(cases)
        ],
        rig_readings=[
            {"seq": 1, "torque": 1, "flag_manual": True, "was_flagged": True},
            {"seq": 2, "torque": 4, "door_flag": False},
            {"seq": 3, "torque": float("inf")},
        ],
    )


@pytest.mark.parametrize(
    ("name", "condition"), EXPECTED, ids=[name for name, _ in EXPECTED]
)
def test_report_matches_expected_rows(spark, data_dir, name, condition):
    actual = sorted(
        map(tuple, discover_jobs()[name](spark, data_dir).filter(condition).collect())
    )

    assert actual == list(map(pytest.approx, EXPECTED[name, condition]))


def test_failure_episodes(spark, data_dir):
    actual = (
        discover_jobs()["failure_episodes"](spark, data_dir)
        .drop("started_at")
        .collect()
    )

    assert sorted(actual) == [(1, 5, 6, 2, 1, 2, 9, False), (2, 3, 3, 1, 1, 1, 7, True)]


def test_scores_with_labels_filters_by_target(spark, data_dir):
    actual = sorted(
        map(
            tuple,
            discover_jobs()["scores_with_labels"](spark, data_dir, target=0).collect(),
        )
    )

    assert actual == [
        pytest.approx((1, value, 0, expected_probability(value), 0)) for value in (1, 2)
    ]


def test_null_value_ends_frozen_sensor_run(spark, tmp_path):
    values = [5, 5, 5, 5, 6, 6, None, 6, 6, 7, 7, 7, 8, 8, 8, 8, 8]
    rows = [
        tables.make_reading(1, 2 * step, None, pressure=value)
        for step, value in enumerate(values)
    ]
    actual = discover_jobs()["frozen_sensor_runs"](
        spark, tables.write(tmp_path, readings=rows + rows[9:10])
    )

    assert sorted(actual.collect()) == [
        (1, "pressure", 0, 6, 4, 5),
        (1, "pressure", 24, 32, 5, 8),
    ]
