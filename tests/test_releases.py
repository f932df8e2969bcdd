"""Tests for feature tuning, model promotion and the end-to-end spreadsheet pipeline."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.support import brute_force, tables
from tests.support.compare import run_reference_sql, to_pandas
from tests.support.spreadsheets import build_workbook
from wearcast.errors import TrainingError, WearcastError
from wearcast.layout import FLEET_LAYOUT, LATEST_FIFTH, SENSORS, FeatureSettings
from wearcast.operators.evaluation import ClassLabels
from wearcast.plans.releases import (
    FEATURE_CHOICES,
    retrain_and_promote,
    tune_feature_settings,
)
from wearcast.plans.tasks import inferred_workbook_predictions, run_task
from wearcast.sources.models import load_model
from wearcast.sources.tables import read_table


def refit(pdf, settings: FeatureSettings) -> np.ndarray:
    """Fit a reference model with the given settings and return each reading's log-odds."""
    is_train = pdf["split"] == "train"
    sensor_sums = pdf.groupby("asset_id")["sum_of_variables"]
    sensors = pdf[list(SENSORS)]
    x = brute_force.inputs(pdf, pdf[is_train])
    fill = settings.warm_up_fill
    x[:, 1] = (
        sensor_sums.rolling(settings.mean_window, settings.min_count)
        .mean()
        .fillna(fill)
    )
    x[:, 2] = (sensors >= sensors[is_train].quantile(settings.percentile / 100)).sum(
        axis=1
    )
    x[:, 4] = (
        sensor_sums.rolling(settings.std_window, settings.min_count).std().fillna(fill)
    )
    x = brute_force.standardise(x, x[is_train])
    return brute_force.log_odds(
        brute_force.fit(x[is_train], pdf["label"][is_train].to_numpy()), x
    )


@pytest.mark.parametrize(
    "choices", [FEATURE_CHOICES, [FeatureSettings(3, 7, 3, 60, 0.5)]]
)
def test_tuning_matches_reference_fits_and_saves_best_model(
    spark, awkward_dir, tmp_path, choices
):
    results = tune_feature_settings(
        spark, awkward_dir, str(tmp_path), choices
    ).collect()
    split = to_pandas(run_reference_sql("chronological_split", awkward_dir))[
        ["asset_id", "seq", "split"]
    ]
    history = brute_force.load_history(awkward_dir).merge(split, how="left")
    is_test = (history["split"] == "test").to_numpy()
    y = history["label"].to_numpy()[is_test]

    for row, settings in zip(results, choices, strict=True):
        z = refit(history, settings)[is_test]
        expected = (
            brute_force.f1(z > 0, y),
            brute_force.auc(z, y),
            brute_force.log_loss(z, y),
        )
        assert_allclose(row[4:9], [len(split) - len(y), len(y), *expected], atol=1e-6)
    best_index = int(np.argmax([row.f1 for row in results]))
    assert [row.best for row in results] == [
        i == best_index for i in range(len(results))
    ]
    saved_model = load_model(spark, f"{tmp_path}/model")
    assert (saved_model.features, saved_model.holdout) == (
        choices[best_index],
        LATEST_FIFTH,
    )
    scored_df = run_task(
        "predict",
        read_table(spark, awkward_dir, "readings"),
        FLEET_LAYOUT,
        str(tmp_path),
    )
    expected = 1 / (1 + np.exp(-refit(history, choices[best_index])))
    assert_allclose(
        to_pandas(scored_df, "asset_id", "seq")["probability"], expected, atol=1e-6
    )


def test_tuning_skips_empty_input_and_invalid_settings_raise(spark, empty_dir):
    assert tune_feature_settings(spark, empty_dir).isEmpty()
    with pytest.raises(WearcastError, match="min_count"):
        FeatureSettings(min_count=4)


@pytest.mark.parametrize(("intercept", "promoted"), [(-900.0, True), (0.0, False)])
def test_promotes_candidate_only_if_better(spark, tmp_path, intercept, promoted):
    rows = [
        tables.make_reading(1, n, 20 if n % 5 > 2 else 5, fail=n % 5 == 4)
        for n in range(50)
    ]
    current_model = tables.make_model_record(
        7, intercept=intercept, coefficients=[1.0] + [0.0] * 6
    )
    data_dir = tables.write(tmp_path, readings=rows, stored_models=[current_model])
    report = retrain_and_promote(
        spark, data_dir, str(tmp_path), ClassLabels("Faults", "Runs")
    ).first()

    current_metrics = (0, 0, None) if promoted else (4, 0, 1.0)
    assert report == (7, 40, 10, 4, *current_metrics, 4, 0, 1.0, promoted)
    assert load_model(spark, f"{tmp_path}/model").model_id == (8 if promoted else 7)
    for role in ("current", "candidate"):
        density_df = spark.read.parquet(f"{tmp_path}/release/{role}/score_density")
        assert dict(density_df.groupBy("caption").sum("n").collect()) == {
            "Faults": 4,
            "Runs": 6,
        }


def test_trains_and_scores_spreadsheets_with_any_column_count(spark, tmp_path):
    headers = [
        "Preset_1",
        "Preset_2",
        "Oil °C",
        "pred",
        "Crew",
        "Unused",
        "Oil °C",
        "Fail",
    ]
    labelled_rows = [
        [1, 1, 80.5 if n % 5 > 2 else 50, n, n or "day", None, 0.5, n % 5 == 4]
        for n in range(40)
    ]
    channels = [f"channel {i}" for i in range(520)]
    wide_sheet = [[*headers[:3], *channels], [1, 1, 7, *[0.25] * 520], [1, 1, "off"]]
    files = [
        build_workbook([headers, *labelled_rows]),
        build_workbook(wide_sheet),
        None,
    ]
    uploads = [tables.make_upload(i, str(i), file) for i, file in enumerate(files)]
    actual = inferred_workbook_predictions(
        spark, tables.write(tmp_path, workbooks=uploads), f"{tmp_path}"
    )
    actual = to_pandas(actual, "workbook_id", "seq")

    assert set(actual["n_sensors"]) == {521}
    assert list(actual["sum_of_variables"]) == [row[2] for row in labelled_rows] + [
        137,
        0,
    ]
    assert actual["split"].value_counts().to_dict() == {"train": 32, "test": 8}
    assert (actual["pred"] == actual["label"])[:40].all()
    assert list(actual["probability"].isna()[39:]) == [False, False, True]
    stored_df = spark.read.parquet(f"{tmp_path}/spreadsheets/predictions").where(
        "workbook_id = 0"
    )
    passthrough_values = (
        stored_df.orderBy("seq").select("pred_bigint", "crew", "unused").take(2)
    )
    assert passthrough_values == [(0, "day", None), (1, "1", None)]


def test_rejects_spreadsheets_without_sensor_columns(spark, tmp_path):
    content = build_workbook(
        [["Preset_1", "Preset_2", "Fail"], [1, 1, False], [1, 1, True]]
    )
    data_dir = tables.write(tmp_path, workbooks=[tables.make_upload(1, "a", content)])

    with pytest.raises(TrainingError, match="needs a sensor"):
        inferred_workbook_predictions(spark, data_dir)
