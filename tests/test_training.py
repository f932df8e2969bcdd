"""Tests for the training jobs and for scoring with the models they save."""

import math
from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.support import brute_force, tables
from tests.support.compare import assert_same_rows, run_reference_sql, to_pandas
from wearcast.errors import ModelError, SchemaError, TrainingError, WearcastError
from wearcast.layout import FLEET_LAYOUT, LATEST_FIFTH, SENSORS
from wearcast.operators.training import train
from wearcast.operators.tuning import CANDIDATES, Candidate, c_grid
from wearcast.plans.evaluation import holdout_evaluation
from wearcast.plans.tasks import run_task, single_series_predictions, train_then_score
from wearcast.plans.training import (
    model_path,
    train_failure_model,
    train_from_workbooks,
)
from wearcast.sources.models import load_model
from wearcast.sources.outputs import VersionedTable
from wearcast.sources.tables import read_table


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("training"))


@pytest.fixture(scope="module")
def trained(spark, awkward_dir, output_dir):
    return to_pandas(
        train_failure_model(spark, awkward_dir, output_dir), "asset_id", "seq"
    )


def test_model_is_fitted_on_training_split_only(
    spark, awkward_dir, output_dir, trained
):
    usable = brute_force.load_history(awkward_dir).query("usable").reset_index()
    train_pdf = usable[trained["split"] == "train"]
    x_raw = brute_force.inputs(train_pdf, train_pdf)
    x = brute_force.standardise(x_raw, x_raw)
    y = train_pdf["label"].to_numpy()
    best = CANDIDATES[int(np.argmax(np.round(brute_force.search(x, y), 12)))]
    fit_args = (best.weight_0, 1 - best.weight_0), best.penalize_intercept
    c = max(
        c_grid(best.cs), key=lambda c: brute_force.two_fold_accuracy(x, y, c, *fit_args)
    )
    x_all = brute_force.standardise(brute_force.inputs(usable, train_pdf), x_raw)
    z = brute_force.log_odds(brute_force.fit(x, y, c, *fit_args), x_all)

    assert len(usable) - len(train_pdf) == math.ceil(len(usable) / 5)
    assert_allclose(trained["probability"], brute_force.probability(z), atol=1e-6)
    assert (trained["pred"] == (z > 0)).all()
    report = VersionedTable(spark, f"{output_dir}/training_report").read().first()
    assert Candidate(report.cs, report.weight_0, report.penalize_intercept) == best
    test_pdf = trained.query("split == 'test'")
    assert report.f1 == pytest.approx(
        brute_force.f1(test_pdf["pred"] == 1, test_pdf["label"])
    )
    saved_model = load_model(spark, model_path(output_dir))
    assert_allclose(saved_model.thresholds, train_pdf[list(SENSORS)].quantile(0.85))


def test_rerun_on_reordered_rows_saves_same_model(spark, trained, output_dir, tmp_path):
    rows = tables.awkward()["readings"]
    tables.write(tmp_path, readings=rows[::-1])
    data_dir = tables.write(tmp_path, readings=rows[:100])
    scored = to_pandas(train_then_score(spark, data_dir, output_dir), "asset_id", "seq")

    history = brute_force.load_history(data_dir)
    assert (
        scored["probability"].isna() == history["max_value_among_feat"].isna()
    ).all()
    assert_same_rows(scored.dropna(), trained.drop(columns="split"), 1e-7)
    assert load_model(spark, model_path(output_dir)).model_id == 2
    run_task(
        "predict", read_table(spark, data_dir, "readings"), FLEET_LAYOUT, output_dir
    )
    assert spark.read.parquet(f"{output_dir}/predictions").count() == len(history)


def test_holdout_evaluation_uses_test_split_only(spark, awkward_dir, trained, tmp_path):
    summary = holdout_evaluation(spark, awkward_dir, str(tmp_path)).first()
    test_pdf = trained.query("split == 'test'")

    assert summary.n == len(test_pdf)
    expected = brute_force.auc(
        test_pdf["probability"].to_numpy(), test_pdf["label"].to_numpy()
    )
    assert summary.auc == pytest.approx(expected)
    assert (
        spark.read.parquet(f"{tmp_path}/holdout_evaluation/score_density").count() == 50
    )


def test_model_trained_on_spreadsheets_predicts_failures(spark, medium_dir, tmp_path):
    report = train_from_workbooks(spark, medium_dir, str(tmp_path)).first()

    assert report.n_test == math.ceil((report.n_train + report.n_test) / 5) >= 400
    assert report.tn + report.fp + report.fn + report.tp == report.n_test
    assert report.c in c_grid(report.cs)
    assert report.f1 >= 0.5
    assert load_model(spark, model_path(str(tmp_path))).sensors == list(SENSORS)
    assert not VersionedTable(spark, f"{tmp_path}/quarantine").read().isEmpty()


def test_single_series_is_scored_by_model_trained_on_its_sensors(
    spark, awkward_dir, tmp_path
):
    actual = to_pandas(
        single_series_predictions(spark, awkward_dir, str(tmp_path)), "seq"
    )
    model = load_model(spark, model_path(f"{tmp_path}/rig"))
    features = to_pandas(
        run_reference_sql("single_series_features", awkward_dir), "seq"
    )
    raw = to_pandas(read_table(spark, awkward_dir, "rig_readings"), "seq").replace(
        math.inf, math.nan
    )

    sensor_sum = features["sum_of_variables"]
    medians = {
        (m.preset_1, m.preset_2): m.median_sum for m in model.regime_medians.collect()
    }
    inputs = [
        sensor_sum,
        features["sum_of_variables_ma"].fillna(-1),
        (raw[model.sensors] >= model.thresholds).sum(axis=1),
        features["max_value_among_feat"],
        features["sum_of_variables_std"].fillna(-1),
        sensor_sum
        - [
            medians.get(key, model.median_sum)
            for key in zip(raw.preset_1, raw.preset_2)
        ],
        sensor_sum - model.median_sum,
    ]
    x_scaled = (np.column_stack(inputs) - model.means) / model.scales
    z = brute_force.log_odds(np.array(model.terms), x_scaled)
    assert model.sensors == ["casing_heat", "inlet_pressure", "shaft_sway", "torque"]
    assert_allclose(actual["probability"], 1 / (1 + np.exp(-z)))
    assert_allclose(actual["label"], features["verge_of_failing"])


def test_training_supports_chronological_holdout_and_all_null_sensor(spark, tmp_path):
    rows = [
        tables.make_reading(1, seq, seq % 5, fail=seq % 5 == 4, pressure=None)
        for seq in range(20)
    ]
    readings_df = read_table(spark, tables.write(tmp_path, readings=rows), "readings")
    result = train(
        readings_df, FLEET_LAYOUT, LATEST_FIFTH, candidates=CANDIDATES[10:12]
    )

    test_rows = (
        result.scored_examples().where("split = 'test' AND pred IS NOT NULL").collect()
    )
    assert sorted(row.seq for row in test_rows) == [16, 17, 18, 19]


def test_training_raises_without_positive_labels(spark, tmp_path):
    data_dir = tables.write(
        tmp_path, readings=[tables.make_reading(1, seq) for seq in range(9)]
    )

    with pytest.raises(TrainingError, match="6 with label 0 and 0 with label 1"):
        train_failure_model(spark, data_dir, str(tmp_path))
    assert not (tmp_path / "model").exists()


def test_run_task_rejects_unknown_task_and_missing_model_or_column(
    spark, awkward_dir, tmp_path
):
    readings_df = read_table(spark, awkward_dir, "readings")

    with pytest.raises(WearcastError, match="Unknown task 'tarin'"):
        run_task("tarin", readings_df, FLEET_LAYOUT, str(tmp_path))
    with pytest.raises(ModelError, match="no complete model"):
        run_task("predict", readings_df, FLEET_LAYOUT, str(tmp_path))
    with pytest.raises(SchemaError, match="broken is missing"):
        run_task(
            "train", readings_df, replace(FLEET_LAYOUT, fail="broken"), str(tmp_path)
        )
