"""Test backtests and ablations against reference fits, and check evaluation output tables."""

import operator

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force, tables
from tests.support.compare import assert_same_rows, run_reference_sql, to_pandas
from wearcast.layout import MODEL_INPUTS
from wearcast.operators import validation
from wearcast.plans import evaluation, model_checks
from wearcast.sources.outputs import VersionedTable


def reference_cross_validate(
    df: pd.DataFrame, fold_col: str, train_predicate
) -> pd.DataFrame:
    results = []
    for fold, test_df in df.groupby(fold_col):
        train_df = df[train_predicate(df[fold_col], fold)]
        if train_df["label"].nunique() < 2:
            continue
        x_train = brute_force.inputs(train_df, train_df)
        x_test = brute_force.inputs(test_df, train_df)
        coefs = brute_force.fit(
            brute_force.standardise(x_train, x_train), train_df["label"].to_numpy()
        )
        logits = brute_force.log_odds(coefs, brute_force.standardise(x_test, x_train))
        y = test_df["label"].to_numpy()
        metrics = (
            brute_force.f1(logits > 0, y),
            brute_force.auc(logits, y),
            brute_force.log_loss(logits, y),
        )
        results.append((fold, len(train_df), len(test_df), *metrics))
    return pd.DataFrame(
        results, columns=[fold_col, "n_train", "n_test", "f1", "auc", "log_loss"]
    )


def test_backtest_trains_on_earlier_months_only(spark, awkward_dir):
    df = brute_force.load_history(awkward_dir).query("usable")
    expected = reference_cross_validate(df, "month", operator.lt)

    assert len(expected) >= 3
    assert_same_rows(
        model_checks.walk_forward_backtest(spark, awkward_dir), expected, 1e-7
    )


def test_leave_one_site_out_matches_reference(
    spark, awkward_dir, tight_limits, monkeypatch
):
    monkeypatch.setattr(validation, "TRIALS_PER_BATCH", 3)
    site_by_asset = {asset["asset_id"]: asset["site"] for asset in tables.assets()}
    df = brute_force.load_history(awkward_dir).query("usable")
    df = df.assign(
        site=[site_by_asset.get(asset_id) or "unknown" for asset_id in df["asset_id"]]
    )
    expected = reference_cross_validate(df, "site", operator.ne)

    assert len(expected) == 4
    assert_same_rows(
        model_checks.unseen_site_validation(spark, awkward_dir), expected, 1e-7
    )


def test_input_ablation_matches_reference(spark, awkward_dir):
    df = to_pandas(run_reference_sql("apply_scaler", awkward_dir))
    train_df = df.query("split == 'train'")
    test_df = df.query("split == 'test'")
    expected = []
    for dropped_col in ("none", *MODEL_INPUTS):
        feature_cols = [name for name in MODEL_INPUTS if name != dropped_col]
        coefs = brute_force.fit(
            train_df[feature_cols].to_numpy(), train_df["label"].to_numpy()
        )
        logits = brute_force.log_odds(coefs, test_df[feature_cols].to_numpy())
        y = test_df["label"].to_numpy()
        expected.append(
            (dropped_col, brute_force.log_loss(logits, y), brute_force.auc(logits, y))
        )

    actual = model_checks.input_ablation(spark, awkward_dir)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns), 1e-7)


@pytest.mark.parametrize(
    "job", [model_checks.walk_forward_backtest, model_checks.input_ablation]
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_evaluation_report_writes_chart_tables(spark, awkward_dir, tmp_path):
    summary = evaluation.evaluation_report(spark, awkward_dir, str(tmp_path)).first()
    scores = to_pandas(run_reference_sql("newest_scores", awkward_dir)).query("usable")

    def read_output(name: str, *sort_cols: str) -> pd.DataFrame:
        return to_pandas(
            VersionedTable(spark, f"{tmp_path}/evaluation/{name}").read(), *sort_cols
        )

    confusion = read_output("confusion", "target", "pred")
    assert list(confusion["n"]) == [summary.tn, summary.fp, summary.fn, summary.tp]
    assert confusion["cell"][1] == "False Positives"
    densities = (
        read_output("score_density", "target", "bin")["density"]
        .to_numpy()
        .reshape(2, 25)
    )
    for label in (0, 1):
        class_scores = scores.loc[scores["label"] == label, "probability"]
        np.testing.assert_allclose(
            densities[label], np.histogram(class_scores, 25, density=True)[0]
        )
    roc = read_output("roc", "fp", "tp")
    assert np.trapezoid(roc["tpr"], roc["fpr"]) == pytest.approx(summary.auc)
    assert tuple(read_output("decision_point").iloc[0]) == (
        0.5,
        summary.fpr,
        summary.recall,
    )
    assert read_output("headline").iloc[0].to_dict() == {
        name: round(summary[name], 2) for name in ("precision", "recall", "f1", "auc")
    }
