"""Test shared-scan model fitting against reference solvers that fit one model at a time."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tests.support import brute_force, tables
from tests.support.compare import assert_same_rows, run_reference_sql, to_pandas
from wearcast.layout import TERM_NAMES
from wearcast.operators import group_models
from wearcast.operators.logistic import Fit, Objective, TrainingSet
from wearcast.operators.tuning import c_grid
from wearcast.plans import classifiers, fitting
from wearcast.plans.machine_models import fit_per_asset, score_per_asset
from wearcast.settings import MAX_GROUP_ROWS
from wearcast.sources.outputs import VersionedTable


def get_coefficients(df: pd.DataFrame) -> np.ndarray:
    return df.set_index("term")["coefficient"][list(TERM_NAMES)].to_numpy()


def test_coefficients_match_mllib(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 2))
    y = (x @ [1.5, -1] + rng.logistic(size=400) > 1).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "label": y}))
    with TrainingSet(df, ["a", "b"], "label") as training_set:
        (coefs,) = training_set.fit([Fit(Objective(c=0.1, weights=(0.25, 0.75)))])

    weighted_df = df.withColumn("weight", 0.25 + 0.5 * F.col("label"))
    reg_param = 1 / (0.1 * (0.25 + 0.5 * y).sum())
    params = {
        "regParam": reg_param,
        "standardization": False,
        "weightCol": "weight",
        "tol": 1e-12,
    }
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(weighted_df)
    model = LogisticRegression(**params).fit(assembled_df)
    assert_allclose(coefs, [model.intercept, *model.coefficients], atol=1e-6)


def test_fit_converges_with_separable_classes_and_outlier(spark):
    x = np.array([[-3.0], [-1], [-0.2], [0.1], [2], [400]])
    y = np.array([0, 0, 0, 1, 1, 1])
    objectives = [
        Objective(1e4),
        Objective(1e-4),
        Objective(1e4, (0, 1), penalize_intercept=True),
    ]
    df = spark.createDataFrame(pd.DataFrame({"x": x[:, 0], "label": y}))
    with TrainingSet(df, ["x"], "label") as training_set:
        fitted_coefs = training_set.fit([Fit(objective) for objective in objectives])

    for coefs, objective in zip(fitted_coefs, objectives):
        expected = brute_force.fit(
            x, y, objective.c, objective.weights, objective.penalize_intercept
        )
        assert_allclose(coefs, expected, atol=1e-5)


def test_duplicate_features_split_coefficient_evenly_at_scale(spark):
    df = spark.range(2000).selectExpr(
        "sin(id) AS x", "int(sin(id) + cos(3 * id) > 1) AS label"
    )
    large_scale_objective = Objective(c=1e4, weights=(1e9, 1e9))
    with TrainingSet(
        df.withColumn("twin", F.col("x")), ["x", "twin"], "label"
    ) as training_set:
        (coefs,) = training_set.fit([Fit(large_scale_objective)])

    pdf = to_pandas(df)
    intercept, slope = brute_force.fit(
        pdf[["x"]].to_numpy(), pdf["label"].values, 1e9, (1, 1)
    )
    assert_allclose(coefs, [intercept, slope / 2, slope / 2], atol=1e-4)


def test_cached_blocks_are_recomputed_after_executor_loss(spark):
    df = spark.range(2000).selectExpr(
        "sin(id) AS x", "int(sin(id) + cos(3 * id) > 1) AS label"
    )
    with TrainingSet(df, ["x"], "label") as training_set:
        expected = training_set.fit([Fit(Objective())])
        jsc = spark.sparkContext._jsc
        (rdd_id,) = jsc.getPersistentRDDs().keySet()
        jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)

        assert_allclose(training_set.fit([Fit(Objective())]), expected)


def test_fit_with_and_without_intercept_penalty(spark, awkward_dir):
    x, y = brute_force.examples(awkward_dir)
    fits = dict(
        iter(
            to_pandas(fitting.fit_logistic(spark, awkward_dir)).groupby(
                "penalize_intercept"
            )
        )
    )

    for penalized in (True, False):
        expected = brute_force.fit(x, y, penalize_intercept=penalized)
        assert_allclose(get_coefficients(fits[penalized]), expected, atol=1e-7)


def test_regularization_path_matches_reference(spark, small_dir):
    x, y = brute_force.examples(small_dir)
    path_df = to_pandas(fitting.regularization_path(spark, small_dir))

    for step, c in enumerate(np.logspace(-4, 4, 10)):
        step_df = path_df[path_df["step"] == step]
        assert_allclose(step_df["c"], c)
        assert_allclose(
            get_coefficients(step_df), brute_force.fit(x, y, c, (1, 1), True), atol=1e-6
        )


def test_cross_validation_selects_regularization_by_accuracy(spark, awkward_dir):
    x, y = brute_force.examples(awkward_dir)
    actual = to_pandas(fitting.fit_logistic_cv(spark, awkward_dir), "step")

    accuracies = [
        brute_force.two_fold_accuracy(x, y, c, (1, 1), True) for c in c_grid()
    ]
    best_step = int(np.argmax(accuracies))
    refit_coefs = brute_force.fit(x, y, c_grid()[best_step], (1, 1), True)
    losses = np.full(10, np.nan)
    losses[best_step] = brute_force.log_loss(brute_force.log_odds(refit_coefs, x), y)
    assert_allclose(actual["mean_accuracy"], accuracies)
    assert_allclose(actual["refit_log_loss"], losses)
    assert list(actual.index[actual["chosen"]]) == [best_step]


def test_nested_grid_search_matches_reference(spark, awkward_dir):
    actual = to_pandas(fitting.grid_search(spark, awkward_dir), "candidate")
    expected = brute_force.search(*brute_force.examples(awkward_dir))

    assert_allclose(actual["mean_f1"], expected)
    assert list(actual.index[actual["best"]]) == [actual["mean_f1"].idxmax()]
    assert tuple(actual.loc[11, ["cs", "weight_0", "penalize_intercept"]]) == (
        10,
        0.25,
        False,
    )


def test_fits_per_asset_models_with_fleet_fallback(
    spark, awkward_dir, tight_limits, tmp_path
):
    actual = to_pandas(fit_per_asset(spark, awkward_dir, str(tmp_path)))
    saved_models = to_pandas(
        VersionedTable(spark, f"{tmp_path}/asset_models").read()
    ).set_index("asset_id")
    scores = to_pandas(
        score_per_asset(spark, awkward_dir, str(tmp_path)), "asset_id", "seq"
    )

    fitted_ids = set()
    for asset_id, history in brute_force.load_history(awkward_dir).groupby("asset_id"):
        train_df = history.query("usable")
        if train_df["label"].nunique() == 2:
            x = brute_force.inputs(train_df, history)
            model_df = actual[actual["asset_id"] == asset_id]
            expected = brute_force.fit(
                brute_force.standardise(x, x), train_df["label"].to_numpy()
            )
            assert_allclose(get_coefficients(model_df), expected, atol=1e-6)
            assert set(model_df["n"]) == {len(train_df)}
            assert_allclose(
                saved_models.loc[asset_id, "means"], x.mean(axis=0), atol=1e-9
            )
            assert (
                saved_models.loc[asset_id, "median_sum"]
                == history["sum_of_variables"].median()
            )
            logits = brute_force.log_odds(expected, brute_force.standardise(x, x))
            assert_allclose(
                scores["probability"][train_df.index],
                brute_force.probability(logits),
                1e-5,
            )
            fitted_ids.add(asset_id)
    assert (
        set(actual["asset_id"])
        == set(scores.query("own_model")["asset_id"])
        == fitted_ids
    )
    assert len(fitted_ids) >= 5
    fallback_index = scores.index[~scores["asset_id"].isin(fitted_ids)]
    fleet_scores = to_pandas(
        run_reference_sql("score_readings", awkward_dir), "asset_id", "seq"
    )
    assert len(fallback_index) > 0
    assert_allclose(
        scores["probability"][fallback_index],
        fleet_scores["probability"][fallback_index],
    )


def test_in_sample_flags_only_asset_model_training_rows(spark, tmp_path):
    rows = [tables.make_reading(1, seq, seq, fail=seq == 5) for seq in range(9)] + [
        tables.make_reading(2, 1)
    ]
    data_dir = tables.write(
        tmp_path, readings=rows[:6], stored_models=tables.stored_models()
    )
    fit_per_asset(spark, data_dir, str(tmp_path))
    scores = score_per_asset(
        spark, tables.write(tmp_path, readings=rows[6:]), str(tmp_path)
    )

    flags = [(row.own_model, row.in_sample) for row in sorted(scores.collect())]
    assert flags == [(True, True)] * 6 + [(True, False)] * 3 + [(False, False)]


def test_large_groups_do_not_rescan_input_per_batch(spark, limits, monkeypatch):
    limits({MAX_GROUP_ROWS: 2})
    monkeypatch.setattr(group_models, "GROUPS_PER_BATCH", 2)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(150).selectExpr(
        "id % 5 AS key", "sin(id) AS x", "int(id % 3 = 0) AS y"
    )
    actual = group_models.fit_by_group(
        df.mapInArrow(count_rows, df.schema), ["key"], ["x"], "y"
    )

    coefs = dict(actual.collect())
    for key, group in to_pandas(df).groupby("key"):
        assert_allclose(
            coefs[key],
            brute_force.fit(group[["x"]].values, group["y"].values),
            atol=1e-6,
        )
    assert rows_read.value == 2 * 150


def test_recalibration_matches_reference(spark, awkward_dir, limits):
    limits({MAX_GROUP_ROWS: 150})
    actual = to_pandas(classifiers.recalibrate_scores(spark, awkward_dir)).set_index(
        "classifier_id"
    )
    cases = to_pandas(run_reference_sql("valid_cases", awkward_dir))

    assert sorted(actual.index) == [1, 2, 3, 4]
    for classifier_id, row in actual.iterrows():
        group = cases[cases["classifier_id"] == classifier_id]
        clipped, y = (
            group["prob_pos"].clip(1e-6, 1 - 1e-6).to_numpy(),
            group["target"].to_numpy(),
        )
        raw_logits = np.log(clipped / (1 - clipped))
        intercept, slope = brute_force.fit(raw_logits[:, None], y, weights=(1, 1))
        losses = [
            brute_force.log_loss(z, y)
            for z in (raw_logits, slope * raw_logits + intercept)
        ]
        assert_allclose(row, [len(group), slope, intercept, *losses], atol=1e-7)


def test_onset_model_meets_minimum_holdout_auc(spark, medium_dir):
    actual = to_pandas(fitting.fit_onset_model(spark, medium_dir))
    non_failure_keys = brute_force.load_history(medium_dir).query("fail == False")[
        ["asset_id", "seq"]
    ]
    test_df = actual.query("split == 'test'")

    expected = to_pandas(run_reference_sql("chronological_split", medium_dir)).merge(
        non_failure_keys
    )
    assert_same_rows(actual.drop(columns="probability"), expected)
    assert actual["probability"].between(0, 1).all()
    assert (
        brute_force.auc(test_df["probability"].to_numpy(), test_df["label"].to_numpy())
        >= 0.75
    )


@pytest.mark.parametrize(
    "job",
    [fitting.fit_logistic, fitting.fit_logistic_cv, fitting.grid_search, fit_per_asset],
)
def test_fit_returns_empty_result_without_positive_labels(spark, tmp_path, job):
    data_dir = tables.write(
        tmp_path, readings=[tables.make_reading(1, seq, seq) for seq in range(12)]
    )

    assert job(spark, data_dir).isEmpty()
