"""Tests for the ordinal classifier: parameter recovery and predictions on unseen documents."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table
from wearcast.llm import jobs
from wearcast.llm.ordinal import SparseRows, fit_ordinal
from wearcast.llm.quality_model import fit_quality_model, hashed_features
from wearcast.settings import Setting
from wearcast.sources.tables import read_table

RATINGS_SCHEMA = "doc_id bigint, grade double"


def predict_ratings(model, df, min_grade: float) -> list:
    rating_col = model.rate(df.sparkSession, "text", min_grade).alias("rating")
    return df.select(rating_col).select("rating.*").collect()


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-2, 0, 0.5, 2]
    labels = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    blocks = [
        SparseRows(
            np.arange(0, chunk.size + 1, 3),
            np.tile([0, 2, 4], len(chunk)),
            chunk.ravel(),
        )
        for chunk in np.array_split(x, 3)
    ]
    fitted_params = fit_ordinal(blocks, labels, n_columns=5, penalty=0.01)

    np.testing.assert_allclose(fitted_params[0], [1.5, 0, -1, 0, 0], atol=0.06)
    np.testing.assert_allclose(fitted_params[1], thresholds, atol=0.06)


def test_fit_handles_widely_varying_feature_scales():
    rng = np.random.default_rng(1)
    scales = np.logspace(-3, 3, 30)
    x = rng.normal(size=(10_000, len(scales)))
    labels = np.searchsorted([-1, 1], 0.5 * x.sum(axis=1) + rng.logistic(size=len(x)))
    column_indices = np.tile(np.arange(len(scales)), len(x))
    features = SparseRows(
        np.arange(0, x.size + 1, len(scales)), column_indices, (x * scales).ravel()
    )
    weights, thresholds = fit_ordinal([features], labels, len(scales) + 1, penalty=0)

    np.testing.assert_allclose(weights[:-1] * scales, 0.5, atol=0.1)
    np.testing.assert_allclose([*thresholds, weights[-1]], [-1, 1, 0], atol=0.1)


def test_lasso_selects_informative_features_with_more_features_than_samples():
    rng, n_columns = np.random.default_rng(2), 3000
    x = rng.normal(size=(1000, n_columns))
    labels = np.searchsorted(
        [-1, 1], 2 * (x[:, 7] - x[:, 2900]) + rng.logistic(size=len(x))
    )
    column_indices = np.tile(np.arange(n_columns), len(x))
    features = SparseRows(
        np.arange(0, x.size + 1, n_columns), column_indices, x.ravel()
    )
    weights, _ = fit_ordinal([features], labels, n_columns, penalty=0, lasso=60)

    assert (
        np.flatnonzero(weights).tolist() == [7, 2900] and weights[7] > 0 > weights[2900]
    )
    assert not fit_ordinal([features], labels, n_columns, penalty=0, lasso=1e6)[0].any()


def test_filters_out_unseen_variants_of_toxic_stems(spark):
    rng = random.Random(3)

    def make_text(is_toxic: bool) -> str:
        # Synthetic toxic words: one of two stems followed by a unique suffix.
        toxic_words = (
            rng.choice(["grolk", "snurv"]) + generate_text(rng, 5) for _ in range(3)
        )
        benign_words = (generate_text(rng, 6) for _ in range(3))
        trailing_words = (
            word.replace(" ", "")
            for word in (toxic_words if is_toxic else benign_words)
        )
        return " ".join([generate_text(rng, rng.randint(30, 1500)), *trailing_words])

    docs_df = documents(
        spark, [(doc_id, make_text(doc_id % 5 == 0)) for doc_id in range(400)]
    )
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(300)]
    model = jobs.train_quality_model(
        docs_df, table(spark, labels, "doc_id bigint, quality int, toxic int")
    )
    filtered_df = model.select(
        docs_df.filter("doc_id >= 300"), jobs.CLEAN, jobs.MIN_CLEAN_PROBABILITY
    )

    assert [row.doc_id for row in filtered_df.collect()] == [
        n for n in range(300, 400) if n % 5
    ]


def test_classifies_unseen_texts_into_four_grades(spark):
    rng, grades = random.Random(0), [1, 2, 3, 5]

    def make_text(level: int) -> str:
        return (
            generate_text(rng, 10 + 30 * level)
            + " "
            + generate_text(rng, 100 - 30 * level, "# $ X 9")
        )

    train_rows = [(doc_id, make_text(doc_id % 4)) for doc_id in range(200)]
    ratings = [(doc_id, grades[doc_id % 4]) for doc_id in range(200)] * 2
    ratings += [(None, 1), (5, None), (6, math.nan), (999, 9), (300, 9)]
    train_df = documents(
        spark, [*train_rows, *train_rows[:9], (300, None), (None, "no id")]
    )
    model = fit_quality_model(train_df, table(spark, ratings, RATINGS_SCHEMA))
    test_df = documents(
        spark, [(doc_id, make_text(doc_id % 4)) for doc_id in range(40)]
    )

    assert model.grades.tolist() == grades and (np.diff(model.thresholds) > 0).all()
    assert [
        round(row.expected_grade) for row in predict_ratings(model, test_df, 3)
    ] == grades * 10
    filtered_df = model.select(test_df, min_grade=3)
    assert filtered_df.columns == test_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [
        n for n in range(40) if n % 4 >= 2
    ]

    edge_case_ratings = predict_ratings(
        model,
        documents(spark, enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 300_000)])),
        2,
    )
    assert edge_case_ratings[:3] == [(1.0, 0.0)] * 3
    assert all(
        0.999 < grade < 5.001 and 0 <= tail_prob <= 1
        for grade, tail_prob in edge_case_ratings
    )


def test_fit_is_independent_of_partitioning_and_batch_size(spark, limits):
    rng = random.Random(4)
    docs_df = documents(
        spark, [(doc_id, generate_text(rng, 80)) for doc_id in range(90)]
    )
    ratings_df = table(
        spark, [(doc_id, doc_id % 3) for doc_id in range(90)], RATINGS_SCHEMA
    )
    baseline_model = fit_quality_model(docs_df, ratings_df)
    limits({Setting("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000): 7})
    refit_model = fit_quality_model(docs_df.repartition(5), ratings_df)

    assert np.array_equal(baseline_model.weights, refit_model.weights)
    assert np.array_equal(baseline_model.thresholds, refit_model.thresholds)


def test_training_sample_is_capped_by_max_examples_and_max_values(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 3000) for _ in range(12)]
    docs_df = documents(spark, enumerate(texts))
    values_per_text = hashed_features(pa.array(texts)).offsets[1]
    ratings_df = table(
        spark, [(doc_id, doc_id) for doc_id in range(12)], RATINGS_SCHEMA
    )

    assert len(fit_quality_model(docs_df, ratings_df, max_examples=5).grades) == 5
    assert (
        len(
            fit_quality_model(
                docs_df, ratings_df, max_values=7 * values_per_text // 2
            ).grades
        )
        == 3
    )


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, 1.0)), ([(1, 0.0)], (0.0, 0.0))]
)
def test_predictions_are_constant_with_fewer_than_two_grades(spark, ratings, expected):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs_df, table(spark, ratings, RATINGS_SCHEMA))

    assert predict_ratings(model, docs_df, min_grade=1) == [expected] * 2
    assert model.select(documents(spark, []), min_grade=1).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = jobs.train_quality_model(docs_df, labels_df.filter("doc_id % 3 > 0"))
    test_df = docs_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    is_readable = (
        model.rate(spark, "text", jobs.READABLE_BUT_TOXIC)["tail_probability"] >= 0.5
    )

    assert (
        test_df.agg(
            F.avg((is_readable == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        >= 0.98
    )
    assert jobs.quality_grades(spark, medium_dir).dropna().count() == docs_df.count()
