"""Test cross-parsing against naive substring search, and language ID on held-out texts."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table
from wearcast.llm import jobs
from wearcast.llm.language import LanguageModel, fit_language_model
from wearcast.llm.suffix_automaton import (
    LANE_BYTES,
    SuffixAutomaton,
    normalize_letters,
    to_lanes,
)
from wearcast.sources.tables import read_table

# Syllables for three synthetic languages.
LANGUAGES = {"aa": "ba ri to mel an", "bb": "ab ir ot lem na", "cc": "да ми ло су"}
LABELLED_SCHEMA = "lang string, text string"


def predict_languages(model: LanguageModel, df) -> list:
    prediction_col = model.identify(df.sparkSession, "text").alias("verdict")
    return df.select(prediction_col).select("verdict.*").collect()


def count_phrases_naive(text: bytes, sample: bytes) -> int:
    n_phrases = 0
    while text:
        match_length = max(
            length for length in range(len(text) + 1) if text[:length] in sample
        )
        text, n_phrases = text[max(match_length, 1) :], n_phrases + 1
    return n_phrases


@settings(deadline=None)
@given(
    st.text("abc", max_size=60),
    st.text("abcd", min_size=1, max_size=60),
    st.integers(1, 9),
)
def test_automaton_phrase_counts_match_naive_search(sample, text, repeats):
    sample, text = sample.encode(), text.encode() * repeats
    lanes, _ = to_lanes(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    chunks = (
        text[start : start + LANE_BYTES] for start in range(0, len(text), LANE_BYTES)
    )

    actual = SuffixAutomaton(sample).count_phrases(lanes)
    assert actual.tolist() == [count_phrases_naive(chunk, sample) for chunk in chunks]


def test_normalization_keeps_only_letters_and_word_boundaries():
    data, offsets = normalize_letters(pa.array(["Ça VA, 12 fois!", "", "- b"]))

    assert (data.tobytes().decode(), offsets.tolist()) == (
        " ça va fois   b",
        [0, 13, 14, 16],
    )


def test_language_id_handles_unseen_and_edge_case_texts(spark):
    rng = random.Random(0)
    train_rows = [
        (lang, generate_text(rng, 80, LANGUAGES[lang]))
        for lang in ["aa"] * 30 + ["bb", "cc"] * 4
    ]
    train_rows += [
        *train_rows[:5],
        (None, "unlabelled"),
        ("und", "unknown"),
        ("dd", None),
        ("dd", "1 2"),
    ]
    model = fit_language_model(
        table(spark, train_rows, LABELLED_SCHEMA), max_examples=20, sample_bytes=4000
    )
    texts = [
        generate_text(rng, n_words, LANGUAGES[lang])
        for n_words in (6, 200_000)
        for lang in LANGUAGES
    ]
    test_df = documents(
        spark, enumerate([*texts, "日本語のテキスト", *EDGE_CASE_TEXTS])
    )
    predictions = predict_languages(model, test_df)

    assert [row.lang_pred for row in predictions[:6]] == list(LANGUAGES) * 2
    assert (
        min(row.score for row in predictions[:6]) > 0.7 and predictions[6].score < 0.1
    )
    assert [predictions[7 + index] for index in (0, 1, 2, 5)] == [
        ("und", 0.0, None)
    ] * 4
    assert all(0 <= row.score <= 1 for row in predictions)
    assert model.select(test_df.filter("doc_id < 10")).collect() == test_df.head(6)
    assert [
        row.doc_id for row in model.select(test_df, ["cc"], min_score=0.5).collect()
    ] == [2, 5]
    assert len(model.samples["aa"]) == 4000
    assert (
        fit_language_model(table(spark, train_rows[::-1], LABELLED_SCHEMA, 1), 20, 4000)
        == model
    )


def test_language_id_handles_ties_and_empty_model(spark):
    docs_df = documents(spark, [(1, "abab")])
    tied_model = LanguageModel({"aa": b" abab", "bb": b" abab"})

    assert predict_languages(tied_model, docs_df)[0][:2] == ("aa", 0.4)
    assert predict_languages(tied_model, documents(spark, [])) == []
    assert predict_languages(
        fit_language_model(table(spark, [], LABELLED_SCHEMA)), docs_df
    ) == [("und", 0.0, None)]


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, tmp_path):
    docs_df = read_table(spark, medium_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    masked_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "hidden").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = (
        jobs.document_languages(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .filter("held_out")
    )

    assert (
        predictions_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        >= 0.98
    )
