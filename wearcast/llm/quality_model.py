"""A quality classifier trained on graded ratings, using ordinal regression on hashed text features.

Each hashed feature has one weight shared across all grades. Ordered thresholds on the resulting
score give the probability of reaching each grade, and the expected grade. Scoring a corpus takes a
single scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.arrays import (
    apply_in_slices,
    distinct_in_runs,
    to_list_array,
    mix64,
    counts_to_offsets,
    parent_indices,
)
from wearcast.llm.frames import select_id_and_text, sanitize_text
from wearcast.llm.ordinal import SparseRows, fit_ordinal, sigmoid
from wearcast.llm.words import Words, byte_class
from wearcast.operators.lookups import KeyedLookup
from wearcast.sources.staging import stage, staging_scope

MAX_EXAMPLES = 10_000
MAX_VALUES = 10_000_000
L2_PENALTY = 0.003
# Few words are predictive of the grade. Without an L1 penalty, noise from the rest dominates.
WORD_L1_PENALTY = 0.125
# Prefix lengths used as stems, so that inflected and punctuated forms of a word share features.
STEM_BYTES = (4, 5, 6, 7)

# A word's shape is the set of byte classes it contains, combined with its length class.
_BYTE_CLASSES = (
    lambda byte: byte.islower() or not byte.isascii(),
    bytes.isupper,
    bytes.isdigit,
    lambda byte: byte in b".,;:'\"()-",
    lambda byte: byte in b"!?",
    lambda byte: byte in b"#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_BITS = sum(
    byte_class(predicate) << bit for bit, predicate in enumerate(_BYTE_CLASSES)
).astype(np.uint8)
_LENGTH_CLASSES = 4
# Added to the word count to smooth frequencies, so that one unusual word cannot dominate.
_PRIOR_WORDS = 32
_N_SHAPES = _LENGTH_CLASSES << len(_BYTE_CLASSES)
_N_STYLE_FEATURES = _N_SHAPES + 2
_N_WORD_BUCKETS = 1 << 20
N_FEATURES = _N_STYLE_FEATURES + _N_WORD_BUCKETS

_EXAMPLES_PER_BLOCK = 1000
_FEATURES_SCHEMA = "columns array<int>, values array<float>"
_RATING_SCHEMA = "expected_grade double, tail_probability double"


@dataclass(frozen=True)
class QualityModel:
    """The observed ``grades`` in ascending order, their thresholds, and the shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def rate(self, spark: SparkSession, text: Column | str, min_grade: float) -> Column:
        """Predict a text's ``expected_grade`` and ``tail_probability``, P(grade >= ``min_grade``).

        Texts are not truncated, and identical texts get identical ratings. A text that is null or
        has no words gets the lowest grade. A model trained on no ratings returns a null expected
        grade and accepts every text.
        """
        broadcast_model = spark.sparkContext.broadcast(
            (self.grades, self.thresholds, self.weights)
        )

        @F.arrow_udf(_RATING_SCHEMA)
        def rate_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield apply_in_slices(
                    partial(_predict_ratings, *broadcast_model.value, min_grade), texts
                )

        return rate_quality(sanitize_text(text))

    def select(
        self, documents: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to rows that reach ``min_grade`` with probability at least ``min_probability``."""
        rating = self.rate(documents.sparkSession, "text", min_grade)
        return documents.filter(rating["tail_probability"] >= min_probability)


@staging_scope()
def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_values: int = MAX_VALUES,
    penalty: float = L2_PENALTY,
    word_lasso: float = WORD_L1_PENALTY,
) -> QualityModel:
    """Fit a model to ``ratings`` (``doc_id``, numeric ``grade``) for a subset of the documents.

    Training uses at most ``max_examples`` ratings, or fewer if their texts have more than
    ``max_values`` feature values in total. Sampling is hash-based, so it is independent of row
    order and partitioning. Duplicate rows count once, and different grades for one document are
    separate examples. Ratings are dropped if they contain a null or refer to an unknown document or
    a text with no words. If there is only one distinct grade, the model always predicts it.
    """
    grade = F.col("grade").cast("double")
    sample = (
        ratings.filter(F.col("doc_id").isNotNull() & (F.abs(grade) < float("inf")))
        .select(F.col("doc_id").cast("long"), grade)
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "grade")
        .limit(max_examples)
    )
    rated_docs = KeyedLookup(sample, ["doc_id"], max_examples).attach(
        select_id_and_text(documents), "inner"
    )
    features = stage(
        rated_docs.filter(F.col("text").rlike(r"\S"))
        .distinct()
        .select(
            F.xxhash64(*rated_docs.columns).alias("draw"),
            "grade",
            _extract_features("text").alias("x"),
        )
        .select("draw", "grade", "x.*")
    )
    feature_counts = (
        features.select("draw", F.size("values"))
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    sampled_hashes = feature_counts[0].to_numpy()[
        np.cumsum(feature_counts[1]) <= max_values
    ]
    hash_cutoff = F.lit(int(sampled_hashes[-1]) if len(sampled_hashes) else None)
    examples = features.filter(F.col("draw") <= hash_cutoff).orderBy("draw").toArrow()
    grades, levels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(N_FEATURES))
    lasso = np.repeat([0, word_lasso], [_N_STYLE_FEATURES, _N_WORD_BUCKETS])
    weights, thresholds = fit_ordinal(
        _blocks(examples), levels, N_FEATURES, penalty, lasso
    )
    return QualityModel(grades, thresholds, weights)


def hashed_features(texts: pa.Array) -> SparseRows:
    """Build one feature row per text: words, stems, word shape frequencies and repetition rates.

    Words and stems are lowercased and hashed. Their values are normalised by only the fourth root
    of their count, so a few informative words still matter in a long text. A text with no words
    gives an empty row.
    """
    words = Words(texts)
    lowercase_words = Words(pc.ascii_lower(texts))
    hashes = lowercase_words.hashes()
    term_buckets = [
        _bucket(hashes),
        *(_bucket(lowercase_words.stem_hashes(size)) for size in STEM_BYTES),
    ]
    buckets, bucket_offsets = distinct_in_runs(
        np.column_stack(term_buckets).ravel(), len(term_buckets) * words.offsets
    )
    n_buckets = np.diff(bucket_offsets)
    n_distinct_words = np.diff(distinct_in_runs(hashes, words.offsets)[1])

    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[:-1][words.counts > 0]] = 0
    n_distinct_bigrams = np.diff(
        distinct_in_runs(mix64(prev_hashes) + hashes, words.offsets)[1]
    )

    length_class = np.minimum((words.ends - words.starts) // 3, _LENGTH_CLASSES - 1)
    shapes = (
        words.flags(_BYTE_CLASS_BITS).astype(np.int64) * _LENGTH_CLASSES + length_class
    )
    shape_counts = np.bincount(
        words.text_of_word() * _N_SHAPES + shapes, None, len(texts) * _N_SHAPES
    )
    repeat_counts = (words.counts - n_distinct_words, words.counts - n_distinct_bigrams)
    style_counts = np.column_stack(
        [shape_counts.reshape(-1, _N_SHAPES), *repeat_counts]
    )
    style_row, style_column = np.nonzero(style_counts)

    word_row = parent_indices(n_buckets)
    rows = np.concatenate([style_row, word_row])
    columns = np.concatenate([style_column, _N_STYLE_FEATURES + buckets])
    frequencies = style_counts[style_row, style_column] / (
        words.counts[style_row] + _PRIOR_WORDS
    )
    values = np.concatenate([frequencies, n_buckets[word_row] ** -0.25])
    row_order = np.argsort(rows, kind="stable")
    offsets = counts_to_offsets(np.bincount(rows, minlength=len(texts)))
    return SparseRows(offsets, columns[row_order], values[row_order].astype(np.float32))


def _blocks(examples: pa.Table) -> list[SparseRows]:
    """Split the examples into fixed-size blocks.

    Spark's batch sizes vary between runs, which would make the fit's rounding nondeterministic.
    """
    blocks = []
    for start in range(0, examples.num_rows, _EXAMPLES_PER_BLOCK):
        (batch,) = (
            examples.slice(start, _EXAMPLES_PER_BLOCK).combine_chunks().to_batches()
        )
        columns, values = (
            batch[name].flatten().to_numpy() for name in ("columns", "values")
        )
        blocks.append(
            SparseRows(
                counts_to_offsets(batch["columns"].value_lengths()), columns, values
            )
        )
    return blocks


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes) % np.uint64(_N_WORD_BUCKETS)).astype(np.int32)


def _extract_features(text_column: str) -> Column:
    def build_feature_arrays(texts: pa.Array) -> dict:
        offsets, columns, values = hashed_features(texts)
        return {
            "columns": to_list_array(columns.astype(np.int32), offsets),
            "values": to_list_array(values, offsets),
        }

    @F.arrow_udf(_FEATURES_SCHEMA)
    def hash_features(texts: pa.Array) -> pa.Array:
        return apply_in_slices(build_feature_arrays, texts)

    return hash_features(text_column)


def _predict_ratings(
    grades: np.ndarray,
    thresholds: np.ndarray,
    weights: np.ndarray,
    min_grade: float,
    texts: pa.Array,
) -> dict:
    if not len(grades):
        null_grades = pa.nulls(len(texts), pa.float64())
        return {"expected_grade": null_grades, "tail_probability": np.ones(len(texts))}
    features = hashed_features(texts)
    scores = np.where(np.diff(features.offsets) > 0, features.times(weights), -np.inf)
    ones = np.ones(len(texts))
    tail_probs = np.column_stack(
        [ones, sigmoid(scores[:, None] - thresholds), 0 * ones]
    )
    return {
        "expected_grade": (-np.diff(tail_probs) * grades).sum(axis=1),
        "tail_probability": tail_probs[:, np.searchsorted(grades, min_grade)],
    }
