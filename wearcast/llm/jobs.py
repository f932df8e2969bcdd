"""Jobs that run each operator on a full table in a data directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm import text_measures
from wearcast.llm.encoding import Vocabulary
from wearcast.llm.frames import configure_arrow_batch_size
from wearcast.llm.html_text import extract_articles
from wearcast.llm.language import fit_language_model
from wearcast.llm.mixing import (
    Census,
    Mixture,
    assign_cyclic_weights,
    plan_mixture,
    allocate_budget,
)
from wearcast.llm.near_duplicates import find_duplicate_groups
from wearcast.llm.packing import pack
from wearcast.llm.quality_model import QualityModel, fit_quality_model
from wearcast.llm.quality_rules import REPEATED_PHRASES, TOO_SHORT, plan_cascade
from wearcast.llm.token_files import read_token_files, write_token_files
from wearcast.llm.vector_search import VectorIndex, quantize
from wearcast.sources.staging import scratch_path
from wearcast.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"

# Ordinal grades derived from the ``quality`` and ``toxic`` columns of ``labels``.
JUNK, READABLE_BUT_TOXIC, CLEAN = range(3)
# Assumes that dropping a clean document costs three times as much as keeping a bad one.
MIN_CLEAN_PROBABILITY = 0.25

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_PER_WORD = 1.5
MAX_PASSES = 2


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean and ``kept`` flag."""
    documents = _read(spark, data_dir, "documents")
    model = train_quality_model(documents, _read(spark, data_dir, "labels"))
    rating = model.rate(spark, "text", min_grade=CLEAN)
    scored = documents.select("doc_id", rating.alias("rating")).select(
        "doc_id", "rating.*"
    )
    return scored.withColumn("kept", F.col("tail_probability") >= MIN_CLEAN_PROBABILITY)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 2,048-token training sequences."""
    return pack_documents(_read(spark, data_dir, "documents")).drop("ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantised inner product."""
    embeddings = _read(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return VectorIndex.build(vectors).top_k(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return find_duplicate_groups(
        _read(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and its results for the two base rules and all rules."""
    documents = _read(spark, data_dir, "documents")
    metrics = (
        text_measures.n_words,
        text_measures.word_chars,
        text_measures.n_symbols,
        text_measures.n_dup_lines,
        text_measures.n_repeat_words,
    )
    result = plan_cascade(documents, reported=metrics).judge("text")
    evaluated = documents.select("doc_id", result.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    too_short = F.col("n_words") < TOO_SHORT.low
    repetitive = 100 * F.col("n_repeat_words") > REPEATED_PHRASES.high * F.col(
        "n_words"
    )
    cols = [metric.__name__ for metric in metrics]
    return evaluated.select(
        "doc_id", *cols, (too_short | repetitive).alias("base_failed"), "kept"
    )


def token_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token files, then read back each document's position."""
    path = (
        f"{output_dir}/token_corpus"
        if output_dir
        else scratch_path(spark, "token-corpus")
    )
    write_token_files(
        _read(spark, data_dir, "documents"), load_vocabulary(end_id=2), path
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split."""
    documents = _read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    prediction = fit_language_model(documents.filter(~held_out)).identify(spark, "text")
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return scored.select("doc_id", "held_out", "verdict.*")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_articles(_read(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    corpus_stats = Census.of(_read(spark, data_dir, "documents"))
    n_sampled = (F.col("copies") * F.col("size")).alias("taken")
    report = build_default_mixture(corpus_stats).report(corpus_stats)
    return report.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on the ``quality`` and ``toxic`` columns of ``labels``."""
    readable_grade = F.when(F.col("toxic") > 0, READABLE_BUT_TOXIC).otherwise(CLEAN)
    grade = F.when(F.col("quality") > 0, readable_grade).when(
        F.col("quality") <= 0, JUNK
    )
    return fit_quality_model(documents, labels.select("doc_id", grade.alias("grade")))


def build_default_mixture(stats: Census) -> Mixture:
    """Allocate 150% of the total word count by cyclic weights 5, 2, 1, with at most two passes."""
    n_words = stats.sources.agg(F.sum("source_size")).first()[0] or 0
    weighted = assign_cyclic_weights(stats.sources, SOURCE_WEIGHTS)
    return plan_mixture(
        stats, allocate_budget(weighted, BUDGET_PER_WORD * n_words, MAX_PASSES)
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each chunk with its token ids and their checksum."""
    chunks = pack(documents, load_vocabulary(end_id=1))
    pos_cols = ("sequence_id", "offset", "doc_position")
    return chunks.select(
        "doc_id", "start", "length", _ids_crc32(), "doc_tokens", *pos_cols, "ids"
    )


def load_vocabulary(end_id: int, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production tokenizer from ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(os.path.join(directory, TOKENIZER_FILE), end_id)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_table(spark, data_dir, table)


def _ids_crc32() -> Column:
    return F.crc32("ids").alias("ids_crc32")
