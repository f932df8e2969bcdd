"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
See the operators in ``wearcast.llm`` for how nulls, empty and very long texts, duplicate rows,
extra columns and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from wearcast.llm import jobs
from wearcast.llm.frames import configure_arrow_batch_size
from wearcast.llm.language import fit_language_model
from wearcast.llm.mixing import Census
from wearcast.llm.near_duplicates import drop_near_duplicates
from wearcast.sources.staging import stage
from wearcast.sources.tables import read_table


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, toxic and blank texts using a classifier trained on ``labels``."""
    configure_arrow_batch_size(spark)
    model = jobs.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return model.select(docs, jobs.CLEAN, jobs.MIN_CLEAN_PROBABILITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents detected as any language in ``lang``, regardless of their own label."""
    configure_arrow_batch_size(spark)
    return fit_language_model(docs).select(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. Upsampled documents appear as duplicate rows."""
    return jobs.build_default_mixture(Census.of(docs)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the segments with their IDs."""
    configure_arrow_batch_size(spark)
    return jobs.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_clean),
    ("language_id", keep_known_languages),
    ("near_duplicates", deduplicate),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
