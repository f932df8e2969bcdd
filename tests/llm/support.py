"""Synthetic texts and DataFrame helpers for the text operator tests."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from wearcast.llm.definitions import definition
from wearcast.llm.encoding import Vocabulary
from wearcast.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "12 34 ... !!",
    "no break here ΣΊΣΥΦΟΣ İ ß é ́ 😀 日本語",
    "it's <|endoftext|> we'll\x00stop",
    "x" * 3000,
    "same line\n\nsame line\n \n \nsame line\r\nsame line",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row size key draw copies part ids start length position node score rank tree place "
    "passes threshold target document keys json paths layout kept grade"
).split()


def table(
    spark: SparkSession, rows: list[tuple], schema: str, n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    columns = StructType.fromDDL(schema).names
    df = create_small_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).coalesce(n_partitions)
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMN_NAMES if name not in columns}
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, list(rows), "doc_id bigint, text string")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba ri to mel an su ke"
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_reference_encoder(vocabulary: Vocabulary):
    """Return a reference encoder that tokenizes each text in full, without memoization."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    eos_ids = [vocabulary.end_id]
    return (
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
        + eos_ids
    )


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for view in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        return conn.sql(definition(query_name)).to_arrow_table()
