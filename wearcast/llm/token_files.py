"""Write and read a corpus as bit-packed token files ordered by ``doc_id``, with I/O on the executors.

Each task attempt writes uniquely named files. The manifest, a Parquet table committed by Spark, is
the source of truth for which files belong to the corpus, so executor loss and task retries are safe.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.llm.arrays import to_binary_array, iter_slices
from wearcast.llm.encoding import ENCODE_SLICE_BYTES, Vocabulary
from wearcast.llm.frames import (
    WorkerSingleton,
    select_id_and_text,
    with_partition_offset,
)
from wearcast.llm.token_format import TokenReader, TokenWriter
from wearcast.settings import SHUFFLE_PARTITIONS
from wearcast.sources.folders import Folder
from wearcast.sources.staging import stage

IDS_PER_FILE = 1 << 26

_IDS_PER_READ = 1 << 18
_FILES_SCHEMA = "file string, place bigint, n_documents bigint, n_tokens bigint, first_doc_id bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

Batches = Iterable[pa.RecordBatch]


def write_token_files(
    documents: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    ids_per_file: int = IDS_PER_FILE,
) -> DataFrame:
    """Tokenize all documents into a new folder and return the manifest, with one row per file.

    The manifest lists each file's name, ``n_documents``, ``n_tokens``, ``first_doc_id`` and global
    token offset ``start``. The writer rolls over after the first slice of documents that brings a
    file to at least ``ids_per_file`` tokens. ``path`` must be accessible to both Spark and PyArrow.

    Null or empty text encodes to just the end token, and text is never truncated or split. Every
    row is written: null ids sort first, and duplicate ids are ordered by a hash of their text. Other
    columns are ignored, and empty input gives an empty manifest. A completed corpus is never
    overwritten.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{path} already holds a corpus")
    (folder / "tokens").create()
    write = partial(
        _write_partition,
        vocabulary.encoder(spark),
        vocabulary.bits(),
        _resolve_uri(folder / "tokens"),
        ids_per_file,
    )
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    # Salt the range key with the source partition id so heavily duplicated rows don't skew one task.
    files_df = stage(
        select_id_and_text(documents)
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(SHUFFLE_PARTITIONS.get(spark), *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write, _FILES_SCHEMA)
        .withColumn("part", F.spark_partition_id())
    )
    running_total = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("place"))
    start = F.col("part_start") + running_total - F.col("n_tokens")
    manifest_df = with_partition_offset(files_df, F.col("n_tokens")).select(
        "file", "first_doc_id", "n_documents", "n_tokens", start.alias("start")
    )
    manifest_df.write.parquet((folder / "manifest").path)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the corpus manifest, raising ``FileNotFoundError`` if the write did not complete."""
    manifest_folder = Folder(spark, path) / "manifest"
    if not (manifest_folder / "_SUCCESS").exists():
        raise FileNotFoundError(f"{path} holds no finished corpus")
    return spark.read.parquet(manifest_folder.path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document, with its token ``ids``, token count and global offset ``start``.

    Token ids are unpacked to unsigned little-endian 32-bit integers.
    """
    files_df = read_manifest(spark, path).select("file", "start")
    read = partial(_read_partition, _resolve_uri(Folder(spark, path) / "tokens"))
    return files_df.repartition(SHUFFLE_PARTITIONS.get(spark)).mapInArrow(
        read, _DOCUMENTS_SCHEMA
    )


def _resolve_uri(folder: Folder) -> str:
    return folder.file_system.resolvePath(folder.hadoop_path).toUri().toASCIIString()


def _write_partition(
    encoder: WorkerSingleton,
    bits: int,
    folder_uri: str,
    ids_per_file: int,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    file_system, folder = fs.FileSystem.from_uri(folder_uri)
    slices = (
        batch[rows]
        for batch in batches
        if batch.num_rows
        for rows in iter_slices(batch["text"], min(ENCODE_SLICE_BYTES, ids_per_file))
    )
    for file_index, first_slice in enumerate(slices):
        file_name = f"{uuid.uuid4().hex}.tokens"
        with file_system.open_output_stream(f"{folder}/{file_name}") as stream:
            writer = TokenWriter(stream, bits)
            for documents in chain([first_slice], slices):
                writer.add(
                    documents["doc_id"], *encoder.get().encode(documents["text"])
                )
                if writer.n_ids >= ids_per_file:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file": [file_name],
                "place": [file_index],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_ids],
                "first_doc_id": first_slice["doc_id"][:1],
            }
        )


def _read_partition(folder_uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    file_system, folder = fs.FileSystem.from_uri(folder_uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{folder}/{entry['file']}") as file:
            reader = TokenReader(file)
            boundaries = (
                np.flatnonzero(np.diff(reader.offsets[:-1] // _IDS_PER_READ)) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(reader.doc_ids)]):
                offsets = reader.offsets[start : end + 1]
                ids = reader.read(offsets[0], offsets[-1]).astype("<u4", copy=False)
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(ids, offsets - offsets[0]).cast(
                            pa.binary()
                        ),
                    }
                )
