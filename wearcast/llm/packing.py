"""Sequence packing: concatenate document tokens and split them into fixed-length sequences.

The first pass tokenises the documents and computes token positions within each partition. Prefix
sums over the partition totals convert these to offsets in one global stream, from which the second
pass computes the sequence boundaries. No sort or shuffle of the documents is required, and only the
final training sequence needs padding.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    iter_slices,
)
from wearcast.llm.encoding import ENCODE_SLICE_BYTES, Vocabulary
from wearcast.llm.frames import (
    WorkerSingleton,
    select_id_and_text,
    compute_partition_offsets,
)
from wearcast.sources.staging import stage

SEQUENCE_LENGTH = 2048

_TOKENS_SCHEMA = "doc_id bigint, position bigint, ids binary, n_tokens bigint"
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, doc_position bigint, ids binary"
)

Batches = Iterable[pa.RecordBatch]


def pack(
    documents: DataFrame, vocabulary: Vocabulary, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens, returning one row per piece.

    A piece is the part of one document that falls in one sequence. It has its token ``ids``, their
    count ``length``, its ``start`` among the ``doc_tokens`` tokens of document ``doc_id``, and its
    ``offset`` in sequence ``sequence_id``. ``doc_position`` is the document's offset in the global
    stream. Ids are little-endian uint32 values, readable with ``numpy.frombuffer(ids, "<u4")``.

    Documents stay in partition order. A null or empty text yields only the end-of-document token,
    and a long text spans multiple sequences. Every row is packed, even if its id is null or
    duplicated; ``doc_position`` distinguishes duplicates. Other columns are ignored, and empty
    input gives empty output.
    """
    if length < 1:
        raise ValueError("A sequence must hold at least one token")
    id_type = np.min_scalar_type(2 ** vocabulary.bits() - 1).newbyteorder("<")
    tokenize = partial(_tokenize, vocabulary.encoder(documents.sparkSession), id_type)
    # Staging fixes the row order, so a retried second-pass task sees the same offsets.
    tokens = stage(
        select_id_and_text(documents)
        .mapInArrow(tokenize, _TOKENS_SCHEMA)
        .withColumn("part", F.spark_partition_id())
    )
    partition_offsets = compute_partition_offsets(tokens, F.col("n_tokens"))
    part_starts = np.zeros(max(partition_offsets, default=0) + 1, np.int64)
    part_starts[list(partition_offsets)] = list(partition_offsets.values())
    return tokens.mapInArrow(
        partial(_split_into_pieces, part_starts, id_type, length), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack`` into one row per sequence, ready for a data loader.

    ``input_ids`` has exactly ``length`` ids: ``n_tokens`` tokens followed by padding.
    ``boundaries`` has one struct per piece, for deriving attention masks and position ids.
    """
    boundary = F.struct("offset", "length", "doc_id", "start").alias("boundary")
    sorted_pieces = F.array_sort(F.collect_list(F.struct(boundary, "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        F.rpad(token_ids, 4 * length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "input_ids"
        ),
        "n_tokens",
        F.col("pieces.boundary").alias("boundaries"),
    )


def _tokenize(
    encoder: WorkerSingleton, id_type: np.dtype, batches: Batches
) -> Iterator[pa.RecordBatch]:
    position = 0
    for batch in batches:
        for rows in iter_slices(batch["text"], ENCODE_SLICE_BYTES):
            ids, offsets = encoder.get().encode(batch["text"][rows])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "position": position + offsets[:-1],
                    "ids": to_binary_array(ids.astype(id_type), offsets).cast(
                        pa.binary()
                    ),
                    "n_tokens": np.diff(offsets),
                }
            )
            position += len(ids)


def _split_into_pieces(
    part_starts: np.ndarray, id_type: np.dtype, length: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for documents in (
        batch[rows] for batch in batches for rows in iter_slices(batch["ids"])
    ):
        doc_starts = (
            part_starts[documents["part"].to_numpy()] + documents["position"].to_numpy()
        )
        doc_ends = doc_starts + documents["n_tokens"].to_numpy()
        n_pieces = (doc_ends - 1) // length - doc_starts // length + 1
        doc_idx = parent_indices(n_pieces)
        sequence_ids = concat_ranges(doc_starts // length, n_pieces)
        piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * length)
        piece_lengths = (
            np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * length) - piece_starts
        )
        ids = get_bytes_and_offsets(documents["ids"])[0].view(id_type).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"].take(doc_idx),
                "start": piece_starts - doc_starts[doc_idx],
                "length": piece_lengths,
                "doc_tokens": (doc_ends - doc_starts)[doc_idx],
                "sequence_id": sequence_ids,
                "offset": piece_starts - sequence_ids * length,
                "doc_position": doc_starts[doc_idx],
                "ids": to_binary_array(ids, counts_to_offsets(piece_lengths)).cast(
                    pa.binary()
                ),
            }
        )
