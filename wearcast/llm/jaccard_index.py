"""Candidate generation for the Jaccard join: the partition filter as an inverted index on Spark.

A *node* is a distinct shingle set. Its band slots (the ``seat`` column) have the ids ``2 * node``
and ``2 * node + 1``. A *posting list* (the ``list`` column) holds all slots that share a signature,
either as a whole subset or as a one-deletion neighbour.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.llm.arrays import (
    to_list_array,
    mix64,
    counts_to_offsets,
    run_sums,
    iter_slices,
)
from wearcast.llm.pigeonhole import Bands, BandSlots
from wearcast.llm.shingles import build_hashed_shingle_sets
from wearcast.sources.staging import stage

Batches = Iterable[pa.RecordBatch]

_INDEX_ENTRY_SCHEMA = (
    "seat bigint, segment bigint, signature bigint, is_whole boolean, spare bigint"
)


@dataclass(frozen=True)
class Candidates:
    """Index postings and probes, both with ``node`` and ``list`` columns.

    For any two similar nodes, each probes a posting list that contains the other.
    """

    postings: DataFrame
    probes: DataFrame


def describe_sets(texts: DataFrame, width: int, bands: Bands) -> DataFrame:
    """Compute the shingle set ``size``, 128-bit fingerprint and slot ``allowances`` per ``row``."""
    schema = (
        f"row {texts.schema['row'].dataType.simpleString()}, size bigint, "
        "print_1 bigint, print_2 bigint, allowances array<bigint>"
    )
    return texts.mapInArrow(partial(_describe_batches, width, bands), schema)


def find_active_slots(
    nodes: DataFrame, texts: DataFrame, width: int, bands: Bands
) -> DataFrame:
    """Return each ``node`` that may have a match, with a bitmask ``open`` of its active slots.

    A slot with H + 1 unique subsets can cover its whole allowance with empty posting lists, so it
    is pruned. This eliminates most documents before their far more numerous one-deletion
    neighbours are generated.

    ``texts`` may contain duplicates and is never shuffled: slots are keyed here by their set's
    fingerprint, which duplicates share. If two nodes collide on that key, both stay active, so no
    match is lost.
    """
    subsets = texts.select("text").mapInArrow(
        partial(_emit_subset_signatures, width, bands), "name bigint, signature bigint"
    )
    unique_counts = (
        subsets.groupBy("signature")
        .agg(F.min("name").alias("name"), F.max("name").alias("last_name"))
        .filter(F.col("name") == F.col("last_name"))
        .groupBy("name")
        .agg(F.count("*").alias("n_own"))
    )
    slots = (
        nodes.select(
            "node", "print_1", F.posexplode("allowances").alias("below", "allowance")
        )
        .withColumn("name", F.col("print_1").bitwiseXOR(F.col("below")))
        .withColumn("n_namesakes", F.count("*").over(Window.partitionBy("name")) - 1)
    )
    return (
        slots.join(unique_counts.hint("merge"), "name", "left")
        .filter(
            (F.coalesce("n_own", F.lit(0)) < F.col("allowance"))
            | (F.col("n_namesakes") > 0)
        )
        .groupBy("node")
        .agg(F.sum(F.col("below") + 1).alias("open"))
    )


def find_candidates(texts: DataFrame, width: int, bands: Bands) -> Candidates:
    """Fully index the active slots and select the shortest posting lists each one must probe."""
    entries = texts.select("node", "open", "text").mapInArrow(
        partial(_entries, width, bands), _INDEX_ENTRY_SCHEMA
    )
    is_whole = F.col("is_whole")
    list_lengths = stage(
        entries.groupBy("signature")
        .agg(
            F.count_if(is_whole).alias("n_whole"),
            F.count_if(~is_whole).alias("n_deleted"),
        )
        .filter((F.col("n_whole") > 0) & (F.col("n_whole") + F.col("n_deleted") > 1))
    )
    shared_entries = stage(entries.join(list_lengths, "signature"))
    node = F.shiftright("seat", 1).alias("node")
    return Candidates(
        shared_entries.select(node, F.xxhash64("signature", is_whole).alias("list")),
        stage(_select_probe_lists(shared_entries).select(node, "list", "length")),
    )


def _select_probe_lists(shared_entries: DataFrame) -> DataFrame:
    """Select the posting lists that each slot must probe.

    Raising a segment's allowance to 1 requires probing its subset's list. Raising it to 2 requires
    the lists one deletion away. A slot has ``spare`` more such steps than it needs, and skips the
    most expensive. Segments with no shared signature have no rows here; their steps cost nothing.
    """
    is_whole = F.col("is_whole")
    n_exact = F.when(is_whole, F.col("n_whole") - 1).otherwise(0)
    n_neighbours = F.when(is_whole, F.col("n_deleted")).otherwise(F.col("n_whole"))
    by_segment = Window.partitionBy("seat", "segment")
    with_costs = shared_entries.repartition("seat").withColumns(
        {
            "first": F.sum(n_exact).over(by_segment),
            "second": F.sum(n_neighbours).over(by_segment),
        }
    )

    def build_step(allowance: int, cost, target_is_whole, length):
        return F.struct(
            F.lit(allowance).alias("allowance"),
            cost.alias("price"),
            F.xxhash64("signature", target_is_whole).alias("list"),
            length.alias("length"),
        )

    # Step 2 never costs less than step 1, so it is never selected without step 1.
    steps = F.array(
        build_step(1, F.col("first"), F.lit(True), n_exact),
        build_step(2, F.greatest("first", "second"), ~is_whole, n_neighbours),
    )
    by_cost = Window.partitionBy("seat").orderBy(
        F.desc("price"), "segment", F.desc("allowance")
    )
    return (
        with_costs.select("seat", "segment", "spare", F.inline(steps))
        .withColumn("place", F.dense_rank().over(by_cost))
        .filter((F.col("place") > F.col("spare")) & (F.col("length") > 0))
    )


def _iter_shingle_sets(width: int, bands: Bands, batches: Batches) -> Iterator[tuple]:
    for rows in (
        batch[part] for batch in batches for part in iter_slices(batch["text"])
    ):
        hashes, offsets = build_hashed_shingle_sets(rows["text"], width)
        yield rows, hashes, offsets, bands.seats(np.diff(offsets))


def _fingerprint(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return run_sums(hashes, offsets, np.uint64).view(np.int64)


def _describe_batches(
    width: int, bands: Bands, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for rows, hashes, offsets, slots in _iter_shingle_sets(width, bands, batches):
        slot_offsets = counts_to_offsets(
            np.bincount(slots.owner, minlength=rows.num_rows)
        )
        yield pa.record_batch(
            {
                "row": rows["row"],
                "size": np.diff(offsets),
                "print_1": _fingerprint(hashes, offsets),
                "print_2": _fingerprint(mix64(hashes), offsets),
                "allowances": to_list_array(slots.allowance, slot_offsets),
            }
        )


def _emit_subset_signatures(
    width: int, bands: Bands, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for rows, hashes, offsets, slots in _iter_shingle_sets(width, bands, batches):
        subsets = bands.subsets(hashes, offsets, slots)
        slot_keys = _fingerprint(hashes, offsets)[slots.owner] ^ slots.below
        yield pa.record_batch(
            {"name": slot_keys[subsets.seat], "signature": subsets.value.view(np.int64)}
        )


def _entries(width: int, bands: Bands, batches: Batches) -> Iterator[pa.RecordBatch]:
    for rows, hashes, offsets, slots in _iter_shingle_sets(width, bands, batches):
        is_active = rows["open"].to_numpy()[slots.owner] >> slots.below & 1 == 1
        slots = BandSlots(*(column[is_active] for column in slots))
        slot_ids = 2 * rows["node"].to_numpy()[slots.owner] + slots.below
        spare_steps = 2 * bands.n_segments[slots.band] - slots.allowance
        for is_whole, subsets in zip(
            (True, False), bands.with_deletions(hashes, offsets, slots)
        ):
            yield pa.record_batch(
                {
                    "seat": slot_ids[subsets.seat],
                    "segment": subsets.segment,
                    "signature": subsets.value.view(np.int64),
                    "is_whole": np.full(len(subsets.seat), is_whole),
                    "spare": spare_steps[subsets.seat],
                }
            )
