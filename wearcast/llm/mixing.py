"""Mix sources to target weights with deterministic hash-based sampling.

A source's target is a number of full passes plus a remainder. The remainder is filled by the
documents whose hash is below a threshold. A histogram of sizes by source and hash prefix locates
the bucket in which the cumulative size reaches the remainder; only that bucket is refined, until it
holds a single hash. Documents are never sorted, and the sample for a smaller target is always a
subset of the sample for a larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.llm.frames import WORD_PATTERN, sanitize_text, with_partition_offset
from wearcast.operators.lookups import KeyedLookup
from wearcast.sources.staging import stage

BUCKET_BITS = 10
_HASH_BITS = 60


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN)).cast("long")


@dataclass(frozen=True)
class Census:
    """Per-document and per-source size statistics for a corpus, computed once.

    Attributes:
        documents: every row's ``doc_id``, ``source``, ``size``, and ``fingerprint`` of id and text.
        sources: ``source`` and ``source_size``. Null is treated as a source of its own.
    """

    documents: DataFrame
    sources: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, size: Column | None = None) -> "Census":
        """Compute sizes in words, or with a custom ``size`` expression such as a token count.

        Null or negative sizes count as 0.
        """
        size = F.greatest(
            (word_count() if size is None else size).cast("long"), F.lit(0)
        )
        doc_id = F.col("doc_id").cast("long")
        source = F.col("source").cast("string")
        sizes = stage(
            documents.select(doc_id, source, size.alias("size"), _fingerprint())
        )
        return cls(
            sizes,
            stage(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))),
        )


@dataclass(frozen=True)
class Mixture:
    """Sampling plan with each source's number of full passes and hash threshold for one more."""

    quotas: KeyedLookup
    seed: int

    def report(self, stats: Census) -> DataFrame:
        """Return each row's size and number of ``copies``, and its source's size and ``target``."""
        return self._with_copies(stats.documents, F.col("fingerprint")).select(
            "row.*", "source_size", "target", "copies"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Resample the documents, emitting each row with all its columns once per sampled copy."""
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return (
            self._with_copies(documents, _fingerprint())
            .select("row", repeats)
            .select("row.*")
        )

    def _with_copies(self, documents: DataFrame, fingerprint: Column) -> DataFrame:
        sample_hash = _sampling_hash(self.seed, fingerprint)
        rows = documents.select(F.struct("*").alias("row"), _source_key(), sample_hash)
        extra_copy = (F.col("draw") < F.col("threshold")).cast("long")
        copies = F.coalesce(F.col("passes") + extra_copy, F.lit(0))
        return self.quotas.attach(rows).withColumn("copies", copies)


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""
    order = F.asc_nulls_last("source")
    ranged = stage(
        sources.repartitionByRange(order).withColumn("part", F.spark_partition_id())
    )
    rank = (
        F.col("part_start")
        + F.row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = F.lit([float(value) for value in weights])[rank % len(weights)]
    return with_partition_offset(ranged, F.lit(1)).select(
        *sources.columns, weight.alias("weight")
    )


def allocate_budget(sources: DataFrame, budget: float, max_passes: float) -> DataFrame:
    """Allocate the budget across sources (``source_size``, ``weight``) as a ``target`` column.

    Each target is capped at ``max_passes`` times its source's size. The excess is redistributed to
    the other sources by weight, and stays unallocated only when all are capped. A null or negative
    weight gets a target of 0.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_passes)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= scale * weight
        n_capped, allocated, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, scale * weight))
        scale = max(scale, (budget - (allocated or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def plan_mixture(
    stats: Census, targets: DataFrame, seed: int = 0, bucket_bits: int = BUCKET_BITS
) -> Mixture:
    """Find hash thresholds for ``targets``, which has a ``source_size`` and ``target`` per source.

    A source deviates from its target by at most half the size of the document at its threshold.
    Rows of a source with the same ``doc_id`` and text share a hash and count as one such document.
    A source with size 0 or no target contributes no rows. The result is deterministic and
    independent of partitioning.
    """
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    # Invariant: ``low < threshold <= high + 1``, and ``rest`` is the remainder still to be filled.
    state = stage(
        targets.select(
            _source_key(), "source_size", "target", passes.alias("passes")
        ).withColumns(
            {
                "rest": F.col("target") - F.col("passes") * F.col("source_size"),
                "low": F.lit(0).cast("long"),
                "high": F.lit(2**_HASH_BITS - 1),
                "size": F.col("source_size"),
            }
        )
    )
    documents = stats.documents.select(
        _source_key(), _sampling_hash(seed, F.col("fingerprint")), "size"
    )
    is_active = (
        (F.col("rest") > 0) & (F.col("size") > 0) & (F.col("low") < F.col("high"))
    )
    shift = _HASH_BITS
    while n_active := state.filter(is_active).count():
        shift = max(0, shift - bucket_bits)
        ranges = KeyedLookup(state.filter(is_active).drop("size"), ["key"], n_active)
        state = stage(
            _find_boundary_buckets(documents, ranges, shift).unionByName(
                state.filter(~is_active)
            )
        )
    include_boundary = (F.col("size") > 0) & (2 * F.col("rest") >= F.col("size"))
    threshold = (F.col("low") + include_boundary.cast("long")).alias("threshold")
    quotas = state.select("key", "source_size", "target", "passes", threshold)
    return Mixture(KeyedLookup.of(quotas, ["key"]), seed)


def _find_boundary_buckets(
    documents: DataFrame, ranges: KeyedLookup, shift: int
) -> DataFrame:
    """Narrow each source's hash range to the bucket where the cumulative size reaches ``rest``."""
    passthrough_cols = [
        name for name in ranges.table.columns if name not in ("low", "high")
    ]
    histogram = (
        ranges.attach(documents, "inner")
        .filter(F.col("draw").between(F.col("low"), F.col("high")))
        .groupBy(*passthrough_cols, F.shiftright("draw", shift))
        .agg(
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
            F.sum("size").alias("size"),
        )
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy("low")
    ) - F.col("size")
    return (
        histogram.withColumn("rest", F.col("rest") - preceding_size)
        .filter((F.col("rest") > 0) & (F.col("rest") <= F.col("size")))
        .select(*passthrough_cols, "low", "high", "size")
    )


def _source_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return F.coalesce(
        F.concat(F.lit(":"), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _fingerprint() -> Column:
    """Hash both id and text, so rows with a null or duplicate id are not all sampled together."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text").alias("fingerprint")


def _sampling_hash(seed: int, fingerprint: Column) -> Column:
    hashed = F.xxhash64(F.lit(seed), fingerprint)
    return F.shiftrightunsigned(hashed, 64 - _HASH_BITS).alias("draw")
