"""Near-duplicate document detection using an exact Jaccard self-join on word shingles.

Documents with identical shingle sets are collapsed into one node. The partition filter
(``pigeonhole``, ``jaccard_index``) generates candidates with no false negatives, ``jaccard_verify``
verifies them against the actual words, and ``components`` computes the connected components. There
is no cap on list size, group size or text length.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.llm.components import connected_components
from wearcast.llm.frames import stage_with_cleanup, sanitize_text
from wearcast.llm.jaccard_index import describe_sets, find_candidates, find_active_slots
from wearcast.llm.jaccard_verify import verify_candidates
from wearcast.llm.pigeonhole import Bands
from wearcast.operators.lookups import KeyedLookup, stage_lookup
from wearcast.sources.staging import stage

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

_SET_KEY_COLUMNS = ["size", "print_1", "print_2"]


def find_duplicate_groups(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's lowest id).

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``threshold``, evaluated in integer arithmetic. Groups are the connected components of
    these links. With ``count_links``, ``n_links`` holds each row's number of direct links. This
    requires comparing all pairs of distinct texts in a group, which grouping alone does not.

    Texts that are null or have no words are never linked, and long texts are not truncated. Every
    row is treated as a document, even if its id is null or duplicated; a group with only null ids
    has a null ``component_id``. Other columns are ignored, and empty input gives empty output.
    """
    groups = _assign_groups(documents, width, threshold, count_links)
    return groups.select(
        _doc_id("row").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        _doc_id("first").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep one row with the lowest id per ``find_duplicate_groups`` group, with all its columns."""
    duplicates = stage(
        _assign_groups(documents, width, threshold, count_links=False)
        .groupBy("row", (F.col("row") == F.col("first")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    keyed_docs = documents.select(F.struct("*").alias("document"), _row_key())
    deduped = KeyedLookup.of(duplicates.select("row"), ["row"]).attach(
        keyed_docs, "left_anti"
    )
    tied_keys = KeyedLookup.of(duplicates.filter("stays").select("row"), ["row"])
    if tied_keys.max_rows:
        tiebreak_window = Window.partitionBy("row").orderBy(
            F.xxhash64(F.to_json("document"))
        )
        tied_rows = tied_keys.attach(keyed_docs, "left_semi")
        ranked = tied_rows.withColumn("copy", F.row_number().over(tiebreak_window))
        deduped = deduped.unionByName(ranked.filter(F.col("copy") == 1).drop("copy"))
    return deduped.select("document.*")


def _assign_groups(
    documents: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return each ``row`` key with its set ``size``, group's ``first`` row key and ``n_links``."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word or more, and the threshold must lie in (0, 1]"
        )
    bands = Bands.for_threshold(Fraction(threshold).limit_denominator(1_000_000))
    texts = documents.select(_row_key(), sanitize_text("text").alias("text"))
    set_summaries = stage(describe_sets(texts, width, bands))
    nodes = stage(
        set_summaries.filter(F.col("size") > 0)
        .groupBy(*_SET_KEY_COLUMNS, "allowances")
        .agg(F.min("row").alias("row"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    linked_nodes = stage_with_cleanup(
        documents.sparkSession,
        lambda: _find_linked_nodes(nodes, texts, width, bands, count_links),
    )
    n_others = F.coalesce("n_others", F.lit(0)) if count_links else F.lit(0)
    set_groups = nodes.join(linked_nodes, "node", "left").select(
        *_SET_KEY_COLUMNS,
        F.coalesce("first", "row").alias("first"),
        (F.col("copies") - 1 + n_others).alias("n_links"),
    )
    return set_summaries.join(set_groups, _SET_KEY_COLUMNS, "left").select(
        "row",
        "size",
        F.coalesce("first", "row").alias("first"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _find_linked_nodes(
    nodes: DataFrame, texts: DataFrame, width: int, bands: Bands, count_links: bool
) -> DataFrame:
    """Return each linked ``node``, its group's ``first`` row key and optionally ``n_others``."""
    active_slots = find_active_slots(nodes, texts, width, bands)
    active_nodes = stage_lookup(
        nodes.select("row", "node", "size", "copies").join(active_slots, "node"),
        ["row"],
    )
    active_texts = stage(active_nodes.attach(texts, "inner").drop("row").distinct())
    candidates = find_candidates(active_texts, width, bands)
    links = verify_candidates(
        active_texts, candidates, width, bands.threshold, every_pair=count_links
    )

    components = stage(
        connected_components(links).join(
            active_nodes.table.select("node", "row"), "node"
        )
    )
    representatives = stage(
        components.groupBy("component").agg(F.min("row").alias("first"))
    )
    linked_nodes = components.join(representatives, "component").select("node", "first")
    if not count_links:
        return linked_nodes
    return linked_nodes.join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_others")), "node"
    )


def _row_key() -> Column:
    """Build a null-safe row key that sorts by document id, with null ids last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("nameless"),
        F.coalesce(doc_id, F.lit(0)).alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    ).alias("row")


def _doc_id(row_key: str) -> Column:
    return F.when(~F.col(f"{row_key}.nameless"), F.col(f"{row_key}.doc_id"))
