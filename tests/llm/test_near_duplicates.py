"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows
from wearcast.llm import jaccard_verify, jobs
from wearcast.llm.components import connected_components
from wearcast.llm.jaccard_index import describe_sets, find_candidates, find_active_slots
from wearcast.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from wearcast.llm.pigeonhole import Bands
from wearcast.llm.shingles import (
    build_exact_shingle_sets,
    build_hashed_shingle_sets,
    compute_intersection_sizes,
)
from wearcast.settings import MAX_GROUP_ROWS


def shingles(text: str | None, width: int) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(
    texts: list, width: int, percent: int
) -> list[tuple[int, int]]:
    shingle_sets = list(enumerate(shingles(text, width) for text in texts))
    pairs = combinations(shingle_sets, 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def reference_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = [str(rng.random())] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_corpus(seed: int) -> list:
    """Build near-threshold groups, a large cluster, a chain across size bands and boilerplate."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE\ttwo", "É", "é"]
    for length in (2, 5, 9, 14, 22, 30, 45, 70, 110, 400):
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 20))
            for _ in range(9)
        ]
    cluster_text = generate_text(rng, 90)
    boilerplate = generate_text(rng, 60)
    chain_words = generate_text(rng, 300).split()
    texts += [
        apply_random_edits(rng, cluster_text, rng.randint(0, 5)) for _ in range(120)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 25))}" for _ in range(40)
    ]
    texts += [" ".join(chain_words[: round(8 * 1.17**step)]) for step in range(24)]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.text("aAé \n\0", max_size=30), min_size=2, max_size=5),
    st.integers(1, 4),
)
def test_hashed_and_exact_shingle_sets_match_reference(texts, width):
    expected_sets = [shingles(text, width) for text in texts]
    text_array = pa.array(texts)

    assert np.diff(build_hashed_shingle_sets(text_array, width)[1]).tolist() == list(
        map(len, expected_sets)
    )
    actual = compute_intersection_sizes(
        *build_exact_shingle_sets(text_array, width), n_left=1
    )
    assert actual.tolist() == [
        [len(expected_sets[0] & other) for other in expected_sets[1:]]
    ]


@pytest.mark.parametrize(("width", "percent"), [(1, 50), (1, 85), (2, 80), (3, 95)])
def test_candidates_include_all_similar_pairs_in_both_directions(spark, width, percent):
    texts = make_corpus(seed=percent)
    nodes_df = documents(spark, enumerate(texts)).selectExpr(
        "doc_id AS node", "3L AS open", "text"
    )
    candidates = find_candidates(
        nodes_df, width, Bands.for_threshold(Fraction(percent, 100))
    )
    joined_df = candidates.probes.join(
        candidates.postings.withColumnRenamed("node", "other"), "list"
    )
    candidate_pairs = set(joined_df.select("node", "other").distinct().collect())

    similar_pairs = brute_force_similar_pairs(texts, width, percent)
    assert similar_pairs and all(
        (i, j) in candidate_pairs and (j, i) in candidate_pairs
        for i, j in similar_pairs
    )
    n_false_positives = len(candidate_pairs) - 2 * len(similar_pairs)
    assert n_false_positives < len(texts) ** 2 / 4


def test_shared_fingerprints_activate_nodes_but_exact_duplicates_do_not(spark):
    rng = random.Random(2)
    bands = Bands.for_threshold(Fraction(4, 5))
    duplicated = generate_text(rng, 300)
    original = generate_text(rng, 300)
    texts = [
        duplicated,
        original,
        f"{original} more",
        duplicated.upper(),
        duplicated,
        "",
    ]
    docs_df = documents(spark, enumerate(texts)).selectExpr("doc_id AS row", "text")
    sets_df = describe_sets(docs_df, 5, bands).withColumnRenamed("row", "node")

    def get_active_nodes(n_nodes: int) -> set:
        active_df = find_active_slots(
            sets_df.filter(F.col("node") < n_nodes), docs_df, 5, bands
        )
        return {row.node for row in active_df.collect()}

    assert get_active_nodes(3) == {1, 2}
    assert get_active_nodes(4) == {0, 1, 2, 3}


@pytest.mark.parametrize(
    ("width", "percent", "count_links"), [(4, 85, False), (2, 80, True)]
)
def test_duplicate_groups_match_brute_force(spark, limits, width, percent, count_links):
    limits({jaccard_verify.TILE_SHINGLES: 9000})
    texts = make_corpus(seed=width)
    groups_df = find_duplicate_groups(
        documents(spark, enumerate(texts)), width, percent / 100, count_links
    )

    edges = brute_force_similar_pairs(texts, width, percent)
    expected_columns = [
        range(len(texts)),
        [len(shingles(text, width)) for text in texts],
    ]
    expected_columns.append(reference_components(len(texts), edges))
    if count_links:
        expected_columns.append(np.bincount(np.ravel(edges), minlength=len(texts)))
    assert sorted(groups_df.collect()) == list(zip(*expected_columns))


def test_large_duplicate_cluster_needs_linear_number_of_comparisons(spark, monkeypatch):
    original_compare = jaccard_verify._compare
    comparison_counts = []
    rng = random.Random(3)

    def count_comparisons(indexed_df, probes_df, *args):
        comparison_counts.append(probes_df.join(indexed_df, "cell").count())
        return original_compare(indexed_df, probes_df, *args)

    monkeypatch.setattr(jaccard_verify, "_compare", count_comparisons)
    original = generate_text(rng, 200)
    cluster_df = documents(
        spark, enumerate(apply_random_edits(rng, original, 1) for _ in range(600))
    )

    assert find_duplicate_groups(cluster_df).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(comparison_counts) < 600


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text(random.Random(5), 60_000)
    rows = [
        (7, long_text),
        (3, long_text + " more"),
        (3, long_text + " more"),
        (None, long_text),
        (None, "alone"),
    ]
    rows += [(1, None), (2, ""), (8, "one text"), (8, "another text"), (9, "One text")]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)

    assert deduped_df.columns == docs_df.columns
    expected = [rows[index] for index in (1, 4, 5, 6, 7, 8)]
    assert sorted(
        map(tuple, deduped_df.select("doc_id", "text").collect()), key=str
    ) == sorted(expected, key=str)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_duplicate_groups(documents(spark, []), count_links=True).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_duplicate_groups(documents(spark, []), threshold=0)


def test_connected_components_when_graph_exceeds_single_task_limit(spark, limits):
    limits({MAX_GROUP_ROWS: 30})
    edges = [(node, node + 1) for node in range(150) if node % 70] + [(150, 150)]
    edges += [(200, leaf) for leaf in range(201, 260)] + [
        (node, node + 1) for node in (260, 262)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    groups = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )

    expected_ranges = [
        (1, 71),
        (71, 141),
        (141, 151),
        (200, 260),
        (260, 262),
        (262, 264),
    ]
    assert sorted(members for _, members in groups) == [
        list(range(*bounds)) for bounds in expected_ranges
    ]


def test_near_duplicate_groups_job_matches_reference_sql(spark, medium_dir):
    actual_df = jobs.near_duplicate_groups(spark, medium_dir)

    assert_same_rows(actual_df, run_reference_sql("near_duplicate_groups", medium_dir))
