"""Tests comparing M-tree search with brute-force inner product search."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import run_reference_sql, table
from tests.support.compare import assert_same_rows
from wearcast.llm import jobs
from wearcast.llm.metric_tree import NO_SCORE, Search, build_tree
from wearcast.llm.vector_search import VectorIndex, quantize


def best(
    rows: list[tuple], query_id: int, query: list[int], k: int
) -> list[tuple[int, int]]:
    scores = [
        (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scores)[:k]]


def assert_exact(vectors: np.ndarray, page_size: int, step: int = 1) -> Search:
    ids = np.arange(len(vectors))[::-1]
    tree = build_tree(ids, vectors, page_size)
    result = Search(tree, ids[::step], vectors[::step], k=3).run()
    rows = list(zip(ids.tolist(), vectors.tolist()))
    assert max(len(page.targets) for page in tree.pages) <= page_size
    for query, neighbour_ids, scores in zip(rows[::step], result.ids, result.scores):
        assert list(zip(neighbour_ids, scores[scores != NO_SCORE])) == best(
            rows, *query, k=3
        )
    return result


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=60),
    st.integers(2, 6),
    st.sampled_from([1, 10**8 + 1]),
)
def test_search_is_exact_on_small_trees_with_ties(vectors, page_size, scale):
    assert_exact(np.array(vectors) * scale, page_size)


def test_distance_pruning_skips_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (
        centroids[rng.integers(0, 30, 3000)] + rng.normal(0, 5, (3000, 16))
    ).astype(int)

    assert assert_exact(vectors, page_size=32, step=50).n_computed < 60 * 3000 / 5


def test_top_k_handles_edge_case_vectors_across_trees_and_blocks(spark):
    embeddings = (
        np.random.default_rng(1).normal(size=(150, 4)).tolist()
        + [[0.5, 1, -1, 2.0]] * 80
    )
    embeddings += [[], [3.0], [0.0] * 4, [1e5, 0, 0, 0, 1], [-0.001] * 4]
    valid_rows = [*enumerate(embeddings), (7, embeddings[7])]
    invalid_rows = [
        (300, None),
        (301, [1.0, None]),
        (302, [math.nan]),
        (303, [-math.inf]),
        (None, [1.0]),
    ]
    input_df = table(
        spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<double>"
    )
    vectors = input_df.withColumn("vector", quantize("embedding", 256))
    index = VectorIndex.build(vectors, page_size=4, components_per_tree=300)
    actual = index.top_k(vectors, k=5, queries_per_block=100)

    rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in valid_rows[:-1]
    ]
    assert sorted(actual.collect()) == [
        (query[0], rank, *match)
        for query in rows
        for rank, match in enumerate(best(rows, *query, k=5), start=1)
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 2])
def test_top_k_with_fewer_than_k_candidates(spark, n_rows):
    vectors = table(
        spark, [(i, [2]) for i in range(n_rows)], "vec_id bigint, vector array<bigint>"
    )

    actual = VectorIndex.build(vectors).top_k(vectors, k=5).collect()
    assert sorted(actual) == ([(0, 1, 1, 4), (1, 1, 0, 4)] if n_rows == 2 else [])


def test_nearest_embeddings_job_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        jobs.nearest_embeddings(spark, small_dir),
        run_reference_sql("nearest_embeddings", small_dir),
    )
