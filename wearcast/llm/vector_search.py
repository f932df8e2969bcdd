"""Exact top-k inner product search over a forest of M-trees.

Vectors are hash-partitioned into trees of bounded size, stored as one table row per page. Each task
searches one tree for one block of queries, and only the top ``k`` per query and tree are shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.llm.arrays import to_list_array, counts_to_offsets
from wearcast.llm.metric_tree import NO_SCORE, Page, Search, Tree, build_tree
from wearcast.sources.staging import stage

PAGE_SIZE = 128
COMPONENTS_PER_TREE = 1 << 20
QUERIES_PER_BLOCK = 4096

_PAGES_SCHEMA = (
    "tree bigint, page bigint, sphere double, is_leaf boolean, targets array<bigint>, "
    "vectors array<bigint>, radii array<double>, parent_distances array<double>"
)
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component x to ``floor(scale * x)``; return null if any is null, NaN or infinite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class VectorIndex:
    """Vector index backed by a table of M-tree pages, which can be persisted and queried repeatedly."""

    pages: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        page_size: int = PAGE_SIZE,
        components_per_tree: int = COMPONENTS_PER_TREE,
    ) -> "VectorIndex":
        """Build an index from ``vec_id`` and integer ``vector``; other columns are ignored.

        Rows with a null id, vector or component are dropped, and identical rows are deduplicated.
        """
        if page_size < 2:
            raise ValueError("A page must hold at least two entries")
        valid_df = _filter_valid_vectors(vectors)
        n_components = valid_df.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
        n_trees = math.ceil(n_components / components_per_tree)

        def build_pages(group: pa.Table) -> pa.Table:
            tree = build_tree(
                group["vec_id"].to_numpy(), _to_matrix(group["vector"]), page_size
            )
            return _to_table(group["tree"][0].as_py(), tree)

        tree_id = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_trees))
        bucketed_df = valid_df.distinct().withColumn("tree", tree_id)
        return cls(
            stage(bucketed_df.groupBy("tree").applyInArrow(build_pages, _PAGES_SCHEMA))
        )

    def top_k(
        self, queries: DataFrame, k: int, queries_per_block: int = QUERIES_PER_BLOCK
    ) -> DataFrame:
        """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the inner product. Queries have the same schema as the indexed rows and never
        match their own id. Ties are broken by lowest id, and all candidates are returned if there
        are fewer than ``k``. Queries are deduplicated by id, keeping the lexicographically smallest
        vector. Shorter vectors are zero-padded, and scores that overflow 64 bits are clamped.
        """
        queries_df = stage(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        n_blocks = max(1, math.ceil(queries_df.count() / queries_per_block))
        max_tree_id = self.pages.agg(F.max("tree")).first()[0] or 0

        def explode_ids(max_id: int) -> Column:
            return F.explode(
                F.sequence(F.lit(0).cast("long"), F.lit(max_id).cast("long"))
            )

        def search(pages: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search(pages, query_block, k)

        blocks_df = queries_df.withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
        )
        matches_df = (
            self.pages.withColumn("block", explode_ids(n_blocks - 1))
            .groupBy("tree", "block")
            .cogroup(
                blocks_df.withColumn("tree", explode_ids(max_tree_id)).groupBy(
                    "tree", "block"
                )
            )
            .applyInArrow(search, _MATCHES_SCHEMA)
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return matches_df.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _to_table(tree_id: int, tree: Tree) -> pa.Table:
    is_leaf, *fields = zip(*tree.pages)
    columns = {
        "tree": np.full(len(is_leaf), tree_id),
        "page": np.arange(len(is_leaf)),
        "sphere": np.full(len(is_leaf), tree.sphere),
        "is_leaf": is_leaf,
    }
    for name, arrays in zip(Page._fields[1:], fields):
        offsets = counts_to_offsets([array.size for array in arrays])
        columns[name] = to_list_array(np.concatenate(arrays, axis=None), offsets)
    return pa.table(columns)


def _to_tree(pages: pa.Table) -> Tree:
    pages, decoded = pages.sort_by("page"), []
    for is_leaf, *list_scalars in zip(*(pages[name] for name in Page._fields)):
        targets, vectors, *distances = (
            scalar.values.to_numpy() for scalar in list_scalars
        )
        vectors = vectors.reshape(len(targets), len(vectors) // len(targets))
        decoded.append(Page(is_leaf.as_py(), targets, vectors, *distances))
    return Tree(decoded, pages["sphere"][0].as_py())


def _search(pages: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    columns = [np.zeros(0, np.int64)] * 3
    if pages.num_rows and query_block.num_rows and k > 0:
        tree = _to_tree(pages)
        query_ids = query_block["vec_id"].to_numpy()
        width = tree.pages[0].vectors.shape[1]
        result = Search(
            tree, query_ids, _to_matrix(query_block["vector"], width)[:, :width], k
        ).run()
        is_match = result.scores != NO_SCORE
        columns = [
            query_ids[np.nonzero(is_match)[0]],
            result.ids[is_match],
            result.scores[is_match],
        ]
    return pa.table(columns, names=["query_id", "vec_id", "score"])
