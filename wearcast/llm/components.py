"""Connected components by iterative graph contraction (Łącki et al., 2018)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.settings import MAX_GROUP_ROWS
from wearcast.sources.staging import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node in a (``node``, ``other``) edge list with its ``component`` representative.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours,
    shrinking the graph by a constant factor. A single task resolves the remaining edges once there
    are at most ``maxGroupRows``.
    """
    edges = stage(_deduplicate_edges(input_edges))
    contractions = []
    while edges.count() > MAX_GROUP_ROWS.get(input_edges.sparkSession):
        leaders = stage(_select_leaders(edges, seed=len(contractions)))
        for endpoint in ("node", "other"):
            endpoint_leaders = leaders.withColumnRenamed("node", endpoint)
            edges = (
                edges.join(endpoint_leaders, endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = stage(_deduplicate_edges(edges))
        contractions.append(leaders)

    components = edges.coalesce(1).mapInArrow(
        _resolve_components_locally, "node bigint, component bigint"
    )
    for leaders in reversed(contractions):
        leader_components = stage(components).withColumnRenamed("node", "leader")
        components = leaders.join(leader_components, "leader", "left").select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node id in its component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(col_name: str) -> Column:
        return F.xxhash64(F.lit(seed), col_name)

    min_hash_node = F.when(
        hash_node("node") < hash_node("other"), F.col("node")
    ).otherwise(F.col("other"))
    endpoint = F.explode(F.array("node", "other"))
    candidates = edges.select(endpoint.alias("node"), min_hash_node.alias("leader"))
    return candidates.groupBy("node").agg(
        F.min_by("leader", hash_node("leader")).alias("leader")
    )


def _resolve_components_locally(batches):
    edge_arrays = [
        np.column_stack([batch["node"], batch["other"]]) for batch in batches
    ]
    if edge_arrays:
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        roots = local_connected_components(len(nodes), *node_indices.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
