"""Exact verification for the Jaccard join, without materialising all pairs in a group.

Nodes are partitioned into *cells*. A cell's members form the build side (``hosts``), and nodes that
probe a posting list containing one of them form the probe side (``guests``). The two sides are
compared in tiles of bounded size. A tile emits one row per matched node, which is enough to
preserve the connected components.

Each node is first compared with one *hub*, the most central node in its posting lists. Nodes that
match the same hub form a *connected cell*, which needs no intra-cell comparisons. A large cluster
of near-duplicates therefore costs one comparison per node, and only its outliers are compared with
the whole cluster.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.components import local_connected_components
from wearcast.llm.jaccard_index import Candidates
from wearcast.llm.shingles import build_exact_shingle_sets, compute_intersection_sizes
from wearcast.settings import Setting
from wearcast.sources.staging import stage

# Approximate number of shingles on each side of a tile.
TILE_SHINGLES = Setting("spark.wearcast.tileShingles", 1 << 17)
# Fixed per-node overhead, in shingles, which also bounds the number of nodes in a tile.
_NODE_SHINGLES = 512

_LINKS_SCHEMA = "cell bigint, node bigint, other bigint, n_links bigint"


def verify_candidates(
    texts: DataFrame,
    candidates: Candidates,
    width: int,
    threshold: Fraction,
    every_pair: bool,
) -> DataFrame:
    """Verify the candidates and return (``node``, ``other``) edges connecting all matching nodes.

    With ``every_pair``, nodes within connected cells are compared too, and ``n_links`` summed over
    a node's rows is the number of documents it matches. ``texts`` holds each node's ``text``, set
    ``size`` and document count ``copies``.
    """

    def compare(hosts: DataFrame, guests: DataFrame) -> DataFrame:
        return stage(_compare(hosts, guests, texts, width, threshold))

    node_hubs = stage(_choose_hubs(candidates))
    hub = F.col("hub")
    is_hub = F.col("node") == F.col("hub")
    pairs = node_hubs.filter(~is_hub).selectExpr(
        "node", "hub AS cell", "false AS at_home"
    )
    hub_links = compare(
        pairs.select(F.col("cell").alias("node"), "cell").distinct(), pairs
    )

    matched = hub_links.select(
        "node", F.col("cell").alias("hub"), F.lit(True).alias("matched")
    )
    is_connected = is_hub | F.col("matched").isNotNull()
    cells = stage(
        node_hubs.join(matched.filter(~is_hub), ["node", "hub"], "left").select(
            "node", "pull", (2 * hub + is_connected.cast("int")).alias("cell")
        )
    )
    links = compare(
        cells.select("node", "cell"), _assign_probe_cells(candidates, cells, every_pair)
    )
    return links if every_pair else links.unionByName(hub_links)


def _choose_hubs(candidates: Candidates) -> DataFrame:
    """Assign each probing node the most central node in the lists it probes as its ``hub``.

    Centrality (``pull``) is the total length of the posting lists a node probes. A node that cannot
    avoid long lists has little unique text, so it lies near the centre of a large cluster.
    """
    centrality = candidates.probes.groupBy("node").agg(F.sum("length").alias("pull"))
    best_hub = F.max(F.struct("pull", F.col("node").alias("hub"))).alias("best")
    list_hubs = stage(
        candidates.postings.join(centrality, "node").groupBy("list").agg(best_hub)
    )
    hub_candidates = candidates.probes.join(list_hubs, "list")
    return (
        hub_candidates.groupBy("node")
        .agg(F.max("best").alias("best"))
        .select("node", "best.*")
    )


def _assign_probe_cells(
    candidates: Candidates, cells: DataFrame, every_pair: bool
) -> DataFrame:
    """Return the cells each node must probe. Matches are symmetric, so one direction is enough."""
    list_cells = stage(candidates.postings.join(cells, "node").drop("node").distinct())
    cell_key = F.struct("pull", "cell")
    probes = candidates.probes.join(
        cells.select("node", cell_key.alias("home")), "node"
    )
    is_own_cell = cell_key == F.col("home")
    needs_pairs = F.lit(every_pair) | (F.col("cell") % 2 == 0)
    return (
        probes.join(list_cells, "list")
        .filter((cell_key > F.col("home")) | (is_own_cell & needs_pairs))
        .select("node", "cell", is_own_cell.alias("at_home"))
        .distinct()
    )


def _compare(
    hosts: DataFrame,
    guests: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Split each cell's build and probe sides into blocks and compare each block pair as a tile."""
    both_sides = hosts.unionByName(guests, allowMissingColumns=True)
    members = stage(both_sides.join(texts.select("node", "size"), "node"))
    is_build = F.col("at_home").isNull()

    def count_blocks(side):
        load = F.sum(F.when(side, F.col("size") + _NODE_SHINGLES))
        return F.least(
            F.ceil(load / TILE_SHINGLES.get(texts.sparkSession)), F.count_if(side)
        )

    tile_grids = stage(
        members.groupBy("cell")
        .agg(
            count_blocks(is_build).alias("n_rows"),
            count_blocks(~is_build).alias("n_columns"),
        )
        .filter(F.col("n_columns") > 0)
    )

    def assign_blocks(side, count_col: str):
        block = F.array(F.pmod(F.xxhash64("node"), count_col))
        return F.explode(
            F.when(side, block).otherwise(F.sequence(F.lit(0), F.col(count_col) - 1))
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, width, threshold)

    return (
        members.join(tile_grids, "cell")
        .join(texts.select("node", "copies", "text"), "node")
        .withColumn("row", assign_blocks(is_build, "n_rows"))
        .withColumn("column", assign_blocks(~is_build, "n_columns"))
        .select("cell", "row", "column", "node", "at_home", "copies", "text")
        .groupBy("cell", "row", "column")
        .applyInArrow(compare_tile, _LINKS_SCHEMA)
    )


def _find_tile_links(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    is_probe = tile["at_home"].is_valid().to_numpy()
    tile = tile.take(np.argsort(is_probe))
    n_build = np.count_nonzero(~is_probe)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    shingles, offsets = build_exact_shingle_sets(tile["text"].combine_chunks(), width)
    sizes = np.diff(offsets)
    overlaps = compute_intersection_sizes(shingles, offsets, n_build)
    union_sizes = sizes[:n_build, None] + sizes[n_build:] - overlaps
    is_match = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    # Pairs within a cell appear in both directions, so keep only one.
    is_own_cell = tile["at_home"].fill_null(False).to_numpy()[n_build:]
    is_match &= ~is_own_cell | (nodes[:n_build, None] < nodes[n_build:])

    build_idx, probe_idx = np.nonzero(is_match)
    roots = local_connected_components(len(nodes), build_idx, n_build + probe_idx)
    n_links = np.concatenate([is_match @ copies[n_build:], copies[:n_build] @ is_match])
    columns = {
        "cell": tile["cell"],
        "node": nodes,
        "other": nodes[roots],
        "n_links": n_links,
    }
    return pa.table(columns).filter(n_links > 0)
