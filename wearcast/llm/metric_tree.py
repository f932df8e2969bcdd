"""An M-tree (Ciaccia, Patella and Zezula, 1997) for exact maximum inner product search.

Each vector is augmented with an extra coordinate that places it on a sphere whose radius is the
largest vector norm. Queries use 0 for that coordinate, so the squared distance from a query to a
vector is ``|q|^2 + sphere^2 - 2 dot(q, x)``: the nearest vectors in this metric are those with the
highest inner product.
"""

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Queries visiting a page are batched by lower bound, in bins of this fraction of the sphere radius.
_BOUND_STEP = 1 / 16
# Relative tolerance that prevents floating-point rounding in the bounds from pruning a tie.
_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. Leaf entries are vectors; internal entries route to child pages.

    Attributes:
        targets: vector ids in a leaf, otherwise child page numbers.
        vectors: each entry's vector; a routing entry uses one from its subtree.
        radii: the covering radius of each entry's subtree around that vector.
        parent_distances: the distance from each entry to this page's routing vector.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class Tree(NamedTuple):
    """The pages, root first, and the radius of the sphere on which the augmented vectors lie."""

    pages: list[Page]
    sphere: float


def build_tree(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> Tree:
    """Bulk-load one or more integer vectors, top down, into pages of at most ``page_size``."""
    sq_norms = np.square(vectors, dtype=float).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    pages = []
    subtrees = [(np.arange(len(ids)), None)]
    for members, parent in subtrees:
        is_leaf = len(members) <= page_size
        if is_leaf:
            entries = members
            targets = ids[members]
            radii = np.zeros(len(members))
        else:
            groups = [
                members[group]
                for group in _partition_points(points[members], page_size)
            ]
            entries = np.array(
                [group[_nearest_to_centroid(points[group])] for group in groups]
            )
            group_dists = map(
                _distances, (points[group] for group in groups), points[entries]
            )
            radii = np.array([dists.max() for dists in group_dists])
            targets = len(subtrees) + np.arange(len(groups))
            subtrees.extend(zip(groups, entries))
        parent_dists = (
            0 * radii if parent is None else _distances(points[entries], points[parent])
        )
        pages.append(Page(is_leaf, targets, vectors[entries], radii, parent_dists))
    return Tree(pages, float(np.sqrt(sq_norms.max())))


class Search:
    """Best-first top-k search for a batch of queries that share page reads.

    Attributes:
        scores, ids: each query's top k results, ties broken by id; ``NO_SCORE`` marks empty slots.
        n_computed: the number of inner products computed after pruning by the stored distances.
    """

    def __init__(self, tree: Tree, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._floats = queries.astype(float)
        self._squares = np.square(self._floats).sum(axis=1) + tree.sphere**2
        self._step = _BOUND_STEP * max(tree.sphere, 1)
        self._reach = np.full(len(queries), np.inf)
        self._queue, self._waiting = [], defaultdict(list)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.n_computed = 0

    def run(self) -> "Search":
        zeros = np.zeros(len(self._queries))
        self._enqueue(0, np.arange(len(self._queries)), zeros, zeros)
        while self._queue:
            key = heapq.heappop(self._queue)
            q_idx, bounds, parent_dists = map(
                np.concatenate, zip(*self._waiting.pop(key))
            )
            in_range = bounds <= self._reach[q_idx]
            if in_range.any():
                self._visit(
                    self._tree.pages[-key[1]], q_idx[in_range], parent_dists[in_range]
                )
        return self

    def _enqueue(
        self, page: int, q_idx: np.ndarray, bounds: np.ndarray, parent_dists: np.ndarray
    ):
        priorities = bounds // self._step
        for priority in np.unique(priorities).tolist():
            key = (priority, -page)
            mask = priorities == priority
            if key not in self._waiting:
                heapq.heappush(self._queue, key)
            self._waiting[key].append((q_idx[mask], bounds[mask], parent_dists[mask]))

    def _visit(self, page: Page, q_idx: np.ndarray, parent_dists: np.ndarray) -> None:
        # The triangle inequality gives a lower bound on each entry's distance without computing it.
        bounds = np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
        in_range = bounds <= self._reach[q_idx, None]
        q_idx = q_idx[in_range.any(axis=1)]
        entries = np.flatnonzero(in_range.any(axis=0))
        products = self._floats[q_idx] @ page.vectors[entries].T.astype(float)
        self.n_computed += products.size
        if page.is_leaf:
            exact_scores = self._exact(q_idx, page.vectors[entries], products)
            self._offer(q_idx, page.targets[entries], exact_scores)
            return
        distances = self._distance(q_idx[:, None], products)
        for entry, distance in zip(entries, distances.T):
            bound = np.maximum(distance - page.radii[entry], 0)
            mask = bound <= self._reach[q_idx]
            self._enqueue(
                int(page.targets[entry]), q_idx[mask], bound[mask], distance[mask]
            )

    def _offer(self, q_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[self._query_ids[q_idx, None] == ids] = NO_SCORE
        can_improve = (scores >= self.scores[q_idx, -1:]).any(axis=1)
        q_idx = q_idx[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[q_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[q_idx], scores])
        top_k = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.ids[q_idx] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[q_idx] = np.take_along_axis(scores, top_k, axis=1)
        full_idx = q_idx[self.scores[q_idx, -1] != NO_SCORE]
        tolerance = _TOLERANCE * np.sqrt(self._squares[full_idx])
        self._reach[full_idx] = (
            self._distance(full_idx, self.scores[full_idx, -1]) + tolerance
        )

    def _distance(self, q_idx: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[q_idx] - 2.0 * products, 0))

    def _exact(
        self, q_idx: np.ndarray, vectors: np.ndarray, products: np.ndarray
    ) -> np.ndarray:
        """Return the inner products as integers. Below 2 ** 53, float sums are already exact."""
        if self._squares[q_idx].max(initial=0) < 2**53:
            return products.astype(np.int64)
        exact_products = self._queries[q_idx].astype(object) @ vectors.T.astype(object)
        return np.clip(exact_products, NO_SCORE + 1, -1 - NO_SCORE).astype(np.int64)


def _distances(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - origin, axis=1)


def _nearest_to_centroid(points: np.ndarray) -> int:
    return _distances(points, points.mean(axis=0)).argmin()


def _partition_points(points: np.ndarray, page_size: int) -> list[np.ndarray]:
    """Partition points around farthest-first pivots, or evenly if the result is heavily skewed."""
    n_groups = min(page_size, -(-2 * len(points) // page_size))
    sq_norms = np.square(points).sum(axis=1)
    min_sq_dists = np.full(len(points), np.inf)
    labels = np.zeros(len(points), int)
    pivot = 0
    for label in range(n_groups):
        sq_dists = sq_norms + sq_norms[pivot] - 2 * (points @ points[pivot])
        labels[sq_dists < min_sq_dists] = label
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
        pivot = min_sq_dists.argmax()
    sizes = np.bincount(labels)
    if sizes.max() > 0.9 * len(points):
        return np.array_split(np.lexsort((min_sq_dists, labels)), n_groups)
    return np.split(np.argsort(labels, kind="stable"), np.cumsum(sizes[sizes > 0])[:-1])
