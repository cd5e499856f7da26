"""Exact maximum inner-product search using branch and bound on a ball tree.

Scores within a node are bounded by ``query . center + |query| radius`` (Ram and Gray, "Maximum
inner-product search using cone trees", 2012).
"""

import heapq
from typing import NamedTuple

import numpy as np

LOWEST, HIGHEST = -(2**63), 2**63 - 1

_LEAF_SIZE = 128
_QUERIES_PER_BATCH = 512
# Relative tolerance added to the bounds, far larger than any rounding error.
_TOLERANCE = 1e-9


class BallNode(NamedTuple):
    """A ball tree node with the indices of the vectors it contains."""

    center: np.ndarray
    radius: float
    members: np.ndarray
    halves: tuple

    def leaves(self) -> list[np.ndarray]:
        """Return the vector indices of each leaf in this subtree."""
        return [leaf for child in self.halves for leaf in child.leaves()] or [
            self.members
        ]


def build_tree(
    vectors: np.ndarray, leaf_size: int, members: np.ndarray | None = None
) -> BallNode:
    """Build a ball tree by recursive median splits along the axis between two distant pivots."""
    members = np.arange(len(vectors)) if members is None else members
    points = vectors[members].astype(np.float64)
    center = points.mean(axis=0)
    distances = np.linalg.norm(points - center, axis=1)
    splits = []
    if len(members) > leaf_size:
        left_pivot = points[distances.argmax()]
        right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
        splits = np.array_split(
            members[np.argsort(points @ (right_pivot - left_pivot))], 2
        )
    children = tuple(build_tree(vectors, leaf_size, split) for split in splits)
    return BallNode(center, distances.max(), members, children)


class ShardIndex:
    """A ball tree over integer vectors. ``scored`` counts the inner products computed so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids = ids
        self._vectors = vectors
        self.scored = 0
        self._root = build_tree(vectors, _LEAF_SIZE)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Find each query's top ``k`` hits at or above its minimum score, excluding its own id.

        Returns an array with three rows: query index, hit id and score. Similar queries are
        batched to share a tree traversal.
        """
        results = []
        for batch in build_tree(queries, _QUERIES_PER_BATCH).leaves():
            results.append(self._walk(ids[batch], queries[batch], min_scores[batch], k))
            results[-1][0] = batch[results[-1][0]]
        return np.hstack(results)

    def _walk(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Visit nodes by descending upper bound, pruning queries that a node cannot improve."""
        points = queries.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        hits = np.empty((3, 0), np.int64)
        heap = [(0.0, 0, self._root, np.arange(len(ids)), np.full(len(ids), np.inf))]
        while heap:
            *_, node, active, bounds = heapq.heappop(heap)
            if not len(active := active[bounds >= min_scores[active]]):
                continue
            for child in node.halves:
                padded_radius = child.radius + _TOLERANCE * (
                    child.radius + np.linalg.norm(child.center)
                )
                bounds = np.maximum(
                    points[active] @ child.center + norms[active] * padded_radius,
                    LOWEST,
                )
                heapq.heappush(
                    heap, (-bounds.max(), child.members[0], child, active, bounds)
                )
            if not node.halves:
                leaf_ids = self._ids[node.members]
                scores = inner_products(queries[active], self._vectors[node.members])
                self.scored += scores.size
                is_hit = (scores >= min_scores[active, None]) & (
                    ids[active, None] != leaf_ids
                )
                rows, columns = np.nonzero(is_hit)
                if len(rows):
                    new_hits = np.stack(
                        [active[rows], leaf_ids[columns], scores[is_hit]]
                    )
                    hits = _keep_top_k(np.hstack([hits, new_hits]), k, min_scores)
        return hits


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of integer vectors, clipped to the int64 range."""
    floats = left.astype(np.float64), right.astype(np.float64)
    if np.prod([np.linalg.norm(matrix, axis=1).max() for matrix in floats]) < 2**52:
        return (floats[0] @ floats[1].T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, LOWEST, HIGHEST
    ).astype(np.int64)


def _keep_top_k(hits: np.ndarray, k: int, min_scores: np.ndarray) -> np.ndarray:
    """Keep each query's top ``k`` hits and raise ``min_scores`` in place to the k-th best score."""
    hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
    query_idx, _, scores = hits
    ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) + 1
    min_scores[query_idx[ranks == k]] = scores[ranks == k]
    return hits[:, ranks <= k]
