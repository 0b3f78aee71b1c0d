"""Exact maximum inner product search over one shard of integer vectors.

Pruning uses the upper bound from Ram and Gray, "Maximum inner-product search using cone trees"
(2012): a vector within ``radius`` of ``centre`` scores at most
``dot(query, centre) + norm(query) * radius``.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
LARGEST_SCORE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Ball:
    """A ball tree node. Internal nodes have two ``children``; leaves have ``members`` (row indices)."""

    centre: np.ndarray
    radius: float
    children: tuple["Ball", ...] = ()
    members: np.ndarray | None = None

    @classmethod
    def around(cls, vectors: np.ndarray, members: np.ndarray, leaf_size: int) -> "Ball":
        """Build a tree over ``vectors[members]``, bisecting along the axis of two distant pivots."""
        points = vectors[members].astype(np.float64)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        # Pad the radius so that rounding error in a bound never prunes a true result.
        radius = distances.max() + 1e-9 * (distances.max() + np.linalg.norm(centre))
        if len(members) <= leaf_size:
            return cls(centre, radius, members=members)
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        halves = np.array_split(members[np.argsort(points @ (pivot_a - pivot_b))], 2)
        return cls(
            centre,
            radius,
            tuple(cls.around(vectors, half, leaf_size) for half in halves),
        )


class TopKSearch:
    """Top-``k`` search for a batch of queries that share a single tree traversal.

    Attributes:
        floors: per-query pruning threshold, the kth best score seen so far in any shard.
        scores, ids: the current top results, best first; ``NO_SCORE`` marks an empty slot.
        products: the number of query-vector inner products computed.
    """

    def __init__(
        self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int
    ):
        self._queries = queries
        self._query_ids = query_ids
        self._floats = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._floats, axis=1)
        self.floors = floors.copy()
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.products = 0

    def run(self, vectors: np.ndarray, ids: np.ndarray, leaf_size: int = 128) -> None:
        """Run a best-first search, pruning queries whose threshold exceeds a node's upper bound."""
        root = Ball.around(vectors, np.arange(len(vectors)), leaf_size)
        all_queries = np.arange(len(self._queries))
        tiebreaker = count()
        heap = [
            (0.0, next(tiebreaker), root, all_queries, self._bounds(root, all_queries))
        ]
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            # Don't prune on equality: the node may contain a tied score with a smaller id.
            active = active[bounds >= self.floors[active]]
            if len(active) == 0:
                continue
            for child in node.children:
                bounds = self._bounds(child, active)
                priority = (bounds / np.maximum(self._norms[active], 1.0)).max()
                heapq.heappush(
                    heap, (-priority, next(tiebreaker), child, active, bounds)
                )
            if not node.children:
                self._scan(active, vectors[node.members], ids[node.members])

    def _bounds(self, node: Ball, active: np.ndarray) -> np.ndarray:
        bounds = self._floats[active] @ node.centre + self._norms[active] * node.radius
        return np.maximum(bounds, -LARGEST_SCORE)

    def _scan(self, active: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        float_vectors = vectors.astype(np.float64)
        # float64 represents integers exactly up to 2**53, and its matmul is much faster.
        if (
            self._norms[active].max() * np.linalg.norm(float_vectors, axis=1).max()
            < 2.0**52
        ):
            scores = (self._floats[active] @ float_vectors.T).astype(np.int64)
        else:
            exact_scores = self._queries[active].astype(object) @ vectors.T.astype(
                object
            )
            scores = np.clip(exact_scores, -LARGEST_SCORE, LARGEST_SCORE).astype(
                np.int64
            )
        self.products += scores.size
        not_self = ids != self._query_ids[active, None]
        row, column = np.nonzero((scores >= self.floors[active, None]) & not_self)
        self._admit(active[row], scores[row, column], ids[column])

    def _admit(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        updated = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.append(query_idx, np.repeat(updated, k))
        scores = np.append(scores, self.scores[updated])
        ids = np.append(ids, self.ids[updated])
        order = np.lexsort((ids, ~scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_k], ids[top_k]
        self.floors[updated] = np.maximum(
            self.floors[updated], self.scores[updated, -1]
        )
