"""A KD-tree over integer vectors for batched maximum inner product search."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
# Inner products are clipped to this magnitude, preserving their sign.
MAX_SCORE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Node:
    """A tree node with a tight bounding box and either two children or, for a leaf, its points."""

    low: np.ndarray
    high: np.ndarray
    smallest_id: int
    halves: tuple[Node, ...] = ()
    ids: np.ndarray | None = None
    points: np.ndarray | None = None


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> Node:
    """Split at the median of the widest dimension until leaves have at most ``leaf_size`` points. Break ties by id."""
    low, high = points.min(axis=0), points.max(axis=0)
    if len(ids) <= leaf_size:
        return Node(low, high, ids.min(), ids=ids, points=points)
    order = np.lexsort((ids, points[:, np.argmax(high - low)]))
    children = tuple(
        build_tree(ids[indices], points[indices], leaf_size)
        for indices in np.array_split(order, 2)
    )
    return Node(low, high, ids.min(), children)


def select_exact_dtype(root: Node, queries: np.ndarray) -> type:
    """Return the fastest dtype in which all inner products of the integer queries and the tree's points are exact."""
    bound = np.abs(np.array([root.low, root.high], float)).max(axis=0) @ np.abs(
        queries.astype(float)
    ).max(axis=0)
    return np.float64 if bound < 2.0**52 else np.int64 if bound < 2.0**62 else object


def _as_scores(products: np.ndarray) -> np.ndarray:
    return (
        products.clip(-MAX_SCORE, MAX_SCORE) if products.dtype == object else products
    ).astype(np.int64)


class TopKSearch:
    """Tracks the top ``k`` hits for a batch of queries, ordered by descending score and then ascending id.

    Each query is initialised with ``k`` placeholders at its floor, the k-th best hit already known from elsewhere,
    so only better points are accepted. A point with the query's own id is always excluded.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        floor: tuple[np.ndarray, np.ndarray],
    ):
        self._own_ids, self._queries = query_ids, queries
        self._positive = np.maximum(queries, 0)
        self._negative = np.minimum(queries, 0)
        self.scores, self.ids = (
            np.repeat(values[:, None], k, axis=1) for values in floor
        )
        self.found = np.zeros(self.ids.shape, bool)
        self.products = 0

    def visit(self, root: Node) -> None:
        """Run a best-first search, always expanding the node with the largest potential gain for any query."""
        heap, tiebreaker = [], count()

        def enqueue(node: Node, rows: np.ndarray) -> None:
            bounds = _as_scores(
                self._positive[rows] @ node.high + self._negative[rows] @ node.low
            )
            can_improve = self._may_improve(rows, bounds, node.smallest_id)
            if can_improve.any():
                rows = rows[can_improve]
                bounds = bounds[can_improve]
                kth_scores = np.where(
                    self.scores[rows, -1] == NO_SCORE, 0, self.scores[rows, -1]
                )
                heapq.heappush(
                    heap,
                    (
                        np.min(kth_scores - bounds.astype(float)),
                        next(tiebreaker),
                        node,
                        rows,
                        bounds,
                    ),
                )

        enqueue(root, np.arange(len(self._queries)))
        while heap:
            *_, node, rows, bounds = heapq.heappop(heap)
            rows = rows[self._may_improve(rows, bounds, node.smallest_id)]
            for child in node.halves:
                enqueue(child, rows)
            if not node.halves:
                self._scan(node, rows)

    def _may_improve(
        self, rows: np.ndarray, bounds: np.ndarray, smallest_id: int
    ) -> np.ndarray:
        kth_scores = self.scores[rows, -1]
        return (bounds > kth_scores) | (bounds == kth_scores) & (
            smallest_id < self.ids[rows, -1]
        )

    def _scan(self, leaf: Node, rows: np.ndarray) -> None:
        scores = _as_scores(self._queries[rows] @ leaf.points.T)
        self.products += scores.size
        is_not_self = self._own_ids[rows, None] != leaf.ids
        scores[~is_not_self] = NO_SCORE
        can_improve = self._may_improve(rows, scores.max(axis=1), leaf.smallest_id)
        rows = rows[can_improve]
        scores = scores[can_improve]
        is_not_self = is_not_self[can_improve]
        ids = np.hstack([self.ids[rows], np.broadcast_to(leaf.ids, scores.shape)])
        scores = np.hstack([self.scores[rows], scores])
        found = np.hstack([self.found[rows], is_not_self])
        top_indices = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        for target, merged in (
            (self.ids, ids),
            (self.scores, scores),
            (self.found, found),
        ):
            target[rows] = np.take_along_axis(merged, top_indices, axis=1)
