"""Batched maximum inner product search using ball tree branch and bound (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

# Sentinel lower than any valid score.
NO_SCORE = -np.iinfo(np.int64).max

# Minimum and maximum valid scores. Inner products outside this range are clamped.
SCORE_RANGE = (NO_SCORE + 1, np.iinfo(np.int64).max)

LEAF_ROWS = 256

# float64 represents every integer up to this limit, so its fast matrix product is exact below it.
_FLOAT64_EXACT_LIMIT = 2.0**52

# An inner product fits in int64 if the product of the two vector norms is below this limit.
_INT64_EXACT_LIMIT = 2.0**62

# Safety margin that exceeds the relative rounding error of a bound.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallTreeNode:
    """A node covering matrix ``rows`` within ``radius`` of ``centre``, with children ``halves``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[BallTreeNode, ...]

    @classmethod
    def around(
        cls, vectors: np.ndarray, row_indices: np.ndarray, leaf_rows: int
    ) -> BallTreeNode:
        """Build a subtree by recursive median splits along the axis between two distant pivots."""
        points = vectors[row_indices].astype(np.float64)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(row_indices) <= leaf_rows:
            return cls(row_indices, centre, radius, ())
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        splits = np.array_split(
            row_indices[np.argsort(points @ (pivot_a - pivot_b), kind="stable")], 2
        )
        children = tuple(
            cls.around(vectors, np.sort(split), leaf_rows) for split in splits
        )
        return cls(row_indices, centre, radius, children)


class TopKInnerProductSearch:
    """Top-k inner product search over one shard of integer vectors for a batch of queries.

    Attributes:
        scores: Each query's top ``k`` inner products so far, in descending order and padded
            with ``NO_SCORE``.
        rows: The shard row index for each score. Ties are broken by lowest row index.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        queries: np.ndarray,
        excluded_rows: np.ndarray,
        k: int,
    ):
        """``excluded_rows`` holds each query's self-match row index to exclude, or -1 for none."""
        self._norms, self._vector_norms = (
            np.linalg.norm(m, axis=1) for m in (queries, vectors)
        )
        self._greatest = self._norms.max() * self._vector_norms.max()
        dtype = np.float64 if self._greatest < _FLOAT64_EXACT_LIMIT else np.int64
        self._vectors = vectors.astype(dtype)
        self._queries = queries.astype(dtype)
        self._own_rows, self._k = excluded_rows, k
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.rows = np.zeros((len(queries), k), np.int64)
        self.products_computed = 0

    def search(self, min_scores: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        """Traverse the tree best-first by upper bound, pruning queries that a node cannot improve.

        A node's upper bound is its centre's score plus its radius times the query norm.
        ``min_scores`` holds the kth-best scores from other shards, used as pruning thresholds.
        """
        root = BallTreeNode.around(
            self._vectors, np.arange(len(self._vectors)), leaf_rows
        )
        all_query_indices = np.arange(len(self._queries))
        tiebreaker = count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                root,
                all_query_indices,
                self._bounds(root, all_query_indices),
            )
        ]
        while heap:
            _, _, node, query_indices, bounds = heapq.heappop(heap)
            query_indices = query_indices[
                bounds
                >= np.maximum(self.scores[query_indices, -1], min_scores[query_indices])
            ]
            if len(query_indices) and not node.halves:
                self._scan(node.rows, query_indices, min_scores)
            for child in node.halves if len(query_indices) else ():
                bounds = self._bounds(child, query_indices)
                heapq.heappush(
                    heap,
                    (-bounds.max(), next(tiebreaker), child, query_indices, bounds),
                )

    def _bounds(self, node: BallTreeNode, query_indices: np.ndarray) -> np.ndarray:
        bounds = (
            self._queries[query_indices] @ node.centre
            + self._norms[query_indices] * node.radius
        )
        return np.maximum(bounds, SCORE_RANGE[0])

    def _products(
        self, row_indices: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products, falling back to Python ints where int64 may overflow."""
        queries = self._queries[query_indices]
        vectors = self._vectors[row_indices]
        products = (queries @ vectors.T).astype(np.int64)
        if self._greatest >= _INT64_EXACT_LIMIT:
            may_overflow = (
                np.outer(self._norms[query_indices], self._vector_norms[row_indices])
                >= _INT64_EXACT_LIMIT
            )
            for i in np.flatnonzero(may_overflow.any(axis=1)):
                exact = vectors[may_overflow[i]].astype(object) @ queries[i].astype(
                    object
                )
                products[i, may_overflow[i]] = np.clip(exact, *SCORE_RANGE)
        return products

    def _scan(
        self, row_indices: np.ndarray, query_indices: np.ndarray, min_scores: np.ndarray
    ) -> None:
        products = self._products(row_indices, query_indices)
        self.products_computed += products.size
        products[self._own_rows[query_indices, None] == row_indices] = NO_SCORE
        can_improve = products.max(axis=1) >= np.maximum(
            self.scores[query_indices, -1], min_scores[query_indices]
        )
        query_indices = query_indices[can_improve]
        products = products[can_improve]

        scores = [self.scores[query_indices]]
        candidate_rows = [self.rows[query_indices]]
        batch_indices = np.arange(len(query_indices))
        for _ in range(min(self._k, len(row_indices))):
            best_indices = products.argmax(axis=1)
            scores.append(products[batch_indices, best_indices])
            candidate_rows.append(row_indices[best_indices])
            products[batch_indices, best_indices] = NO_SCORE
        scores = np.column_stack(scores)
        candidate_rows = np.column_stack(candidate_rows)
        top_k_indices = np.lexsort((candidate_rows, -scores))[:, : self._k]
        self.scores[query_indices] = np.take_along_axis(scores, top_k_indices, axis=1)
        self.rows[query_indices] = np.take_along_axis(
            candidate_rows, top_k_indices, axis=1
        )
