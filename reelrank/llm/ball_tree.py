"""Maximum inner-product search in a ball tree, by branch and bound (Ram and Gray, 2012).

The inner product of ``q`` with any point in a ball is at most ``q . centre + |q| * radius``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 256
# Widen bounds by this fraction of the maximum possible score so rounding never prunes a match.
_ROUNDING_TOLERANCE = 1e-12
_NO_MATCH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class BallNode:
    """A bounding ball for a subset of the point matrix's rows. Non-leaf nodes have two children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple[BallNode, ...]


def build_tree(
    points: np.ndarray, rows: np.ndarray, leaf_size: int = LEAF_SIZE
) -> BallNode:
    """Build a ball tree by recursively halving ``rows`` along the axis between two distant pivots."""
    node_points = points[rows]
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    halves = []
    if len(rows) > leaf_size:
        left_pivot = node_points[distances.argmax()]
        right_pivot = node_points[
            np.linalg.norm(node_points - left_pivot, axis=1).argmax()
        ]
        halves = np.array_split(
            rows[np.argsort(node_points @ (right_pivot - left_pivot))], 2
        )
    children = tuple(build_tree(points, half, leaf_size) for half in halves)
    return BallNode(rows, centre, distances.max(), children)


class TreeSearch:
    """Top-``k`` search for a batch of queries that traverse the tree together.

    Points are ranked by score, then by row index. ``thresholds`` are scores that other shards have
    already reached ``k`` times, so lower scores can be pruned. Integer vectors are scored exactly.
    """

    def __init__(
        self, points: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ):
        self._exact_points = points
        self._exact_queries = queries
        self._points = points.astype(float)
        self._queries = queries.astype(float)
        self._norms = np.linalg.norm(self._queries, axis=1)
        max_scores = self._norms * np.linalg.norm(self._points, axis=1).max()
        if points.dtype.kind == "i" and max_scores.max() >= _NO_MATCH:
            raise OverflowError(
                "inner products of these whole numbers may not fit in 64 bits"
            )
        self._slack = max_scores * _ROUNDING_TOLERANCE
        self._floors = thresholds - self._slack
        self._rows = np.full((len(queries), k), _NO_MATCH)
        min_score = -_NO_MATCH if points.dtype.kind == "i" else -np.inf
        self._scores = np.full((len(queries), k), min_score, points.dtype)
        self.scored = 0

    def run(
        self, point_ids: np.ndarray, exclude_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query rows, point rows and scores, skipping each query's ``exclude_ids`` entry."""
        self._point_ids, self._own_ids = point_ids, exclude_ids
        root = build_tree(self._points, np.arange(len(self._points)))
        query_rows = np.arange(len(self._queries))
        self._visit(root, query_rows, self._bounds(root, query_rows))
        is_match = self._rows != _NO_MATCH
        return np.nonzero(is_match)[0], self._rows[is_match], self._scores[is_match]

    def _bounds(self, node: BallNode, active: np.ndarray) -> np.ndarray:
        return self._queries[active] @ node.centre + self._norms[active] * node.radius

    def _visit(self, node: BallNode, active: np.ndarray, bounds: np.ndarray) -> None:
        active = active[bounds >= self._floors[active]]
        if not len(active):
            return
        if not node.children:
            self._scan(node.rows, active)
            return
        # Each query visits the child with the higher bound first, to prune more of the other.
        left, right = node.children
        left_bounds = self._bounds(left, active)
        right_bounds = self._bounds(right, active)
        left_first = left_bounds >= right_bounds
        self._visit(left, active[left_first], left_bounds[left_first])
        self._visit(right, active, right_bounds)
        self._visit(left, active[~left_first], left_bounds[~left_first])

    def _scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        k = self._rows.shape[1]
        self.scored += len(rows) * len(active)
        approx_scores = self._queries[active] @ self._points[rows].T
        is_candidate = approx_scores >= self._floors[active, None]
        if self._own_ids is not None:
            is_candidate &= self._own_ids[active, None] != self._point_ids[rows]
        query_mask = is_candidate.any(axis=1)
        point_mask = is_candidate.any(axis=0)
        active = active[query_mask]
        rows = rows[point_mask]
        is_candidate = is_candidate[query_mask][:, point_mask]

        exact_scores = np.einsum(
            "qd,pd->qp", self._exact_queries[active], self._exact_points[rows]
        )
        scores = np.hstack([self._scores[active], exact_scores])
        matches = np.hstack(
            [self._rows[active], np.where(is_candidate, rows, _NO_MATCH)]
        )
        top_k = np.lexsort((matches, -scores, matches == _NO_MATCH))[:, :k]
        self._scores[active] = np.take_along_axis(scores, top_k, axis=1)
        self._rows[active] = np.take_along_axis(matches, top_k, axis=1)
        filled_queries = active[self._rows[active, -1] != _NO_MATCH]
        thresholds = self._scores[filled_queries, -1] - self._slack[filled_queries]
        self._floors[filled_queries] = np.maximum(
            self._floors[filled_queries], thresholds
        )
