"""Link near duplicates within a comparison group, a bounded set of weighted feature vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelrank.llm.arrays import (
    expand_ranges,
    from_blobs,
    offsets_to_segment_ids,
    segment_sums,
)

# Only features present in at least 1 in this many members go in the dense matrix, to cap its size.
_DENSE_FEATURE_DIVISOR = 8
_BOUNDS_BATCH_SIZE = 1 << 20
# Upper bounds are computed in float32, so they are loosened by more than the rounding error.
_BOUND_SAFETY_FACTOR = 1.001


def link_similar_members(group: pa.Table, min_overlap_ratio: float) -> pa.Table:
    """Link each cluster in the group (``node``) to the earliest one it merges with (``root``).

    A member's input ``root`` is its current cluster. Two members' clusters are merged if they share
    one of their ``buckets`` and at least ``min_overlap_ratio`` of their combined ``weight``.
    """
    vectors = _MemberVectors(group)
    buckets = (
        group["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(group.num_rows, -1)
    )
    roots = np.stack([column.to_numpy() for column in group["root"].flatten()], axis=1)
    _, first_rows, cluster_ids = np.unique(
        roots, axis=0, return_index=True, return_inverse=True
    )
    cluster_ids = cluster_ids.ravel()
    thresholds = min_overlap_ratio * group["weight"].to_numpy()

    for row, candidates in vectors.possible_partners(cluster_ids, thresholds):
        candidates = candidates[cluster_ids[candidates] != cluster_ids[row]]
        candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
        if len(candidates):
            matches = candidates[
                vectors.common_weight(row, candidates)
                >= thresholds[row] + thresholds[candidates]
            ]
            merged_ids = cluster_ids[np.append(matches, row)]
            cluster_ids[np.isin(cluster_ids, merged_ids)] = merged_ids.min()
    nodes = group["root"].take(first_rows)
    return pa.table({"node": nodes, "root": nodes.take(cluster_ids[first_rows])})


class _MemberVectors:
    """Sparse weight vectors for a group's members, with features dictionary-encoded per group."""

    def __init__(self, group: pa.Table):
        features, self._bounds = from_blobs(group["features"], np.uint64)
        self._weights, _ = from_blobs(group["weights"], np.float64)
        encoded = pa.array(features).dictionary_encode()
        self._features = encoded.indices.to_numpy()
        self._scratch = np.zeros(len(encoded.dictionary))

    def common_weight(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact overlap (sum of element-wise minima) of ``row`` with each candidate."""
        row_slice = slice(self._bounds[row], self._bounds[row + 1])
        self._scratch[self._features[row_slice]] = self._weights[row_slice]
        candidate_indices, positions = expand_ranges(
            self._bounds[candidates], self._bounds[candidates + 1]
        )
        min_weights = np.minimum(
            self._weights[positions], self._scratch[self._features[positions]]
        )
        self._scratch[self._features[row_slice]] = 0
        return np.bincount(candidate_indices, min_weights, len(candidates))

    def possible_partners(
        self, cluster_ids: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(row, candidates)`` where a pair's overlap could reach its summed ``thresholds``.

        The minimum of two weights is at most their geometric mean, so a matrix product over the
        frequent features gives a tight upper bound. Pairs within the largest cluster are skipped.
        """
        is_frequent = np.bincount(self._features) * _DENSE_FEATURE_DIVISOR >= len(
            cluster_ids
        )
        is_dense = is_frequent[self._features]
        sparse_totals = segment_sums(self._weights * ~is_dense, self._bounds).astype(
            np.float32
        )
        sqrt_weights = np.zeros((len(cluster_ids), is_frequent.sum()), np.float32)
        columns = (np.cumsum(is_frequent) - 1)[self._features[is_dense]]
        sqrt_weights[offsets_to_segment_ids(self._bounds)[is_dense], columns] = np.sqrt(
            self._weights[is_dense]
        )
        thresholds = (thresholds / _BOUND_SAFETY_FACTOR).astype(np.float32)

        probe_rows = np.flatnonzero(cluster_ids != np.bincount(cluster_ids).argmax())
        for rows in np.array_split(
            probe_rows, len(probe_rows) * len(cluster_ids) // _BOUNDS_BATCH_SIZE + 1
        ):
            upper_bounds = sqrt_weights[rows] @ sqrt_weights.T + np.minimum(
                sparse_totals[rows, None], sparse_totals
            )
            is_candidate = upper_bounds >= thresholds[rows, None] + thresholds
            is_candidate[np.arange(len(rows)), rows] = False
            for index in np.flatnonzero(is_candidate.any(axis=1)):
                yield rows[index], np.flatnonzero(is_candidate[index])
