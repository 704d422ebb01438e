"""Compact windows: all long subsequences of a text, grouped by their min-hash (Peng et al., 2023).

The root of a text's Cartesian tree is its smallest token, and the parts on either side are its
subtrees. A node ``(low, root, high)`` therefore represents all subsequences of ``[low, high)`` that
contain ``root``, and they all have that token as their min-hash. Only about ``2n / width`` nodes
span ``width`` tokens or more.
"""

from __future__ import annotations

import numpy as np

from reelrank.llm.arrays import is_group_start

_LOW_32_MASK = np.uint64((1 << 32) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))


def build_compact_windows(
    hashes: np.ndarray, lows: np.ndarray, highs: np.ndarray, width: int
) -> np.ndarray:
    """Return rows ``low, root, high`` for the nodes spanning at least ``width`` tokens.

    Text ``i`` is ``hashes[lows[i]:highs[i]]``. All texts' trees are built together, level by level.
    """
    # Break ties by hashed position so that the tree of a repetitive text stays shallow.
    tie_breakers = (
        np.arange(len(hashes), dtype=np.uint64) * _HASH_MULTIPLIER & _LOW_32_MASK
    )
    keys = np.append(hashes & ~_LOW_32_MASK | tie_breakers, np.uint64(0))
    levels = [np.zeros((3, 0), np.int64)]
    while (is_wide_enough := highs - lows >= width).any():
        lows = lows[is_wide_enough]
        highs = highs[is_wide_enough]
        min_keys = np.minimum.reduceat(keys[: highs[-1] + 1], _interleave(lows, highs))[
            ::2
        ]
        roots = (min_keys * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK).astype(np.int64)
        levels.append(np.stack([lows, roots, highs]))
        lows = _interleave(lows, roots + 1)
        highs = _interleave(roots, highs)
    return np.concatenate(levels, axis=1)


def get_run_start_intervals(
    windows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open interval in which each window's runs of ``width`` tokens start."""
    lows, roots, highs = windows
    return np.maximum(lows, roots - width + 1), np.minimum(roots, highs - width) + 1


def merge_intervals(
    labels: np.ndarray, starts: np.ndarray, ends: np.ndarray, votes: int, max_gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return label, start and end of each span covered by at least ``votes`` same-label intervals.

    Spans with the same label that are at most ``max_gap`` apart are merged. The result is sorted.
    """
    labels = np.tile(labels, 2)
    positions = np.concatenate([starts, ends])
    deltas = np.repeat([1, -1], len(starts))
    order = np.lexsort((deltas, positions, labels))
    labels = labels[order]
    positions = positions[order]
    covered = np.flatnonzero(np.cumsum(deltas[order]) >= votes)
    labels = labels[covered]
    starts = positions[covered]
    ends = positions[covered + 1]
    is_start = is_group_start(labels)
    is_start[1:] |= starts[1:] - ends[:-1] > max_gap
    return labels[is_start], starts[is_start], ends[np.roll(is_start, -1)]


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.stack([even, odd], axis=1).ravel()
