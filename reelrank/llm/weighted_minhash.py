"""Improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with a probability equal to their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

from __future__ import annotations

import numpy as np

from reelrank.llm.arrays import salt_hashes

# Number of features sampled at a time, chosen to keep the working set in the CPU cache.
_CHUNK_SIZE = 256
_UNIFORMS_PER_SAMPLE = 5


def compute_weighted_minhash(
    features: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return the MinHash signature of a non-empty set of hashed features with positive weights.

    The signature has ``num_samples`` hashes. The random numbers are derived from the features, so
    no vocabulary is needed.
    """
    sample_indices = np.arange(num_samples)
    seeds = salt_hashes(
        np.arange(_UNIFORMS_PER_SAMPLE * num_samples, dtype=np.uint64), 1
    ).astype(np.uint32)
    multipliers = (seeds | 1).reshape(_UNIFORMS_PER_SAMPLE, num_samples, 1)
    min_log_rank = np.full(num_samples, np.inf, np.float32)
    sampled_features = np.zeros(num_samples, np.uint64)
    sampled_levels = np.zeros(num_samples, np.int64)
    for start in range(0, len(features), _CHUNK_SIZE):
        chunk = features[start : start + _CHUNK_SIZE]
        log_weights = np.log(weights[start : start + _CHUNK_SIZE]).astype(np.float32)
        u1, u2, u3, u4, offset = (
            _bits_to_uniform(multiplier * salt_hashes(chunk, stream).astype(np.uint32))
            for stream, multiplier in enumerate(multipliers)
        )
        step = -np.log(u1 * u2)
        level = np.floor(log_weights / step + offset)
        log_rank = np.log(-np.log(u3 * u4)) - step * (level - offset + 1)
        min_indices = log_rank.argmin(axis=1)
        is_new_min = log_rank[sample_indices, min_indices] < min_log_rank
        min_log_rank[is_new_min] = log_rank[sample_indices, min_indices][is_new_min]
        sampled_features[is_new_min], sampled_levels[is_new_min] = (
            chunk[min_indices][is_new_min],
            level[sample_indices, min_indices][is_new_min],
        )
    return salt_hashes(sampled_features, sampled_levels)


def compute_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of consecutive samples. Keys of different bands never match."""
    return (
        salt_hashes(signature, np.arange(len(signature)))
        .reshape(num_bands, -1)
        .sum(axis=1)
        .view(np.int64)
    )


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Convert random 32-bit values, in place, to floats strictly between 0 and 1."""
    bits >>= 9
    bits |= np.float32(1).view(np.uint32) | 1
    uniforms = bits.view(np.float32)
    uniforms -= 1
    return uniforms
