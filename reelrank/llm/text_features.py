"""Document-level features that separate prose from junk in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from reelrank.llm.arrays import (
    is_group_start,
    offsets_to_segment_ids,
    segment_sums,
    chunk_texts,
)
from reelrank.llm.words import tokenize_texts

_CHUNK_BYTES = 1 << 20
# Each row has a byte histogram, so even an empty text uses memory.
_ROW_BYTES = 256
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "line_break_share": b"\n",
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "top_word_share",
    "distinct_word_share",
    "distinct_pair_share",
    "distinct_shingle_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All features are zero for null or empty text."""
    chunks = map(_compute_features, chunk_texts(texts, _CHUNK_BYTES, _ROW_BYTES))
    return np.concatenate([np.zeros((0, len(FEATURES))), *chunks])


def _compute_features(texts: pa.Array) -> np.ndarray:
    words = tokenize_texts(texts)
    num_texts = len(texts)
    histograms = np.bincount(
        offsets_to_segment_ids(words.offsets) * 256 + words.data,
        minlength=256 * num_texts,
    )
    byte_freqs = (
        histograms.reshape(num_texts, 256)
        / np.maximum(np.diff(words.offsets), 1)[:, None]
    )
    features = {
        name: byte_freqs[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    features["byte_entropy"] = -(
        byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
    ).sum(axis=1)

    features["words"] = np.diff(words.bounds)
    inv_word_counts = 1 / np.maximum(features["words"], 1)
    word_lengths = words.ends - words.starts
    features["mean_word_bytes"] = (
        segment_sums(word_lengths, words.bounds) * inv_word_counts
    )
    features["short_word_share"] = (
        segment_sums(word_lengths <= 3, words.bounds) * inv_word_counts
    )
    features["long_word_share"] = (
        segment_sums(word_lengths > 15, words.bounds) * inv_word_counts
    )

    for name, width in (("word", 1), ("pair", 2), ("shingle", 5)):
        rows, positions = words.run_starts(width)
        # Pack the row index into the high bits so one sort groups n-grams by text and then by hash.
        keys = np.sort(
            rows << 48
            | (words.shingles(width)[positions] >> np.uint64(16)).view(np.int64)
        )
        group_starts = np.flatnonzero(is_group_start(keys))
        ngram_counts = np.maximum(features["words"] - width + 1, 1)
        features[f"distinct_{name}_share"] = (
            np.bincount(rows[group_starts], minlength=num_texts) / ngram_counts
        )
        if width == 1:
            top_word_counts = np.zeros(num_texts, np.int64)
            np.maximum.at(
                top_word_counts,
                rows[group_starts],
                np.diff(group_starts, append=len(keys)),
            )
            features["top_word_share"] = top_word_counts * inv_word_counts
    return np.stack([features[name] for name in FEATURES], axis=1, dtype=float)
