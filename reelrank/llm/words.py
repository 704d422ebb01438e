"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelrank.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_ranges,
    from_blobs,
    mix,
    salt_hashes,
)

_SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]
# Translation tables that lowercase A-Z and map delimiter bytes to spaces.
LETTERS_AND_DIGITS = b"".join(
    b.lower() if b.isalnum() or not b.isascii() else b" " for b in _BYTES
)
NON_WHITESPACE = b"".join(b" " if b.isspace() else b.lower() for b in _BYTES)

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored in flat arrays.

    Text ``i`` has the bytes ``data[offsets[i]:offsets[i + 1]]`` and the words from ``bounds[i]``
    up to ``bounds[i + 1]``. ``starts`` and ``ends`` are the words' byte offsets in ``data``.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def shingles(self, width: int) -> np.ndarray:
        """Return the hash of the ``width``-word shingle starting at each word.

        The last ``width - 1`` shingles of each text cross into the next text and must not be used.
        """
        padded = np.append(self.hashes, np.zeros(width, np.uint64))
        combined = self.hashes.copy()
        for shift in range(1, width):
            combined *= GOLDEN_RATIO_64
            combined += padded[shift : shift + len(combined)]
        return mix(combined)

    def run_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and first-word indices of each ``width``-word shingle within one text."""
        return expand_ranges(self.bounds[:-1], self.bounds[1:] - width + 1)


def tokenize_texts(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes = LETTERS_AND_DIGITS
) -> TokenizedTexts:
    """Tokenize an Arrow column of texts into words."""
    return split_words(*from_blobs(texts), translation_table)


def split_words(
    data: np.ndarray, offsets: np.ndarray, translation_table: bytes
) -> TokenizedTexts:
    """Tokenize the UTF-8 texts delimited by ``offsets`` in ``data``."""
    normalized = data.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(normalized, np.uint8, len(data) + 1) != _SPACE
    continues_word = np.zeros_like(in_word)
    continues_word[1:] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
    bounds = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        data, offsets, bounds, starts, ends, _hash_spans(normalized, starts, ends)
    )


def _hash_spans(padded: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges eight bytes at a time."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = mix(uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    range_indices, chunk_indices = expand_ranges(
        np.ones_like(long_spans), (lengths[long_spans] + 7) // 8
    )
    span_indices = long_spans[range_indices]
    chunk_lengths = np.minimum(lengths[span_indices] - 8 * chunk_indices, 8)
    chunks = (
        uint64_view[starts[span_indices] + 8 * chunk_indices]
        & _BYTE_PREFIX_MASKS[chunk_lengths]
    )
    np.add.at(hashes, span_indices, salt_hashes(chunks, chunk_indices))
    return salt_hashes(hashes, lengths)


class RollingHash:
    """Polynomial hashes of word ranges, each computed in constant time.

    Hashes compose under concatenation: ``hash(a + b) == hash(a) + powers[len(a)] * hash(b)``.
    """

    def __init__(self, hashes: np.ndarray):
        self.powers = self._powers(GOLDEN_RATIO_64, len(hashes) + 1)
        self._inverse_powers = self._powers(_GOLDEN_INVERSE, len(hashes) + 1)
        self._sums = np.append(np.uint64(0), np.cumsum(hashes * self.powers[:-1]))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of each half-open range."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    @staticmethod
    def _powers(base: np.uint64, count: int) -> np.ndarray:
        factors = np.full(count, base)
        factors[0] = 1
        return np.cumprod(factors)
