"""Line-level deduplication of exact and near duplicates, by word-level edit distance.

Near duplicates are found with a deletion-neighbourhood join. A line's variants are generated by
editing up to ``max_edits`` words, either deleting the word (for an insertion or deletion) or
masking it (for a substitution). Two lines are within the edit limit if and only if they share a
variant at a low enough combined cost. Each line is therefore only verified against the *earliest*
line that shares a variant, which avoids a pair explosion when millions of lines follow a template.

A line has about as many variants as words, so they are only generated for lines that pass a
pigeonhole filter: ``k`` edits leave one of ``k + 1`` segments intact, so near duplicates share one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    collect_list,
    get,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from reelrank.llm.arrays import (
    expand_ranges,
    from_blobs,
    is_group_start,
    offsets_to_segment_ids,
    segment_sums,
    salt_hashes,
    to_blobs,
)
from reelrank.llm.blocks import (
    BLOCK_BYTES,
    TextBlocks,
    KeyOccurrences,
    KeyStats,
    read_block_documents,
    partition_documents,
)
from reelrank.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    skew_join_aggregate,
    pack_rows,
    materialize_step,
    unpack_rows,
)
from reelrank.llm.words import (
    NON_WHITESPACE,
    RollingHash,
    TokenizedTexts,
    split_words,
    tokenize_texts,
)
from reelrank.operators.batches import Batches, map_batches

_LINE_KEY_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "line_no"]
_MATCH_KEY_COLUMNS = [f"partner_{name}" for name in _LINE_KEY_COLUMNS]
_LINE_KEY_SCHEMA = "doc_id LONG, text_hash LONG, line_no LONG"
_GAP_MARKER = np.uint64(0xD6E8FEB86659FD93)
# Variants take several times the memory of the words, so their blocks are smaller.
_VARIANT_BLOCK_BYTES = BLOCK_BYTES // 4


@dataclass(frozen=True)
class EditDistanceLimit:
    """Maximum number of word insertions, deletions or substitutions between duplicate lines.

    One edit is allowed per ``words_per_edit`` words of the longer line, up to ``max_edits``. A line
    of ``n`` words has about ``n ** max_edits`` variants, so values above 1 only suit short lines.
    """

    max_edits: int = 1
    words_per_edit: int = 5

    def __post_init__(self) -> None:
        if self.max_edits < 0 or self.words_per_edit < 1:
            raise ValueError("need max_edits >= 0 and words_per_edit >= 1")

    def allowed(self, longer_length: np.ndarray | int) -> np.ndarray:
        """Return the edit limit for two lines, given the word count of the longer one."""
        return np.minimum(self.max_edits, longer_length // self.words_per_edit)


def remove_repeated_lines(
    documents: DataFrame, bound: EditDistanceLimit = EditDistanceLimit()
) -> DataFrame:
    """Remove duplicate lines from each document and add their count as ``removed_lines``.

    Lines are split on line feeds and compared as sequences of whitespace-separated words, with A-Z
    lower-cased. A line is removed if any earlier line, in the same document or an earlier one, is
    within ``bound``, even if that line is itself removed.

    Blank lines are kept, and null or empty text is returned unchanged. A row is kept even if all
    its lines are removed. Rows with a null id are ordered last, duplicate rows count as one
    document and get the same text, and other columns pass through.
    """
    removed_by_document = (
        find_repeated_lines(documents, bound)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_list(col("line_no").cast("int")).alias("removed"))
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    # Bind the split to a lambda argument so it runs once, regardless of optimiser inlining.
    deduplicated_text = transform(array(split("row.text", "\n")), join_remaining_lines)[
        0
    ]
    return unpack_rows(
        skew_join_aggregate(
            pack_rows(documents), removed_by_document, DOCUMENT_KEY_COLUMNS, "left"
        ),
        text=when(col("removed").isNull(), col("row.text")).otherwise(
            deduplicated_text
        ),
        removed_lines=zeroifnull(array_size("removed")).cast("long"),
    )


def find_repeated_lines(
    documents: DataFrame, bound: EditDistanceLimit = EditDistanceLimit()
) -> DataFrame:
    """Return the document key and zero-based ``line_no`` of each duplicate of an earlier line."""
    flagged_lines = materialize_step(
        partition_documents(documents).census(
            partial(_extract_line_keys, bound=bound),
            _find_duplicates_and_candidates,
            f"{_LINE_KEY_SCHEMA}, text BINARY",
        )
    )
    exact_duplicates = flagged_lines.filter(col("text").isNull()).select(
        *_LINE_KEY_COLUMNS
    )
    candidates = flagged_lines.filter(col("text").isNotNull())
    pairs = TextBlocks.deal(candidates, _LINE_KEY_COLUMNS, _VARIANT_BLOCK_BYTES).census(
        partial(_extract_variant_keys, bound=bound),
        _find_earliest_matches,
        ", ".join(
            [
                _LINE_KEY_SCHEMA,
                "text BINARY",
                *[f"{name} LONG" for name in _MATCH_KEY_COLUMNS],
            ]
        ),
    )
    pairs = materialize_step(pairs).join(
        candidates.toDF(*_MATCH_KEY_COLUMNS, "partner_text"), _MATCH_KEY_COLUMNS
    )
    return exact_duplicates.unionByName(
        map_batches(
            pairs,
            lambda batches: _verify_candidate_pairs(batches, bound),
            _LINE_KEY_SCHEMA,
        )
    )


def is_within_edit_distance(first: list, second: list, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    pairs = enumerate(zip(first, second, strict=False))
    mismatch_index = next(
        (index for index, (left, right) in pairs if left != right), None
    )
    if mismatch_index is None:
        return abs(len(first) - len(second)) <= max_edits
    return max_edits > 0 and any(
        is_within_edit_distance(
            first[mismatch_index + left :],
            second[mismatch_index + right :],
            max_edits - 1,
        )
        for left, right in ((1, 1), (1, 0), (0, 1))
    )


class _BlockLines(NamedTuple):
    """A block's tokenized lines, their locations, non-blank line ids and each segment's line id."""

    words: TokenizedTexts
    places: np.ndarray
    filled: np.ndarray
    piece_lines: np.ndarray


def _extract_line_keys(
    block: pa.Table, bound: EditDistanceLimit
) -> tuple[KeyOccurrences, _BlockLines]:
    """Compute a hash key for each non-blank line, followed by the lines' segment keys."""
    documents = read_block_documents(block)
    data, offsets = from_blobs(documents["text"])
    line_offsets = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
    words = split_words(data, line_offsets, NON_WHITESPACE)
    first_lines = np.searchsorted(line_offsets, offsets)
    doc_indices = offsets_to_segment_ids(first_lines)
    line_numbers = np.arange(len(doc_indices)) - first_lines[doc_indices]
    locations = np.stack(
        [
            *(documents[name].to_numpy()[doc_indices] for name in DOCUMENT_KEY_COLUMNS),
            line_numbers,
        ]
    )

    non_blank = np.flatnonzero(np.diff(words.bounds))
    word_positions = (
        np.arange(len(words.hashes))
        - words.bounds[offsets_to_segment_ids(words.bounds)]
    )
    line_keys = segment_sums(
        salt_hashes(words.hashes, word_positions).view(np.int64), words.bounds
    )[non_blank]
    segment_lines, segment_keys = _segment_keys(words, bound)
    keys = np.concatenate([line_keys.view(np.uint64), segment_keys])
    key_locations = np.pad(locations[:, non_blank], ((0, 0), (0, len(segment_keys))))
    return KeyOccurrences(keys, places=key_locations), _BlockLines(
        words, locations, non_blank, segment_lines
    )


def _segment_keys(
    words: TokenizedTexts, bound: EditDistanceLimit
) -> tuple[np.ndarray, np.ndarray]:
    """Return line ids and blocking keys such that any two lines within ``bound`` share a key.

    Both lines are segmented by the quantized length of the shorter one, so each line emits keys for
    every length a match could have. Segments are hashed at several shifts to allow for insertions.
    """
    max_edits = bound.max_edits
    lengths = np.diff(words.bounds)
    allows_edits = bound.allowed(lengths + max_edits) > 0
    rolling_hash = RollingHash(words.hashes)
    line_ids, keys, previous_lengths = [], [], -1
    for length_diff in range(max_edits + 1):
        segment_lengths = _quantize_lengths(np.maximum(lengths - length_diff, 0)) // (
            max_edits + 1
        )
        selected = np.flatnonzero(
            allows_edits & (lengths > 0) & (segment_lengths != previous_lengths)
        )
        previous_lengths = segment_lengths
        segment_lengths = segment_lengths[selected]
        width = np.maximum(segment_lengths - max_edits, 0)
        for segment, shift in product(range(max_edits + 1), repeat=2):
            starts = words.bounds[selected] + np.where(
                width > 0, segment * segment_lengths + shift, 0
            )
            line_ids.append(selected)
            keys.append(
                salt_hashes(
                    rolling_hash.between(starts, starts + width),
                    segment_lengths * (max_edits + 1) + segment,
                )
            )
    return np.concatenate(line_ids), np.concatenate(keys)


def _quantize_lengths(lengths: np.ndarray) -> np.ndarray:
    """Round each length down to its three most significant bits."""
    dropped_bits = np.maximum(np.frexp(lengths)[1] - 3, 0)
    return lengths >> dropped_bits << dropped_bits


def _find_duplicates_and_candidates(
    lines: _BlockLines, key_stats: KeyStats
) -> pa.Table:
    """Return exact duplicates (with null text) and other lines that share a segment (with text)."""
    words, locations, non_blank, segment_lines = lines
    line_counts = np.zeros(locations.shape[1], np.int64)
    line_counts[non_blank] = key_stats.totals[: len(non_blank)]
    is_duplicate, is_candidate = np.zeros((2, locations.shape[1]), bool)
    is_duplicate[non_blank] = (
        key_stats.earliest[: len(non_blank)] != locations[:, non_blank].T
    ).any(axis=1)
    is_candidate[
        segment_lines[key_stats.totals[len(non_blank) :] > line_counts[segment_lines]]
    ] = True
    selected = np.flatnonzero(is_duplicate | is_candidate)
    texts = to_blobs(words.data, words.offsets).take(
        pa.array(selected, mask=is_duplicate[selected])
    )
    return pa.table([*locations[:, selected], texts], [*_LINE_KEY_COLUMNS, "text"])


class _Variants(NamedTuple):
    """Variants with the same edit operations, and each one's prefix hash up to its last edit."""

    marked: int
    closed: int
    lines: np.ndarray
    resume_at: np.ndarray
    heads: np.ndarray


def _extract_variant_keys(
    block: pa.Table, bound: EditDistanceLimit
) -> tuple[KeyOccurrences, tuple]:
    """Index each variant by its hash and deletion count, and emit probe keys for possible matches.

    The edit distance via a shared variant is its substitutions plus the deletions from both lines.
    """
    words = tokenize_texts(block["text"], NON_WHITESPACE)
    rolling_hash = RollingHash(words.hashes)
    starts, ends = words.bounds[:-1], words.bounds[1:]

    def hash_prefixes(variants: _Variants, prefix_ends: np.ndarray) -> np.ndarray:
        hashed_lengths = variants.resume_at - starts[variants.lines] - variants.closed
        return variants.heads + rolling_hash.powers[
            hashed_lengths
        ] * rolling_hash.between(variants.resume_at, prefix_ends)

    probe_lines, keys, indexed_lines = [], [], []
    stack = [
        _Variants(
            0, 0, np.arange(len(starts)), starts, np.zeros(len(starts), np.uint64)
        )
    ]
    while stack:
        substitutions, deletions, line_ids, resume_at, prefix_hashes = variants = (
            stack.pop()
        )
        hashes = hash_prefixes(variants, ends[line_ids])
        variant_lengths = (ends - starts)[line_ids] - deletions
        for match_deletions in {
            deletions,
            *range(bound.max_edits - substitutions - deletions + 1),
        }:
            within_limit = substitutions + deletions + match_deletions <= bound.allowed(
                variant_lengths + max(deletions, match_deletions)
            )
            should_emit = within_limit | (match_deletions == deletions)
            probe_lines.append(np.where(within_limit, line_ids, -1)[should_emit])
            keys.append(salt_hashes(hashes[should_emit], match_deletions))
            indexed_lines.append(
                line_ids
                if match_deletions == deletions
                else np.full(should_emit.sum(), -1)
            )
        if substitutions + deletions < bound.max_edits:
            parents, edit_positions = expand_ranges(resume_at, ends[line_ids])
            line_ids = line_ids[parents]
            prefix_hashes = hash_prefixes(
                _Variants(
                    substitutions,
                    deletions,
                    line_ids,
                    resume_at[parents],
                    prefix_hashes[parents],
                ),
                edit_positions,
            )
            marker_hashes = (
                rolling_hash.powers[edit_positions - starts[line_ids] - deletions]
                * _GAP_MARKER
            )
            stack.append(
                _Variants(
                    substitutions,
                    deletions + 1,
                    line_ids,
                    edit_positions + 1,
                    prefix_hashes,
                )
            )
            stack.append(
                _Variants(
                    substitutions + 1,
                    deletions,
                    line_ids,
                    edit_positions + 1,
                    prefix_hashes + marker_hashes,
                )
            )

    indexed_lines = np.concatenate(indexed_lines)
    locations = [
        np.append(block[name].to_numpy(), NULL_ID_SENTINEL)[indexed_lines]
        for name in _LINE_KEY_COLUMNS
    ]
    return KeyOccurrences(np.concatenate(keys), indexed_lines >= 0, locations), (
        block,
        np.concatenate(probe_lines),
    )


def _find_earliest_matches(notes: tuple, key_stats: KeyStats) -> pa.Table:
    """Return each line that shares a variant with an earlier one, with its earliest match's key."""
    block, probe_lines = notes
    is_earlier = np.zeros(len(probe_lines), bool)
    is_tied = probe_lines >= 0
    for name, match_values in zip(_LINE_KEY_COLUMNS, key_stats.earliest.T, strict=True):
        probe_values = block[name].to_numpy()[probe_lines]
        is_earlier |= is_tied & (match_values < probe_values)
        is_tied &= match_values == probe_values
    line_ids = probe_lines[is_earlier]
    matches = key_stats.earliest[is_earlier]
    order = np.lexsort((*matches.T[::-1], line_ids))
    earliest = order[is_group_start(line_ids[order])]
    matched_lines = block.select([*_LINE_KEY_COLUMNS, "text"]).take(line_ids[earliest])
    return pa.table(
        [*matched_lines.columns, *matches[earliest].T],
        [*matched_lines.column_names, *_MATCH_KEY_COLUMNS],
    )


def _verify_candidate_pairs(batches: Batches, bound: EditDistanceLimit) -> Batches:
    for batch in batches:
        is_match = []
        for texts in zip(
            batch["text"].to_pylist(), batch["partner_text"].to_pylist(), strict=True
        ):
            line_words, match_words = (text.lower().split() for text in texts)
            max_edits = int(bound.allowed(max(len(line_words), len(match_words))))
            is_match.append(is_within_edit_distance(line_words, match_words, max_edits))
        yield batch.select(_LINE_KEY_COLUMNS).filter(pa.array(is_match, pa.bool_()))
