"""Remove passages that are exact or near duplicates of text in an earlier document.

A *run* is ``min_words`` consecutive words, represented by its word shingles.

1. For each of several hash functions, compact windows group a document's runs by MinHash.
2. A global aggregation finds the earliest document with each window's signature.
3. An interval join finds the runs for which enough hash functions match the same earlier document.
4. Those candidate runs are verified against that document's text.

Comparing only with the earliest document keeps the cost linear, however many documents share a
passage. It can miss duplicates when that document has only fragments or a distant variant of the
passage. A second pass therefore matches the unresolved runs against each other, using hashes of
each full run and of every half run, one of which is unaffected by an edit. No exact duplicate is
missed.

A passage may also change across copies, so that a run is similar to a later variant but no longer
to the earliest text. It then shares a shingle with that variant that the earliest text lacks. The
*edits* found during verification are therefore included in the second pass, where their shingles
identify the variants.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from reelrank.llm.arrays import (
    lengths_to_offsets,
    coverage_counts,
    is_group_start,
    slices_by_size,
    segment_sums,
    salt_hashes,
    find_true_ranges,
)
from reelrank.llm.blocks import (
    BLOCK_BYTES,
    TextBlocks,
    KeyOccurrences,
    KeyStats,
    read_block_documents,
    partition_documents,
)
from reelrank.llm.compact_windows import (
    build_compact_windows,
    merge_intervals,
    get_run_start_intervals,
)
from reelrank.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    skew_join_aggregate,
    pack_rows,
    materialize_step,
    unpack_rows,
)
from reelrank.llm.words import RollingHash, TokenizedTexts, tokenize_texts
from reelrank.operators.batches import Batches, map_batches

_CANDIDATE_SCHEMA = (
    "source_id LONG, excerpts ARRAY<STRUCT<doc_id: LONG, text_hash: LONG, start_byte: LONG,"
    " end_byte: LONG, text: BINARY>>"
)
_VERIFICATION_SCHEMA = "doc_id LONG, text_hash LONG, start_byte LONG, end_byte LONG, text BINARY, source_id LONG"


@dataclass(frozen=True)
class PassageRule:
    """Similarity thresholds and MinHash settings for duplicate passage detection.

    A run is a duplicate if the shingles it shares with a single earlier document give a Jaccard
    similarity of at least ``similarity`` with a run of equal length. By default, one word in fifty
    may differ. A run becomes a candidate for verification if ``votes`` of the ``hashes`` agree.
    Recall is 99.9% for an isolated run at the threshold, and higher for longer passages.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    votes: int = 3

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words < self.min_words and 1 <= self.votes <= self.hashes
        ):
            raise ValueError(
                "need 1 <= shingle_words < min_words and 1 <= votes <= hashes"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    @property
    def run_shingles(self) -> int:
        """The number of shingles in a run."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """The minimum number of shingles a run must share with the earlier document."""
        return math.ceil(
            round(2 * self.run_shingles * self.similarity / (1 + self.similarity), 9)
        )


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return every row of ``documents`` with duplicate passages removed from its ``text``.

    Adds ``removed_chars`` and ``passages``: the ``start_byte`` and ``end_byte`` of each removed
    span in the original UTF-8 text, and the ``source_id`` of an earlier document containing it.
    Words are sequences of letters and digits, with A-Z lowercased.

    The earliest document keeps a passage, and duplicates within one ``doc_id`` are not removed.
    Null, empty and short texts are returned unchanged. A fully duplicated document keeps its row,
    with almost no text. Rows with a null id are treated as the latest, duplicate rows have the same
    spans removed, and other columns pass through.
    """
    spans = find_repeated_spans(documents, rule)
    joined = skew_join_aggregate(
        pack_rows(documents),
        _merge_overlapping_spans(spans),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    deduplicated = joined.select(
        "row",
        coalesce("passages", array()).alias("passages"),
        when(col("passages").isNull(), col("row.text"))
        .otherwise(_text_without_passages(col("row.text"), col("passages")))
        .alias("text"),
    )
    return unpack_rows(
        deduplicated,
        text=col("text"),
        removed_chars=zeroifnull(length("row.text") - length("text")).cast("long"),
        passages=col("passages"),
    )


def find_repeated_spans(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return the document key and ``start_byte, end_byte, source_id`` of each duplicate span.

    Spans may overlap.
    """
    blocks = partition_documents(documents)
    sources = blocks.rows.select(col("doc_id").alias("source_id"), "text")

    def verify(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        candidates = materialize_step(candidates)
        without_source = candidates.filter(col("source_id").isNull()).withColumn(
            "text", lit("")
        )
        candidates_with_text = candidates.join(sources, "source_id").unionByName(
            without_source
        )
        results = materialize_step(
            map_batches(
                candidates_with_text,
                lambda batches: _verify_candidates(batches, rule),
                _VERIFICATION_SCHEMA,
            )
        )
        is_passage = col("text").isNull()
        return results.filter(is_passage).drop("text"), results.filter(~is_passage)

    window_callbacks = partial(_extract_window_keys, rule=rule), partial(
        _candidates_from_windows, rule=rule
    )
    passages, unresolved = verify(
        blocks.census(*window_callbacks, _CANDIDATE_SCHEMA, key_bytes=6)
    )
    unresolved_blocks = TextBlocks.deal(
        unresolved, [*DOCUMENT_KEY_COLUMNS, "start_byte"], BLOCK_BYTES // 2
    )
    half_run_callbacks = partial(_extract_half_run_keys, rule=rule), partial(
        _candidates_from_half_runs, rule=rule
    )
    return passages.unionByName(
        verify(
            unresolved_blocks.census(
                *half_run_callbacks, _CANDIDATE_SCHEMA, key_bytes=6
            )
        )[0]
    )


class _KeyedIntervals(NamedTuple):
    """Texts, their tokenized words, and the interval of run starts for each key occurrence."""

    texts: pa.Table
    words: TokenizedTexts
    starts: np.ndarray
    ends: np.ndarray

    @property
    def doc_ids(self) -> np.ndarray:
        return self.texts["doc_id"].to_numpy()[
            _text_indices_at(self.words, self.starts)
        ]


def _extract_window_keys(
    block: pa.Table, rule: PassageRule
) -> tuple[KeyOccurrences, _KeyedIntervals]:
    documents = read_block_documents(block)
    documents = documents.append_column(
        "start_byte", [np.zeros(documents.num_rows, np.int64)]
    )
    words = tokenize_texts(documents["text"])
    shingles = words.shingles(rule.shingle_words)
    shingle_starts = words.bounds[:-1]
    shingle_ends = words.bounds[1:] - rule.shingle_words + 1
    windows, signatures = [], []
    for seed in range(rule.hashes):
        hashes = salt_hashes(shingles, seed)
        windows.append(
            build_compact_windows(
                hashes, shingle_starts, shingle_ends, rule.run_shingles
            )
        )
        # MinHash values skew small, so rehash them to distribute them evenly across shards.
        signatures.append(salt_hashes(hashes[windows[-1][1]], seed))
    intervals = _KeyedIntervals(
        documents,
        words,
        *get_run_start_intervals(np.hstack(windows), rule.run_shingles),
    )
    return (
        KeyOccurrences(np.concatenate(signatures), places=[intervals.doc_ids]),
        intervals,
    )


def _candidates_from_windows(
    windows: _KeyedIntervals, key_stats: KeyStats, rule: PassageRule
) -> pa.Table:
    """Return the ranges of runs for which enough hash functions match the same earlier document."""
    earliest_ids = key_stats.earliest[:, 0]
    num_words = len(windows.words.hashes)
    has_earlier_match = earliest_ids < windows.doc_ids
    starts = windows.starts[has_earlier_match]
    ends = windows.ends[has_earlier_match]
    matched = merge_intervals(
        earliest_ids[has_earlier_match], starts, ends, rule.votes, rule.min_words - 2
    )
    # Runs whose votes are split across documents get no source, so they are treated as unresolved.
    has_enough_votes = coverage_counts(starts, ends, num_words) >= min(
        rule.votes, rule.hashes - rule.votes + 1
    )
    split_starts, split_ends = find_true_ranges(
        has_enough_votes & (coverage_counts(*matched[1:], num_words) == 0)
    )
    candidate_ranges = np.hstack(
        [
            matched,
            (np.full(len(split_starts), NULL_ID_SENTINEL), split_starts, split_ends),
        ]
    )
    return _group_candidates_by_source(windows, *candidate_ranges, rule)


def _extract_half_run_keys(
    excerpts: pa.Table, rule: PassageRule
) -> tuple[KeyOccurrences, _KeyedIntervals]:
    words = tokenize_texts(excerpts["text"])
    rolling_hash = RollingHash(words.hashes)
    keys = []
    starts = []
    ends = []
    source_masks = []
    is_edit = np.diff(words.bounds) < rule.min_words
    half_width = max(rule.run_shingles // 2, rule.shingle_words)
    # Runs look up every key type, but only edits can be the source for a single-shingle key.
    key_types = (
        (rule.min_words, ~is_edit),
        (half_width, ~is_edit),
        (rule.shingle_words, is_edit),
    )
    for key_type, (width, is_source) in enumerate(key_types):
        rows, positions = words.run_starts(width)
        keys.append(
            salt_hashes(rolling_hash.between(positions, positions + width), key_type)
        )
        starts.append(
            np.maximum(positions + width - rule.min_words, words.bounds[rows])
        )
        ends.append(np.minimum(positions, words.bounds[rows + 1] - rule.min_words) + 1)
        source_masks.append(is_source[rows])
    intervals = _KeyedIntervals(
        excerpts, words, np.concatenate(starts), np.concatenate(ends)
    )
    source_ids = np.where(
        np.concatenate(source_masks), intervals.doc_ids, NULL_ID_SENTINEL
    )
    return KeyOccurrences(np.concatenate(keys), places=[source_ids]), intervals


def _candidates_from_half_runs(
    half_runs: _KeyedIntervals, key_stats: KeyStats, rule: PassageRule
) -> pa.Table:
    has_earlier_match = (key_stats.earliest[:, 0] < half_runs.doc_ids) & (
        half_runs.starts < half_runs.ends
    )
    intervals = (
        key_stats.earliest[has_earlier_match, 0],
        half_runs.starts[has_earlier_match],
        half_runs.ends[has_earlier_match],
    )
    return _group_candidates_by_source(
        half_runs, *merge_intervals(*intervals, 1, rule.min_words - 2), rule
    )


def _group_candidates_by_source(
    intervals: _KeyedIntervals,
    source_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: PassageRule,
) -> pa.Table:
    """Group candidate ranges into one row per source, so each source is fetched once per block."""
    fields = _extract_excerpts(
        intervals.texts, intervals.words, starts, ends - 1 + rule.min_words
    )
    group_starts = np.flatnonzero(is_group_start(source_ids))
    offsets = np.append(group_starts, len(source_ids))
    return pa.table(
        {
            "source_id": pa.array(
                source_ids[group_starts],
                mask=source_ids[group_starts] == NULL_ID_SENTINEL,
            ),
            "excerpts": pa.ListArray.from_arrays(
                offsets, pa.record_batch(fields).to_struct_array()
            ),
        }
    )


def _extract_excerpts(
    texts: pa.Table, words: TokenizedTexts, word_starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Return the document key, byte offsets within the document, and text of each word range."""
    rows, starts, ends = (
        _text_indices_at(words, word_starts),
        words.starts[word_starts],
        words.ends[ends - 1],
    )
    byte_shift = texts["start_byte"].to_numpy()[rows] - words.offsets[rows]
    excerpt_texts = [words.data[span].tobytes() for span in map(slice, starts, ends)]
    return {name: texts[name].to_numpy()[rows] for name in DOCUMENT_KEY_COLUMNS} | {
        "start_byte": starts + byte_shift,
        "end_byte": ends + byte_shift,
        "text": pa.array(excerpt_texts, pa.binary()),
    }


def _verify_candidates(batches: Batches, rule: PassageRule) -> Batches:
    for batch in batches:
        excerpt_bytes = pc.binary_length(
            batch["excerpts"].flatten().field("text")
        ).to_numpy()
        sizes = segment_sums(
            excerpt_bytes,
            lengths_to_offsets(batch["excerpts"].value_lengths().to_numpy()),
        )
        sizes += pc.binary_length(batch["text"]).to_numpy()
        for chunk_slice in slices_by_size(sizes, BLOCK_BYTES):
            yield from _verify_candidate_chunk(batch[chunk_slice], rule)


def _verify_candidate_chunk(candidates: pa.RecordBatch, rule: PassageRule) -> Batches:
    """Yield the verified passages (with null text), the unresolved ranges, and the edits."""
    excerpts = pa.Table.from_struct_array(candidates["excerpts"].flatten())
    candidate_indices = np.repeat(
        np.arange(candidates.num_rows),
        candidates["excerpts"].value_lengths().to_numpy(),
    )
    words = tokenize_texts(excerpts["text"])
    source_words = tokenize_texts(candidates["text"])

    def to_mask(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(words.hashes)) > 0

    def build_columns(word_starts: np.ndarray, word_ends: np.ndarray) -> dict:
        source_ids = candidates["source_id"].take(
            candidate_indices[_text_indices_at(words, word_starts)]
        )
        return _extract_excerpts(excerpts, words, word_starts, word_ends) | {
            "source_id": source_ids
        }

    source_rows, positions = source_words.run_starts(rule.shingle_words)
    source_hashes = salt_hashes(
        source_words.shingles(rule.shingle_words)[positions], source_rows
    )
    excerpt_rows, positions = words.run_starts(rule.shingle_words)
    excerpt_hashes = salt_hashes(
        words.shingles(rule.shingle_words)[positions], candidate_indices[excerpt_rows]
    )
    shared_positions = positions[
        pc.is_in(excerpt_hashes, pa.array(source_hashes)).to_numpy(zero_copy_only=False)
    ]

    _, run_starts = words.run_starts(rule.min_words)
    is_shared = to_mask(shared_positions)
    shared_prefix_sums = lengths_to_offsets(is_shared)
    is_duplicate = (
        shared_prefix_sums[run_starts + rule.run_shingles]
        - shared_prefix_sums[run_starts]
        >= rule.min_shared
    )
    starts, ends = find_true_ranges(to_mask(run_starts[is_duplicate]))
    # A passage spans from the first to the last shared shingle of consecutive duplicate runs.
    starts = shared_positions[shared_prefix_sums[starts]]
    ends = (
        shared_positions[shared_prefix_sums[ends - 1 + rule.run_shingles] - 1]
        + rule.shingle_words
    )
    yield pa.record_batch(
        build_columns(starts, ends) | {"text": pa.nulls(len(starts), pa.binary())}
    )

    is_resolved = (
        is_duplicate
        & is_shared[run_starts]
        & is_shared[run_starts + rule.run_shingles - 1]
    )
    starts, ends = find_true_ranges(to_mask(run_starts[~is_resolved]))
    yield pa.record_batch(build_columns(starts, ends - 1 + rule.min_words))

    # An edit is a gap between two shared shingles, identified later by being shorter than a run.
    gaps = np.diff(shared_positions)
    is_same_text = np.diff(_text_indices_at(words, shared_positions)) == 0
    edits = np.flatnonzero(is_same_text & (gaps > 1) & (gaps <= rule.run_shingles))
    yield pa.record_batch(
        build_columns(
            shared_positions[edits] + 1,
            shared_positions[edits + 1] - 1 + rule.shingle_words,
        )
    )


def _text_indices_at(words: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, positions, side="right") - 1


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans and collect them into a sorted ``passages`` array per document."""
    document_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start_byte")
    prev_max_end = F.max("end_byte").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(
        prev_max_end.isNull() | (col("start_byte") > prev_max_end), col("start_byte")
    )
    merged = (
        spans.withColumn("opens", group_start)
        .withColumn("start_byte", F.max("opens").over(document_window))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "start_byte")
        .agg(F.max("end_byte").alias("end_byte"), F.min("source_id").alias("source_id"))
    )
    passage = struct("start_byte", "end_byte", "source_id")
    return merged.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_list(passage)).alias("passages")
    )


def _text_without_passages(text: Column, passages: Column) -> Column:
    starts = array_prepend(passages["end_byte"], lit(0).cast("long"))
    ends = array_append(passages["start_byte"], octet_length(text).cast("long"))

    def concat_retained_segments(text_bytes: Column) -> Column:
        segments = zip_with(
            starts, ends, lambda start, end: text_bytes.substr(start + 1, end - start)
        )
        return array_join(segments.cast("array<string>"), "")

    # Bind the text as a lambda argument so it is cast to binary once, not once per segment.
    return transform(array(text.cast("binary")), concat_retained_segments)[0]
