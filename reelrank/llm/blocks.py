"""Compute corpus-wide statistics for the words, shingles or lines of each document.

In SQL this is an aggregation by key joined back to every occurrence: two shuffles with a row per
word, and all occurrences of a hot key in one task. Here the documents are hash-partitioned once
into small blocks. Each block sends its *distinct* keys to the shards that own them, packed into
one binary row per shard, and gets responses only for keys that also occur in other blocks. A key
present in every document therefore costs one entry per block, and occurrences are never shuffled.

Blocks and shards are assigned by content, so a retried task produces exactly the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from reelrank.llm.arrays import (
    from_blobs,
    is_group_start,
    offsets_to_segment_ids,
    to_blobs,
)
from reelrank.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    document_key,
    group_round_robin,
    text_or_empty,
)
from reelrank.operators.batches import register_pickle_by_value

BLOCK_BYTES = 4 << 20
_MAX_GROWTH = 8
_TEXT_PER_REQUEST = 64
# Per-row overhead excluding the text, so that a block of empty texts is also bounded.
_ROW_BYTES = 64
# Duplicates of a row are collapsed if they would fill more than this many blocks.
_FOLDED_BLOCKS = 4
_REQUEST_SCHEMA = (
    "shard INT, block INT, start LONG, keys BINARY, totals BINARY, places BINARY"
)
_RESPONSE_SCHEMA = "block INT, positions BINARY, totals BINARY, places BINARY"


class KeyOccurrences(NamedTuple):
    """Occurrences of hashed keys in a block.

    Each occurrence adds its weight to its key's total. ``places`` are integer columns that give
    its location, most significant first.
    """

    keys: np.ndarray
    weights: np.ndarray | int = 1
    places: Sequence[np.ndarray] = ()


class KeyStats(NamedTuple):
    """The total weight and earliest location (a row of ``earliest``) of each key."""

    totals: np.ndarray
    earliest: np.ndarray


KeyExtractor = Callable[[pa.Table], tuple[KeyOccurrences, Any]]
ResultBuilder = Callable[[Any, KeyStats], pa.Table]


@dataclass(frozen=True)
class TextBlocks:
    """Rows with a ``text`` column, each assigned to one of ``count`` blocks of bounded size."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(
        cls,
        df: DataFrame,
        partition_cols: Sequence[str],
        block_bytes: int = BLOCK_BYTES,
    ) -> TextBlocks:
        """Measure the total text size and hash-partition the rows by ``partition_cols``.

        Identical rows go to the same block, so heavily duplicated rows are collapsed into one to
        avoid skew. The ``copies`` column holds the number of input rows that each row represents.
        """
        key_hash = xxhash64(*partition_cols)
        row_bytes = zeroifnull(octet_length("text")) + _ROW_BYTES
        key_sizes = df.groupBy(key_hash.alias("draw")).agg(
            F.max(row_bytes).alias("one"), F.sum(row_bytes).alias("all")
        )
        is_skewed = col("all") - col("one") > _FOLDED_BLOCKS * block_bytes
        total_bytes, skewed_hashes = key_sizes.agg(
            zeroifnull(F.sum(when(is_skewed, col("one")).otherwise(col("all")))),
            collect_list(when(is_skewed, col("draw"))),
        ).first()
        unskewed_df = df.filter(~key_hash.isin(skewed_hashes)).withColumn(
            "copies", lit(1)
        )
        collapsed_df = (
            df.filter(key_hash.isin(skewed_hashes))
            .groupBy(*df.columns)
            .agg(F.count("*"))
        )
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(block_count(total_bytes, block_bytes), parallelism)
        block_id = pmod(key_hash, lit(num_blocks)).cast("int")
        return cls(
            unskewed_df.union(collapsed_df).withColumn("block", block_id), num_blocks
        )

    def census(
        self,
        extract_keys: KeyExtractor,
        build_result: ResultBuilder,
        schema: StructType | str,
        key_bytes: int = 8,
    ) -> DataFrame:
        """Aggregate key statistics across all blocks and build each block's output from them.

        ``extract_keys`` returns a block's key occurrences and any context ``build_result`` needs.
        It runs twice and must return the same keys regardless of row order. ``build_result`` takes
        that context and each occurrence's corpus-wide statistics, and returns rows of ``schema``.

        The shard implies a key's high bits, so ``key_bytes`` may be as low as 6: keys within a
        shard then collide a few times per billion keys.
        """
        register_pickle_by_value()
        num_shards = self.count

        def build_requests(group_key: tuple, rows: pa.Table) -> pa.Table:
            return _build_shard_requests(
                group_key[0].as_py(), extract_keys(rows)[0], num_shards, key_bytes
            )

        def build_responses(requests: pa.Table) -> pa.Table:
            return _build_shard_responses(requests, key_bytes)

        def finalize_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
            occurrences, context = extract_keys(rows)
            return build_result(context, _resolve_corpus_stats(occurrences, responses))

        # Both passes over the blocks read the same shuffle files.
        blocks = group_round_robin(self.rows, "block")
        requests = group_round_robin(
            blocks.applyInArrow(build_requests, _REQUEST_SCHEMA), "shard"
        )
        responses = group_round_robin(
            requests.applyInArrow(build_responses, _RESPONSE_SCHEMA), "block"
        )
        return blocks.cogroup(responses).applyInArrow(finalize_block, schema)


def block_count(total_bytes: int, block_bytes: int = BLOCK_BYTES) -> int:
    """Return the number of blocks (and shards) for a corpus of the given size.

    Beyond a few hundred gigabytes, block size grows with the square root of the corpus size, up to
    a memory limit. This way a block still has several keys to pack into its row for each shard.
    """
    growth = math.sqrt(total_bytes * _TEXT_PER_REQUEST) / BLOCK_BYTES
    return math.ceil(total_bytes / (block_bytes * min(max(growth, 1), _MAX_GROWTH)))


def partition_documents(
    documents: DataFrame, without: DataFrame | None = None
) -> TextBlocks:
    """Partition documents for :func:`read_block_documents`, excluding the keys in ``without``."""
    df = documents.select(*document_key(), text_or_empty().alias("text"))
    if without is not None:
        # A key with null text is a tombstone for the document in its block, which avoids a join.
        df = df.unionByName(
            without.select(*DOCUMENT_KEY_COLUMNS), allowMissingColumns=True
        )
    return TextBlocks.deal(df, DOCUMENT_KEY_COLUMNS)


def read_block_documents(block: pa.Table) -> pa.Table:
    """Return a block's distinct documents sorted by key, dropping those with a tombstone."""
    ids = block["doc_id"].to_numpy()
    hashes = block["text_hash"].to_numpy()
    has_text = block["text"].is_valid().to_numpy()
    order = np.lexsort((has_text, hashes, ids))
    return block.take(
        order[is_group_start(ids[order], hashes[order]) & has_text[order]]
    )


def _aggregate_occurrences(
    occurrences: KeyOccurrences,
) -> tuple[np.ndarray, np.ndarray, KeyStats]:
    """Return the sorted distinct keys, each occurrence's index into them, and per-key stats."""
    order = np.argsort(occurrences.keys)
    keys = occurrences.keys[order]
    is_start = is_group_start(keys)
    starts = np.flatnonzero(is_start)
    group_ids = np.cumsum(is_start) - 1
    weights = np.broadcast_to(occurrences.weights, keys.shape)[order]
    earliest = np.empty((len(starts), len(occurrences.places)), np.int64)
    is_tied = np.ones(len(keys), bool)
    for index, column in enumerate(occurrences.places):
        column = column[order]
        earliest[:, index] = group_min = np.minimum.reduceat(
            np.where(is_tied, column, NULL_ID_SENTINEL), starts
        )
        is_tied &= column == group_min[group_ids]
    inverse = np.empty_like(group_ids)
    inverse[order] = group_ids
    totals = np.add.reduceat(weights, starts, dtype=np.int64)
    return keys[starts], inverse, KeyStats(totals, earliest)


def _build_shard_requests(
    block_id: int, occurrences: KeyOccurrences, num_shards: int, key_bytes: int
) -> pa.Table:
    keys, _, stats = _aggregate_occurrences(occurrences)
    shard_ids = (keys >> np.uint64(32)).astype(np.int64) * num_shards >> 32
    starts = np.flatnonzero(is_group_start(shard_ids))
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "shard": shard_ids[starts].astype(np.int32),
            "block": np.full(len(starts), block_id, np.int32),
            "start": starts,
            "keys": to_blobs(
                keys.view(np.uint8).reshape(-1, 8)[:, :key_bytes], offsets
            ),
            "totals": to_blobs(stats.totals, offsets),
            "places": to_blobs(stats.earliest, offsets),
        }
    )


def _build_shard_responses(requests: pa.Table, key_bytes: int) -> pa.Table:
    block_stats, offsets = _unpack_key_stats(requests)
    keys = np.zeros((offsets[-1], 8), np.uint8)
    keys[:, :key_bytes] = from_blobs(requests["keys"])[0].reshape(-1, key_bytes)
    keys = keys.view(np.uint64)[:, 0]
    _, group_ids, corpus_stats = _aggregate_occurrences(
        KeyOccurrences(keys, block_stats.totals, block_stats.earliest.T)
    )
    shared_indices = np.flatnonzero(corpus_stats.totals[group_ids] > block_stats.totals)
    request_rows = offsets_to_segment_ids(offsets)[shared_indices]
    positions = (
        shared_indices
        - offsets[request_rows]
        + requests["start"].to_numpy()[request_rows]
    )
    starts = np.flatnonzero(is_group_start(request_rows))
    response_offsets = np.append(starts, len(shared_indices))
    return pa.table(
        {
            "block": requests["block"].take(request_rows[starts]),
            "positions": to_blobs(positions.astype(np.uint32), response_offsets),
            "totals": to_blobs(
                corpus_stats.totals[group_ids[shared_indices]], response_offsets
            ),
            "places": to_blobs(
                corpus_stats.earliest[group_ids[shared_indices]], response_offsets
            ),
        }
    )


def _resolve_corpus_stats(occurrences: KeyOccurrences, responses: pa.Table) -> KeyStats:
    _, group_ids, stats = _aggregate_occurrences(occurrences)
    if responses.num_rows:
        positions, _ = from_blobs(responses["positions"], np.uint32)
        stats.totals[positions], stats.earliest[positions] = _unpack_key_stats(
            responses
        )[0]
    return KeyStats(stats.totals[group_ids], stats.earliest[group_ids])


def _unpack_key_stats(rows: pa.Table) -> tuple[KeyStats, np.ndarray]:
    totals, offsets = from_blobs(rows["totals"], np.int64)
    locations, _ = from_blobs(rows["places"], np.int64)
    return KeyStats(totals, locations.reshape(len(totals), -1)), offsets
