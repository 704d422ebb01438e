"""Score texts using exact unigram counts, as a baseline for evaluating language models."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from reelrank.llm.arrays import offsets_to_segment_ids, segment_sums
from reelrank.llm.blocks import TextBlocks, KeyOccurrences, KeyStats
from reelrank.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    materialize_step,
    unpack_rows,
)
from reelrank.llm.words import NON_WHITESPACE, tokenize_texts

SMOOTHING = 0.1
_END_TOKEN = np.uint64(0)
_TOKEN_STATS_SCHEMA = (
    "doc_id LONG, text_hash LONG, weight LONG, n_tokens LONG, n_known LONG, log_counts DOUBLE,"
    " kinds DOUBLE"
)


def compute_unigram_scores(
    documents: DataFrame, trains: Column, smoothing: float = SMOOTHING
) -> DataFrame:
    """Replace ``text`` with ``n_tokens, n_known, train_tokens, base_score`` in every row.

    Tokens are whitespace-delimited words, with A-Z lowercased, plus one end token per text. Counts
    come from the rows where ``trains`` is true, including duplicates. ``base_score`` is the sum of
    ``log10((count + smoothing) / (N + smoothing * (V + 1)))`` over a text's tokens, where ``N`` is
    the training token count (``train_tokens``) and ``V`` is the vocabulary size. A null or empty
    text has only the end token.
    """
    texts = documents.select(
        *document_key(), "text", trains.eqNullSafe(True).alias("trains")
    )
    aggregate_stats = partial(_sums, smoothing=smoothing)
    doc_stats = materialize_step(
        TextBlocks.deal(texts, DOCUMENT_KEY_COLUMNS).census(
            _count_weighted_tokens, aggregate_stats, _TOKEN_STATS_SCHEMA
        )
    )
    totals = doc_stats.agg(
        *[F.sum(col("weight") * col(name)) for name in ("n_tokens", "kinds")]
    )
    train_tokens, vocab_size = (round(total or 0) for total in totals.first())
    log_denominator = math.log10(train_tokens + smoothing * (vocab_size + 1))
    passthrough_cols = [
        col("`" + name.replace("`", "``") + "`")
        for name in documents.drop("text").columns
    ]
    return unpack_rows(
        documents.select(*document_key(), struct(*passthrough_cols).alias("row")).join(
            doc_stats, DOCUMENT_KEY_COLUMNS
        ),
        n_tokens=col("n_tokens"),
        n_known=col("n_known"),
        train_tokens=lit(train_tokens).cast("long"),
        base_score=col("log_counts") - col("n_tokens") * log_denominator,
    )


def _count_weighted_tokens(block: pa.Table) -> tuple[KeyOccurrences, tuple]:
    """Return the tokens of each distinct document, weighted by its number of training rows."""
    doc_keys = np.stack(
        [block[name].to_numpy() for name in DOCUMENT_KEY_COLUMNS], axis=1
    )
    doc_keys, first_indices, group_ids = np.unique(
        doc_keys, axis=0, return_index=True, return_inverse=True
    )
    weights = np.zeros(len(doc_keys), np.int64)
    np.add.at(
        weights,
        group_ids.ravel(),
        block["copies"].to_numpy() * block["trains"].to_numpy(),
    )
    words = tokenize_texts(block["text"].take(first_indices), NON_WHITESPACE)
    tokens = np.insert(words.hashes, words.bounds[1:], _END_TOKEN)
    offsets = words.bounds + np.arange(len(words.bounds))
    return KeyOccurrences(tokens, weights[offsets_to_segment_ids(offsets)]), (
        doc_keys,
        weights,
        offsets,
    )


def _sums(notes: tuple, key_stats: KeyStats, smoothing: float) -> pa.Table:
    doc_keys, weights, offsets = notes
    return pa.table(
        {
            **dict(zip(DOCUMENT_KEY_COLUMNS, doc_keys.T, strict=True)),
            "weight": weights,
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(key_stats.totals > 0, offsets),
            "log_counts": segment_sums(np.log10(key_stats.totals + smoothing), offsets),
            # Each occurrence adds 1 / count, so the sum over training rows is the vocabulary size.
            "kinds": segment_sums(1 / np.maximum(key_stats.totals, 1), offsets),
        }
    )
