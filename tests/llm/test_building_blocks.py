"""Test tokenization, key counts, windows, MinHash and components against reference results."""

import re
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.arrays import mix, offsets_to_segment_ids
from reelrank.llm.blocks import TextBlocks, KeyOccurrences, block_count
from reelrank.llm.compact_windows import (
    build_compact_windows,
    merge_intervals,
    get_run_start_intervals,
)
from reelrank.llm.components import connected_components
from reelrank.llm.weighted_minhash import compute_weighted_minhash
from reelrank.llm.words import (
    LETTERS_AND_DIGITS,
    NON_WHITESPACE,
    RollingHash,
    tokenize_texts,
)
from tests.llm.support import texts
from tests.support import collect_multiset, table, collect_tuples

hypothesis_settings = settings(database=None, deadline=None, derandomize=True)
ALPHABETS = {
    LETTERS_AND_DIGITS: rb"[a-z0-9\x80-\xff]+",
    NON_WHITESPACE: rb"[^\x20\x09-\x0d]+",
}


@hypothesis_settings
@given(
    st.lists(st.none() | st.text("aAÉ😀0\0.\n\x0b\x1c ")),
    st.sampled_from(list(ALPHABETS)),
)
def test_tokenizer_matches_regex_and_hashes_by_content(column, alphabet):
    column = [text and text * 5 for text in column]
    words = tokenize_texts(pa.array(["skipped", *column], pa.string())[1:], alphabet)
    expected = [
        re.findall(ALPHABETS[alphabet], (text or "").encode().lower())
        for text in column
    ]
    tokens = [
        words.data[a:b].tobytes().lower() for a, b in zip(words.starts, words.ends)
    ]
    assert [tokens[a:b] for a, b in pairwise(words.bounds)] == expected
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


def test_rolling_hash_is_independent_of_offset():
    rolling_hash = RollingHash(mix(np.array([1, 2, 3, 1, 2, 3, 2, 1], np.uint64)))
    first, repeated, reversed_ = rolling_hash.between(
        np.array([0, 3, 5]), np.array([3, 6, 8])
    )
    assert first == repeated != reversed_


def test_census_returns_total_count_and_first_position_per_occurrence(spark):
    rng = Random(0)
    rows = [
        (i, " ".join(["all", *map(str, rng.sample(range(300), 4))])) for i in range(400)
    ]

    def extract_keys(block):
        words = tokenize_texts(block["text"])
        doc_ids = block["doc_id"].to_numpy()[offsets_to_segment_ids(words.bounds)]
        return KeyOccurrences(words.hashes, places=[doc_ids % 7, doc_ids]), doc_ids

    def build_output(doc_ids, stats):
        return pa.table(
            {"doc_id": doc_ids, "total": stats.totals, "first": stats.earliest[:, 1]}
        )

    totals = Counter(word for _, text in rows for word in text.split())
    descending_rows = sorted(rows, key=lambda row: (row[0] % 7, row[0]), reverse=True)
    first_doc_ids = {word: i for i, text in descending_rows for word in text.split()}
    result_df = TextBlocks.deal(
        texts(spark, [*rows, (400, None)]), ["doc_id"], block_bytes=500
    ).census(
        extract_keys, build_output, "doc_id LONG, total LONG, first LONG", key_bytes=6
    )
    expected = [
        (i, totals[word], first_doc_ids[word])
        for i, text in rows
        for word in text.split()
    ]
    assert collect_multiset(result_df) == Counter(expected)


def test_block_size_grows_sublinearly_with_corpus_size_up_to_cap():
    block_sizes_mb = [
        (1 << bits) // block_count(1 << bits) >> 20 for bits in (30, 38, 42, 44, 50)
    ]
    assert block_sizes_mb == [4, 4, 16, 32, 32]


def test_heavily_duplicated_rows_are_aggregated_to_avoid_block_skew(spark):
    documents = texts(
        spark, [(7, "again")] * 1000 + [(i, "twice") for i in range(100, 300)] * 2
    )
    blocks = TextBlocks.deal(documents, ["doc_id", "text"], block_bytes=1000)
    assert collect_multiset(blocks.rows, "text", "copies") == {
        ("again", 1000): 1,
        ("twice", 1): 400,
    }
    assert max(collect_multiset(blocks.rows, "block").values()) < 50


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(1, 12), max_size=25), min_size=1), st.integers(1, 6)
)
def test_compact_windows_cover_each_long_subsequence_once_with_its_min_hash(
    sequences, width
):
    hashes = mix(np.array(sum(sequences, []), np.uint64))
    offsets = np.cumsum([0, *map(len, sequences)])
    windows = build_compact_windows(hashes, offsets[:-1], offsets[1:], width)
    actual = Counter(
        (start, end, hashes[root])
        for low, root, high in windows.T
        for start in range(low, root + 1)
        for end in range(max(root + 1, start + width), high + 1)
    )
    assert actual == Counter(
        (start, end, hashes[start:end].min())
        for low, high in pairwise(offsets)
        for start in range(low, high)
        for end in range(start + width, high + 1)
    )
    starts = [
        start
        for span in map(range, *get_run_start_intervals(windows, width))
        for start in span
    ]
    assert sorted(starts) == sorted(
        start for start, end, _ in actual if end - start == width
    )


def test_merge_intervals_requires_min_votes_per_label():
    intervals = [
        (1, 0, 10),
        (1, 5, 20),
        (1, 12, 14),
        (1, 18, 30),
        (2, 0, 5),
        (2, 5, 30),
    ]
    merged = merge_intervals(*np.array(intervals).T, votes=2, max_gap=2)
    assert np.stack(merged, axis=1).tolist() == [[1, 5, 14], [1, 18, 20]]


@pytest.mark.parametrize("size", [3, 40, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    features = rng.integers(2**63, size=size).astype(np.uint64)
    weights_a = rng.lognormal(1, 1, size)
    weights_b = weights_a * rng.lognormal(0, 0.4, size)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    vectors = (features, weights_a), (features[::-1], weights_b[::-1])
    signatures = [compute_weighted_minhash(*vector, 4000) for vector in vectors]
    assert np.equal(*signatures).mean() == pytest.approx(similarity, abs=0.025)


def test_connected_components_of_path_and_star_graphs(spark):
    path = Random(1).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *[(900, node) for node in range(500, 800)] * 2,
        (999, 999),
    ]
    roots = collect_tuples(
        connected_components(table(spark, "one BIGINT, other BIGINT", edges))
    )
    expected = [
        (node, 500 * (node > 500)) for node in [*range(1, 100), *range(501, 800), 900]
    ]
    assert sorted(roots) == expected
