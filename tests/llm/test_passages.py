"""Test substring deduplication against a brute-force window search of all earlier documents."""

from random import Random

import pytest

from reelrank.llm.passages import PassageRule, remove_repeated_passages
from tests.llm.support import (
    assert_passed_through,
    random_words,
    random_text,
    make_shingles,
    texts,
    with_clashing_columns,
    words_in,
)
from tests.support import collect_multiset, collect_tuples


def removed_word_indices(text: str, passages: list) -> set[int]:
    encoded = text.encode()
    spans = [
        [len(words_in(encoded[:offset].decode())) for offset in passage[:2]]
        for passage in passages
    ]
    return {word_index for span in spans for word_index in range(*span)}


def repeated_word_indices(corpus: list[str], doc_id: int, min_shared: int) -> set[int]:
    """Return word indices from the first to the last shared shingle of each matching window.

    A window matches if at least ``min_shared`` of its shingles occur in one earlier document.
    """
    shingles = make_shingles(words_in(corpus[doc_id]))
    word_indices = set()
    for earlier_text in corpus[:doc_id]:
        earlier_shingles = set(make_shingles(words_in(earlier_text)))
        hits = [
            pos for pos, shingle in enumerate(shingles) if shingle in earlier_shingles
        ]
        for start in range(len(shingles) - 45 if len(hits) >= min_shared else 0):
            window_hits = [pos for pos in hits if start <= pos < start + 46]
            if len(window_hits) >= min_shared:
                word_indices.update(range(window_hits[0], window_hits[-1] + 5))
    return word_indices


def test_removed_spans_match_brute_force_regardless_of_partitioning(spark):
    rng = Random(0)
    passages = [random_words(rng, size) for size in (30, 44, 50, 51, 80, 200)]
    corpus = []
    for _ in range(70):
        words = random_words(rng, rng.randrange(80))
        for passage in rng.sample(passages, rng.randrange(3)):
            edit_rate = rng.choice([0, 0, 0.015, 0.1])
            words += [
                random_text(rng, 1) if rng.random() < edit_rate else word
                for word in passage
            ]
            words += random_words(rng, rng.randrange(1, 40))
        corpus.append(" ".join(words))
    documents = texts(spark, enumerate(corpus))
    actual = sorted(
        collect_tuples(remove_repeated_passages(documents), "doc_id", "passages")
    )

    num_removed = num_removable = 0
    for doc_id, spans in actual:
        words = removed_word_indices(corpus[doc_id], spans)
        removable = repeated_word_indices(corpus, doc_id, 41)
        assert repeated_word_indices(corpus, doc_id, 46) <= words <= removable
        assert all(span.source_id < doc_id for span in spans)
        num_removed = num_removed + len(words)
        num_removable = num_removable + len(removable)
    assert num_removed > 0.99 * num_removable > 2000
    repartitioned_df = remove_repeated_passages(documents.repartition(3))
    assert sorted(collect_tuples(repartitioned_df, "doc_id", "passages")) == actual


def test_detects_duplicate_passage_when_all_its_fragments_appear_earlier(spark):
    rng = Random(1)
    passage = random_words(rng, 52)
    fragments = [
        f"{random_text(rng, 60)} {' '.join(passage[pos : pos + 12])}"
        for pos in range(0, 48, 4)
    ]
    full_copies = [
        f"{prefix} {' '.join(passage)}." for prefix in ("First:", "Él dijo:", "Third:")
    ]
    near_duplicate = " ".join([*passage[:30], "changed", *passage[31:]])
    deduped_df = remove_repeated_passages(
        texts(spark, enumerate([*fragments, *full_copies, near_duplicate]))
    )
    expected = [*fragments, full_copies[0], "Él dijo: .", "Third: .", ""]
    assert sorted(collect_tuples(deduped_df, "doc_id", "text")) == list(
        enumerate(expected)
    )


def test_detects_near_duplicates_despite_many_earlier_low_similarity_variants(spark):
    rng = Random(4)
    base_words = random_words(rng, 60)
    variants = [
        [
            random_text(rng, 1) if pos % 16 == shift % 16 else word
            for pos, word in enumerate(base_words)
        ]
        for shift in range(40)
    ]
    near_duplicates = [
        [*words[:pos], "changed", *words[pos + 1 :]]
        for pos, words in enumerate(variants, 10)
    ]
    corpus = list(map(" ".join, [base_words, *variants, *near_duplicates]))
    deduped_df = remove_repeated_passages(texts(spark, enumerate(corpus)))
    actual = sorted(collect_tuples(deduped_df, "doc_id", "text"))
    assert [text for _, text in actual[41:]] == [""] * 40
    for doc_id, text in actual[:41]:
        assert text == corpus[doc_id] or repeated_word_indices(corpus, doc_id, 41)


def test_removes_chained_near_duplicates_that_diverge_from_the_original(spark):
    # Synthetic passages, each with two chains of variants that change one word at a time.
    rng, corpus = Random(5), []
    for _ in range(40):
        original = random_words(rng, 50)
        corpus.append(" ".join(original))
        for _ in range(2):
            words = list(original)
            for pos in rng.sample(range(5, 45), 3):
                words[pos] = random_text(rng, 1)
                corpus.append(" ".join(words))
    deduped_df = remove_repeated_passages(texts(spark, enumerate(corpus)))
    mismatched_ids = [
        doc_id
        for doc_id, spans in collect_tuples(deduped_df, "doc_id", "passages")
        if removed_word_indices(corpus[doc_id], spans)
        != repeated_word_indices(corpus, doc_id, 41)
    ]
    # Document 33 gets only two of the three votes a candidate window needs to reach verification.
    assert set(mismatched_ids) <= {33}


def test_keeps_common_passage_only_in_earliest_document(spark):
    passage = random_text(Random(2), 60)
    rows = [(doc_id, f"a{doc_id} {passage} z{doc_id}") for doc_id in range(1500)]
    actual = collect_tuples(
        remove_repeated_passages(texts(spark, rows)), "doc_id", "text"
    )
    assert sorted(actual) == [rows[0], *[(i, f"a{i}  z{i}") for i in range(1, 1500)]]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rng = Random(3)
    short_text = random_text(rng, 70)
    other_text = random_text(rng, 70)
    long_text = random_text(rng, 60_000)
    unchanged_rows = [
        (1, short_text),
        (1, short_text),
        (2, None),
        (3, ""),
        (4, long_text),
        (6, f"{other_text}\n{other_text}"),
    ]
    unchanged_rows += [(6, other_text), (7, "la " * 5000), (None, None)]
    duplicate_rows = [(5, long_text), (None, short_text), (8, "LA " * 60 + "la")]
    documents = with_clashing_columns(texts(spark, unchanged_rows + duplicate_rows))
    deduped_df = remove_repeated_passages(documents).cache()
    assert collect_multiset(
        deduped_df, "doc_id", "text", "removed_chars"
    ) == collect_multiset(
        texts(spark, unchanged_rows)
        .selectExpr("*", "0")
        .union(texts(spark, duplicate_rows).selectExpr("doc_id", "''", "length(text)"))
    )
    assert_passed_through(deduped_df, "passages")
    assert remove_repeated_passages(documents.limit(0)).collect() == []


def test_rule_rejects_more_votes_than_hashes():
    with pytest.raises(ValueError):
        PassageRule(hashes=2, votes=3)
