"""Test near-duplicate classes against brute-force pairwise weighted Jaccard similarity."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from reelrank.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    near_duplicate_classes,
)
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


def brute_force_classes(corpus: list[str]) -> list[int]:
    shingle_counts = {text: Counter(make_shingles(words_in(text))) for text in corpus}
    doc_freqs = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 1 + math.log((1 + len(shingle_counts)) / (1 + freq))
        for shingle, freq in doc_freqs.items()
    }
    vectors = [
        Counter(
            {
                shingle: tf * idf[shingle] ** 0.5
                for shingle, tf in shingle_counts[text].items()
            }
        )
        for text in corpus
    ]
    class_ids = list(range(len(corpus)))
    for (i, left), (j, right) in combinations(enumerate(vectors), 2):
        if (left & right).total() >= 0.8 * (left | right).total():
            min_id, max_id = sorted([class_ids[i], class_ids[j]])
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


@pytest.fixture(scope="module")
def families():
    """Return a corpus of successively edited copies and its transitively connected classes."""
    rng = Random(0)
    boilerplate, corpus = random_words(rng, 25), []
    for size in (1, 1, 2, 2, 3, 10, 40, 90):
        variants = [boilerplate + random_words(rng, rng.randint(60, 120))]
        while len(variants) < size:
            variant = list(rng.choice(variants))
            for pos in rng.sample(range(len(variant)), rng.choice([0, 1, 1, 2, 3])):
                variant[pos] = random_text(rng, 1)
            variants.append(variant)
        corpus += map(" ".join, variants)
    rng.shuffle(corpus)
    return corpus, brute_force_classes(corpus)


@pytest.mark.parametrize("panel_size", [200_000, 900])
def test_classes_match_brute_force_regardless_of_bucket_splitting(
    spark, families, panel_size
):
    corpus, class_ids = families
    rule = SimilarityRule(panel_size=panel_size)
    classes_df = near_duplicate_classes(texts(spark, enumerate(corpus)), rule)
    assert 20 < len(set(class_ids)) < 0.7 * len(set(corpus))
    assert sorted(collect_tuples(classes_df)) == [
        (i, class_id, i != class_id) for i, class_id in enumerate(class_ids)
    ]


def test_large_exact_and_near_duplicate_groups_each_form_one_class(spark):
    rng = Random(1)
    duplicate_text = random_text(rng, 30)
    base_text = random_text(rng, 400)
    corpus = [
        [duplicate_text, f"{base_text} number{i}", random_text(rng, 30)][i % 3]
        for i in range(3000)
    ]
    classes_df = near_duplicate_classes(texts(spark, enumerate(corpus)))
    assert sorted(collect_tuples(classes_df, "doc_id", "class_id")) == [
        (i, i if i % 3 == 2 else i % 3) for i in range(3000)
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = random_text(Random(2), 40_000)
    unique_rows = [
        (1, "Two words"),
        (1, "same id"),
        (3, None),
        (5, "?!"),
        (6, "!?"),
        (7, long_text),
    ]
    unique_rows += [(None, "x")]
    duplicate_rows = [
        (2, "two, WORDS!"),
        (4, ""),
        (8, f"{long_text} more"),
        (None, "same id"),
    ]
    documents = with_clashing_columns(
        texts(spark, [*unique_rows, *duplicate_rows, unique_rows[0]])
    )
    assert collect_multiset(near_duplicate_classes(documents)) == Counter(
        [(i, i, False) for i, _ in unique_rows]
        + [(2, 1, True), (4, 3, True), (8, 7, True), (None, 1, True)]
    )
    deduped_df = drop_near_duplicates(documents).cache()
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(unique_rows)
    assert_passed_through(deduped_df)
    assert drop_near_duplicates(documents.limit(0)).collect() == []
