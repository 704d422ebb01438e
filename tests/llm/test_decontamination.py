"""Test benchmark decontamination against a brute-force sliding-window comparison."""

import math
from collections import Counter
from random import Random

import pytest

from reelrank.llm import decontamination
from reelrank.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    measure_contamination,
)
from tests.llm.support import (
    assert_passed_through,
    random_text,
    make_shingles,
    texts,
    with_clashing_columns,
    words_in,
)
from tests.support import collect_multiset, table, collect_tuples

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_contamination(text: str, items: list[str], rule: OverlapRule) -> tuple:
    words = words_in(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_in, items)):
        window_size = min(len(item_words), rule.window_words)
        shingle_size = min(window_size, rule.shingle_words)
        for item_window in make_shingles(item_words, window_size):
            item_shingles = make_shingles(item_window, shingle_size)
            for start, doc_window in enumerate(make_shingles(words, window_size)):
                num_matches = sum(
                    a == b
                    for a, b in zip(
                        item_shingles, make_shingles(doc_window, shingle_size)
                    )
                )
                if num_matches >= math.ceil(rule.containment * len(item_shingles)):
                    hit_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_item_ids),
        sorted(hit_positions),
    )


@pytest.mark.parametrize(
    ("rule", "broadcast_limit"), [(OverlapRule(), 10**6), (OverlapRule(12, 2, 0.8), 0)]
)
def test_contamination_matches_brute_force(
    spark, monkeypatch, no_broadcast, rule, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", broadcast_limit)
    rng = Random(0)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAé") + rng.choice(" \n-_") for _ in range(num_words)
        )

    items = [generate_text(length) for length in (0, 4, 7, 10, 11, 14, 25)]
    corpus = [generate_text(rng.randrange(60)) for _ in range(80)] + [
        item[2:] for item in items
    ]
    contamination_df = measure_contamination(
        texts(spark, enumerate(corpus)),
        table(spark, ITEMS_SCHEMA, enumerate(items)),
        rule,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, rule))
        for doc_id, text in enumerate(corpus)
    ]
    assert sorted(collect_tuples(contamination_df)) == expected
    assert len({tuple(row[3]) for row in expected}) > 5


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rng = Random(1)
    question = random_text(rng, 12)
    long_text = random_text(rng, 50_000)
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, "?!"),
        (None, "Nameless"),
        (4, "Été"),
    ]
    benchmark = with_clashing_columns(table(spark, ITEMS_SCHEMA, items))
    clean_rows = [(1, None), (2, ""), (3, "été"), (4, " ".join(question.split()[:9]))]
    contaminated_rows = [
        (4, f"{long_text} {question}"),
        (5, "NAMELESS one"),
        (5, "NAMELESS one"),
        (None, "ÉTé"),
    ]
    documents = with_clashing_columns(texts(spark, clean_rows + contaminated_rows))

    contamination_df = measure_contamination(documents, benchmark).selectExpr(
        "doc_id", "n_words", "n_hit", "size(item_ids) AS items"
    )
    assert collect_multiset(contamination_df) == Counter(
        [(1, 0, 0, 0), (2, 0, 0, 0), (3, 1, 0, 0), (4, 9, 0, 0), (4, 50_012, 12, 1)]
        + [(5, 2, 1, 0), (5, 2, 1, 0), (None, 1, 1, 1)]
    )
    decontaminated_df = drop_contaminated(documents, benchmark)
    assert collect_multiset(decontaminated_df, "doc_id", "text") == Counter(clean_rows)
    assert_passed_through(decontaminated_df)
    assert drop_contaminated(documents, benchmark.limit(0)).count() == 8
    assert measure_contamination(documents.limit(0), benchmark).collect() == []
