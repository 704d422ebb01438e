"""Test line deduplication against brute-force edit distances to all earlier lines."""

from collections import Counter
from random import Random

import pytest

from reelrank.llm.lines import EditDistanceLimit, remove_repeated_lines
from reelrank.session import overriding
from tests.llm.support import (
    assert_passed_through,
    random_text,
    texts,
    with_clashing_columns,
)
from tests.support import collect_multiset, collect_tuples


def levenshtein(source: list, target: list) -> int:
    row = list(range(len(target) + 1))
    for i, source_word in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_word != target_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng: Random, words: list[str]) -> list[str]:
    words = list(words)
    for _ in range(rng.choice([0, 1, 1, 2, 3])):
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            "abcdeXY", k=rng.randint(0, 1)
        )
    return words


@pytest.mark.parametrize(
    "bound", [EditDistanceLimit(), EditDistanceLimit(2, 3), EditDistanceLimit(0)]
)
def test_removed_lines_match_brute_force(spark, bound):
    rng = Random(0)
    base_lines = [rng.choices("abcdexy", k=length) for length in range(1, 22)]
    corpus = [
        [" ".join(apply_random_edits(rng, rng.choice(base_lines))) for _ in range(6)]
        for _ in range(70)
    ]
    seen_lines, expected = [], []
    for doc_id, lines in enumerate(corpus):
        retained_lines = []
        for line in lines:
            words = line.lower().split()
            candidates = (
                seen
                for seen in seen_lines
                if abs(len(seen) - len(words)) <= bound.max_edits
            )
            if not words or all(
                levenshtein(words, candidate)
                > bound.allowed(max(len(words), len(candidate)))
                for candidate in candidates
            ):
                retained_lines.append(line)
            seen_lines += [words] * bool(words)
        expected.append(
            (doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    documents = texts(spark, enumerate(map("\n".join, corpus)))
    assert sorted(collect_tuples(remove_repeated_lines(documents, bound))) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_keeps_only_first_occurrence_of_boilerplate_line(spark, ansi):
    rows = [(i, f"body{i}\nThis page was viewed {i} times") for i in range(3000)]
    with overriding(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = collect_tuples(
            remove_repeated_lines(texts(spark, rows)), "doc_id", "text"
        )
    assert sorted(actual) == [rows[0], *[(i, f"body{i}") for i in range(1, 3000)]]


def test_output_can_be_filtered_for_document_with_many_lines(spark):
    unique_lines = "\n".join(map(str, range(100_000)))
    deduped_df = remove_repeated_lines(
        texts(spark, [(1, f"{unique_lines}\n{unique_lines}")])
    )
    assert collect_tuples(deduped_df.filter("text != ''")) == [
        (1, unique_lines, 100_000)
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = random_text(Random(1), 50_000)
    cases = [
        ((1, "Menu\n\n \nÉté\nmenu\n"), "Menu\n\n \nÉté\n"),
        ((1, "Menu\n\n \nÉté\nmenu\n"), "Menu\n\n \nÉté\n"),
        ((2, None), None),
        ((3, ""), ""),
        ((4, "\n MENU\r\nété"), "\nété"),
        ((5, long_text), long_text),
        ((6, f"{long_text} more"), ""),
        ((None, "Menu\nown"), "own"),
    ]
    documents = with_clashing_columns(texts(spark, [row for row, _ in cases]))
    deduped_df = remove_repeated_lines(documents).cache()
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        (row[0], text) for row, text in cases
    )
    assert_passed_through(deduped_df, "removed_lines")
    assert remove_repeated_lines(documents.limit(0)).collect() == []
