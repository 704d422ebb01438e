"""Test that every prefix of a source mixture stays within one block of the target weights."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, length

from reelrank.llm import mixing
from reelrank.llm.mixing import (
    MAX_PERIOD,
    mix_with_capped_weights,
    mix_sources,
    build_pfair_schedule,
    compute_slot_quotas,
)
from reelrank.session import overriding
from tests.llm.support import assert_passed_through, with_clashing_columns
from tests.support import collect_multiset, table, collect_tuples

DOCUMENTS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"
WEIGHTS = {"web": 0.5, "books": 0.35, "code": 0.15}


@pytest.fixture(scope="module")
def documents(spark):
    sources = ["web"] * 2000 + ["books"] * 280 + ["code"] * 400
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, source, "x" * (i % 9)) for i, source in enumerate(sources)],
    )


def assert_proportional_mix(schedule: list, weights: dict) -> None:
    slot_counts = Counter()
    total_weight = sum(weights.values())
    for num_slots, source in enumerate(schedule, 1):
        slot_counts[source] += 1
        for name, weight in weights.items():
            assert (
                abs(slot_counts[name] - Fraction(num_slots * weight, total_weight)) < 1
            )


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_pfair_schedule_keeps_lag_below_one(quotas):
    schedule = sorted(
        (slot, source)
        for source, slots in enumerate(build_pfair_schedule(quotas))
        for slot in slots
    )
    assert [slot for slot, _ in schedule] == list(range(sum(quotas)))
    assert_proportional_mix([source for _, source in schedule], dict(enumerate(quotas)))


def test_weights_convert_to_exact_or_approximate_quotas():
    assert compute_slot_quotas(WEIGHTS | {"spam": 0}) == {
        "books": 7,
        "code": 3,
        "web": 10,
    }
    rounded_quotas = compute_slot_quotas({"a": 2**0.5, "b": 1})
    assert sum(rounded_quotas.values()) == MAX_PERIOD
    assert rounded_quotas["a"] / rounded_quotas["b"] == pytest.approx(2**0.5, rel=1e-4)
    with pytest.raises(ValueError):
        compute_slot_quotas({"a": -1})


def test_mixture_is_proportional_and_contiguous_until_a_source_is_exhausted(
    spark, documents
):
    mixed_df = mix_sources(documents, WEIGHTS)
    ordered_rows = sorted(
        collect_tuples(mixed_df.filter("in_mix"), "position", "source", "doc_id")
    )
    assert [position for position, _, _ in ordered_rows] == list(
        range(len(ordered_rows))
    )
    assert_proportional_mix(
        [source for _, source, _ in ordered_rows[::4]], compute_slot_quotas(WEIGHTS)
    )
    book_ids = [doc_id for _, source, doc_id in ordered_rows if source == "books"]
    assert book_ids != sorted(book_ids) == list(range(2000, 2280))
    expected = collect_multiset(mixed_df)
    assert expected.total() == 2680
    with overriding(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_multiset(mix_sources(documents.repartition(5), WEIGHTS)) == expected
        )


def test_weights_can_apply_to_character_counts(documents):
    mixed_df = mix_sources(
        documents, WEIGHTS, slots=40, block_size=50, size=length("text")
    )
    sizes_df = (
        mixed_df.filter("in_mix")
        .groupBy("source")
        .agg(expr("sum(greatest(length(text), 1)) n"))
    )
    assert dict(collect_tuples(sizes_df)) == pytest.approx(
        {"web": 1000, "books": 700, "code": 300}, abs=8
    )


def test_capped_mix_downsamples_only_the_dominant_source(documents):
    assert collect_multiset(
        mix_with_capped_weights(documents).filter("in_mix"), "source"
    ) == {
        ("web",): 896,
        ("books",): 280,
        ("code",): 400,
    }


def test_capped_mix_selects_same_documents_when_weights_are_rounded(
    documents, monkeypatch
):
    expected = collect_multiset(
        mix_with_capped_weights(documents).filter("in_mix"), "source", "doc_id"
    )
    monkeypatch.setattr(mixing, "MAX_PERIOD", 8)
    rounded_df = mix_with_capped_weights(documents).filter("in_mix")
    assert collect_multiset(rounded_df, "source", "doc_id") == expected
    assert set(collect_multiset(rounded_df, "position").values()) == {1}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, None, ""),
        (2, None, "x" * 10**6),
        (3, "b", ""),
    ]
    documents = with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    mixed_df = mix_sources(documents, {"a": 1, None: 1}, block_size=1)
    assert collect_multiset(mixed_df, "source", "position", "in_mix") == Counter(
        [
            ("a", 0, True),
            (None, 1, True),
            ("a", 2, True),
            (None, 3, True),
            ("b", None, False),
        ]
    )
    assert_passed_through(mixed_df, "slot", "position")
    assert collect_multiset(mix_sources(documents, {}), "in_mix") == {(False,): 5}
    assert collect_multiset(
        mix_with_capped_weights(documents.filter("source IS NULL")), "in_mix"
    ) == {(True,): 2}
    assert mix_with_capped_weights(documents.limit(0)).collect() == []
