"""Test that context mixing yields valid probabilities and outperforms unigrams on held-out text."""

import math
import tracemalloc
import zlib
from collections import Counter
from copy import deepcopy
from dataclasses import replace
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reelrank.llm import context_mixing, language_model
from reelrank.llm.context_mixing import (
    ByteCodebook,
    TableSubset,
    Mixer,
    byte_trigrams,
    code_lengths,
    context_events,
    accumulate_decision_counts,
    decision_cells,
    distinct_events,
    quantize_log_odds,
    to_token_stream,
)
from reelrank.llm.language_model import score_texts, train_language_model
from reelrank.llm.queries import text_likelihoods_query
from reelrank.llm.tables import read_corpus_table
from reelrank.llm.unigrams import compute_unigram_scores
from tests.llm.support import (
    assert_passed_through,
    random_text,
    texts,
    with_clashing_columns,
)
from tests.support import sample_dir, collect_tuples

PHRASES = [
    "the cat sat on the mat",
    "a dog ran in the park",
    "we all went home early",
    "it rained",
]


@pytest.fixture(scope="module")
def corpus():
    rng = Random(0)
    return [" ".join(rng.choices(PHRASES, k=rng.randrange(6))) for _ in range(400)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_language_model(texts(spark, enumerate(corpus)))


def test_tables_match_local_counts_regardless_of_flush_thresholds(
    spark, corpus, model, monkeypatch
):
    streams = [to_token_stream(text.encode()) for text in corpus]
    num_cells = model.tables.shape[1]
    all_events = context_events(streams, model.code, num_cells.bit_length() - 1)
    for events, actual in zip(all_events, model.tables):
        counts = np.zeros((num_cells, 2), np.int64)
        accumulate_decision_counts(
            counts, events, np.ones(len(events), np.int64), model.code
        )
        assert actual.any() and (actual == quantize_log_odds(counts)).all()
    monkeypatch.setattr(language_model, "_CHUNK_BYTES", 200)
    monkeypatch.setattr(language_model, "_MAX_EVENTS", 500)
    retrained = train_language_model(texts(spark, enumerate(corpus)).repartition(3))
    assert (retrained.tables == model.tables).all()
    assert (retrained.mixer.weights == model.mixer.weights).all()


def test_mixer_trains_on_every_text_without_count_leakage(spark, corpus, monkeypatch):
    texts_read, leaked_cells = (spark.sparkContext.accumulator(0) for _ in range(2))
    rare_text = "ξένο" * 20

    def code_lengths_spy(streams, code, table_subset, mixer, learn):
        texts_read.add(len(streams))
        for stream, starts in zip(streams, table_subset.starts):
            if rare_text.encode() in stream:
                leaked_cells.add(
                    int(np.count_nonzero(table_subset.values[starts[2, 8:100]]))
                )
        return code_lengths(streams, code, table_subset, mixer, learn)

    monkeypatch.setattr(language_model, "code_lengths", code_lengths_spy)
    train_language_model(
        texts(spark, [*enumerate(corpus), (-1, rare_text), (-1, rare_text)])
    )
    assert (texts_read.value, leaked_cells.value) == (len(corpus) + 1, 0)


def test_table_size_scales_with_distinct_contexts(spark):
    # Synthetic random text, so nearly every context is unique.
    rng = Random(2)
    rows = [(doc_id, rng.randbytes(5000).hex()) for doc_id in range(250)]
    large_model = train_language_model(texts(spark, rows), warm_up_texts=4)
    assert (
        large_model.tables is None
        and large_model.table_bits == 25
        and large_model.parts.count() == 128
    )
    scored_df = score_texts(
        texts(spark, [rows[0], (1, rng.randbytes(5000).hex())]), large_model
    )
    bits_per_byte = dict(collect_tuples(scored_df, "doc_id", "bits_per_byte"))
    assert bits_per_byte[0] < 4 < bits_per_byte[1] < 4.5


def test_distributed_and_broadcast_tables_give_same_scores(
    spark, corpus, model, monkeypatch
):
    monkeypatch.setattr(language_model, "_CELLS_PER_HISTORY", 4096)
    broadcast_model = train_language_model(texts(spark, enumerate(corpus)))
    assert broadcast_model.table_bits > model.table_bits
    edge_cases = [
        (1, None),
        (1, None),
        (None, "It\tRAINED "),
        (2, "é\0😀 it rained " * 5000),
    ]
    rows = [*enumerate(corpus), *edge_cases, (3, random_text(Random(3), 9000))]
    documents = with_clashing_columns(texts(spark, rows))
    distributed_df = score_texts(documents, replace(broadcast_model, tables=None))
    assert Counter(distributed_df.collect()) == Counter(
        score_texts(documents, broadcast_model).collect()
    )
    assert (
        score_texts(documents.limit(0), replace(broadcast_model, tables=None)).collect()
        == []
    )


def fit_byte_code(streams):
    return ByteCodebook.fit(
        *np.unique(byte_trigrams(streams).astype(np.int64), return_counts=True)
    )


def build_excerpt(tables, streams, codebook):
    table_bits = tables.shape[1].bit_length() - 1
    lookups = zip(tables, distinct_events(streams, codebook, table_bits))
    values = [table[decision_cells(events, codebook)[1]] for table, events in lookups]
    return TableSubset.of(streams, codebook, table_bits, np.concatenate(values))


def test_lookup_peak_memory_is_below_one_event_per_byte_and_predictor():
    rng = Random(4)
    streams = [
        to_token_stream(" ".join(rng.choices(PHRASES, k=1000)).encode())
        for _ in range(50)
    ]
    codebook = fit_byte_code(streams)
    tables = np.ones((4, 1 << 18), np.int8)
    tracemalloc.start()
    try:
        build_excerpt(tables, streams, codebook)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < context_events(streams, codebook, 18).nbytes


@pytest.mark.parametrize("letters", ["", "a", "a!", "a!\1 ", "ab \t", "é\0😀ξ字 xyz"])
def test_history_deduplication_preserves_counts_and_scores(letters):
    # Synthetic random text. "a", "!" and byte 1 share their low bits, so their digests collide.
    rng = Random(5)
    random_texts = [
        "".join(rng.choices(letters or [""], k=size))
        for size in (0, 1, 255, 900, 40_000)
    ]
    streams = [to_token_stream(text.encode()) for text in random_texts]
    codebook = fit_byte_code(streams)
    for table_bits in 18, 50:
        event_counts = context_mixing.count_context_events(
            streams, codebook, table_bits
        )
        for actual, events in zip(
            event_counts, context_events(streams, codebook, table_bits), strict=True
        ):
            assert dict(zip(*actual)) == Counter(events)
            assert actual[0].tolist() == sorted(set(events))

    tables = np.random.default_rng(5).integers(-9, 9, (4, 1 << 18), np.int8)
    table_subset = build_excerpt(tables, streams, codebook)
    mixers = (Mixer.neutral(), Mixer.neutral())
    for learn in True, False:
        expected = code_lengths(streams, codebook, tables, mixers[0], learn)
        assert (
            code_lengths(streams, codebook, table_subset, mixers[1], learn) == expected
        ).all()


def test_table_subset_matches_full_table_scores_for_long_byte_codes():
    # Synthetic random text, with a codebook fitted to letter counts that double at each letter.
    rng, letters = Random(6), "abcdefghijklmnop"
    codebook = ByteCodebook.fit(
        np.array(list(letters.encode())), 1024 << np.arange(len(letters))
    )
    random_texts = [
        "".join(rng.choices(letters + " ξ字", k=size)) for size in (300, 40_000, 0)
    ]
    streams = [to_token_stream(text.encode()) for text in random_texts]
    assert {1, 8, 9} < set(
        codebook.lengths[codebook.symbols(np.frombuffer(streams[1], np.uint8))]
    )
    tables = np.random.default_rng(6).integers(-127, 128, (4, 1 << 18), np.int8)
    actual = code_lengths(
        streams, codebook, build_excerpt(tables, streams, codebook), Mixer.neutral()
    )
    assert (actual == code_lengths(streams, codebook, tables, Mixer.neutral())).all()


def test_batched_blocks_each_exclude_only_their_own_counts(spark, corpus):
    corpus = [
        *corpus,
        *["snow fell " * repeats for repeats in (62, 63, 64, 300, 70_000)],
    ]
    model = train_language_model(texts(spark, enumerate(corpus)))
    streams = [to_token_stream(text.encode()) for text in corpus]
    block_col = pmod(xxhash64("doc_id", xxhash64("text")), lit(8)).alias("block")
    block_by_doc = dict(
        texts(spark, enumerate(corpus)).select("doc_id", block_col).collect()
    )
    weights, sizes = [], []
    for block_id in range(8):
        block_streams = [
            stream
            for doc_id, stream in enumerate(streams)
            if block_by_doc[doc_id] == block_id
        ]
        other_streams = [
            stream
            for doc_id, stream in enumerate(streams)
            if block_by_doc[doc_id] != block_id
        ]
        counts = np.zeros((*model.tables.shape, 2), np.int64)
        mixer = Mixer.neutral()
        for table, events in zip(
            counts, context_events(other_streams, model.code, model.table_bits)
        ):
            accumulate_decision_counts(
                table, events, np.ones(len(events), np.int64), model.code
            )
        code_lengths(
            block_streams, model.code, quantize_log_odds(counts), mixer, learn=True
        )
        weights.append(mixer.weights)
        sizes.append(sum(map(len, block_streams)))
    assert model.mixer.weights == pytest.approx(np.average(weights, 0, sizes), abs=1e-7)


def test_additional_block_waves_do_not_rescan_input(spark, corpus, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    documents = texts(spark, enumerate(corpus))
    instrumented_df = documents.mapInArrow(count_rows, documents.schema)
    train_language_model(instrumented_df)
    single_wave_reads = rows_read.value
    num_blocks = 10 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(language_model, "block_count", lambda *sizes: num_blocks)
    checkpoint_mixer = train_language_model(instrumented_df).mixer
    assert rows_read.value - single_wave_reads == single_wave_reads
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).rglob("wave=*"))

    monkeypatch.setattr(language_model, "_MAX_SCANS", num_blocks)
    rescan_mixer = train_language_model(documents).mixer
    assert (checkpoint_mixer.weights == rescan_mixer.weights).all()
    assert (checkpoint_mixer.corrections == rescan_mixer.corrections).all()


def test_codebook_covers_unicode_script_seen_in_only_one_text(spark, corpus):
    rare_text = "ξένο"
    codebook = train_language_model(
        texts(spark, enumerate([*corpus, rare_text])), warm_up_texts=1
    ).code
    assert not codebook.symbols(
        np.frombuffer(b" " * 6 + rare_text.encode(), np.uint8)
    ).any()


def test_scoring_adapts_to_unseen_text_without_mutating_mixer(model):
    original_mixer = deepcopy(model.mixer)
    zero_tables = np.zeros_like(model.tables)
    streams = [to_token_stream("ξένο ".encode() * repeats) for repeats in (10, 1000)]
    short_bits, long_bits = code_lengths(streams, model.code, zero_tables, model.mixer)
    assert long_bits / 1000 < short_bits / 10 / 2
    assert code_lengths(streams[:1], model.code, zero_tables, model.mixer) == [
        short_bits
    ]
    assert (model.mixer.weights == original_mixer.weights).all()
    assert (model.mixer.corrections == original_mixer.corrections).all()


def test_probabilities_of_distinct_texts_sum_to_at_most_one(model):
    candidates = [
        "",
        *PHRASES,
        *[f"{first} {second}" for first in PHRASES for second in PHRASES],
    ]
    candidates += [f"{text} {phrase}" for text in candidates[5:] for phrase in PHRASES]
    streams = [to_token_stream(text.encode()) for text in candidates]
    assert (
        0.2
        < (2 ** -code_lengths(streams, model.code, model.tables, model.mixer)).sum()
        <= 1
    )


def test_score_depends_on_word_order_and_spelling_but_not_other_rows(spark, model):
    fluent = "it rained we all went home early the cat sat on the mat " * 9
    shuffled = " ".join(Random(1).sample(fluent.split(), len(fluent.split())))
    rows = list(enumerate([fluent, shuffled, random_text(Random(1), 100)]))
    scored_df = score_texts(texts(spark, rows).coalesce(1), model)
    bits_per_byte = dict(collect_tuples(scored_df, "doc_id", "bits_per_byte"))
    assert (
        bits_per_byte[0] < 0.5
        and 2 * bits_per_byte[0] < bits_per_byte[1] < bits_per_byte[2]
    )
    assert (
        score_texts(texts(spark, rows[1:2]), model).first().bits_per_byte
        == bits_per_byte[1]
    )


def test_unigram_baseline_is_exact_and_model_outperforms_it_on_held_out_documents(
    spark,
):
    data_dir = sample_dir("sf0.01")
    documents = collect_tuples(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    tokens = {
        doc_id: [*(text or "").encode().lower().split(), None]
        for doc_id, text in documents
    }
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = counts.total()
    denominator = total + 0.1 * (len(counts) + 1)

    scored_rows = text_likelihoods_query(spark, data_dir).collect()
    assert len(scored_rows) == len(documents)
    for row in scored_rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        expected = sum(
            math.log10((count + 0.1) / denominator) for count in token_counts
        )
        assert row.base_score == pytest.approx(expected, rel=1e-10)
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert (
        sum(row.base_score for row in held_out_rows)
        < sum(row.score for row in held_out_rows)
        < 0
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "It\tRAINED "),
        (3, "It\tRAINED "),
        (None, "it rained"),
    ]
    documents = with_clashing_columns(
        texts(spark, [*rows, (4, "é\0😀 it rained " * 20_000)])
    )
    scored_df = score_texts(documents, model).cache()
    scores = dict(collect_tuples(scored_df, "doc_id", "log10_probability"))
    assert (
        scores[1] == scores[2] < 0
        and scores[3] == scores[None]
        and -math.inf < scores[4] < scores[3]
    )
    assert_passed_through(scored_df)

    unigram_df = compute_unigram_scores(documents, trains=col("doc_id") <= 3)
    assert set(
        collect_tuples(unigram_df, "doc_id", "n_tokens", "n_known", "train_tokens")
    ) == {
        (1, 1, 1, 8),
        (2, 1, 1, 8),
        (3, 3, 3, 8),
        (None, 3, 3, 8),
        (4, 60_001, 40_001, 8),
    }
    assert_passed_through(unigram_df)
    assert (
        compute_unigram_scores(
            score_texts(documents.limit(0), model), lit(True)
        ).collect()
        == []
    )


def test_model_trained_on_empty_corpus_scores_eight_bits_per_byte(spark):
    scored_df = score_texts(
        texts(spark, [(1, "anything")]), train_language_model(texts(spark, []))
    )
    assert scored_df.first().bits_per_byte == pytest.approx(8)
