"""Train the context-mixing model on a corpus and score texts in bits per byte.

Counts are additive, so each task aggregates its texts map-side and shuffles only its distinct
events to the matching hash table partition (``part``). The final tables use one byte per cell and
grow with the number of distinct contexts. Tables up to 64 MB are broadcast. Larger ones stay
distributed, and each block of texts looks up its distinct events in each partition. Both paths give
the same scores. The mixer is also trained on all texts, using the same kind of distributed lookup.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    floor,
    lit,
    octet_length,
    pmod,
    posexplode,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.arrays import (
    lengths_to_offsets,
    from_blobs,
    is_group_start,
    slices_by_size,
    chunk_texts,
    to_blobs,
)
from reelrank.llm.blocks import (
    BLOCK_BYTES,
    TextBlocks,
    block_count,
    read_block_documents,
    partition_documents,
)
from reelrank.llm.context_mixing import (
    EMPTY_EVENT_COUNTS,
    CONTEXT_ORDERS,
    ByteCodebook,
    TableSubset,
    Mixer,
    byte_trigrams,
    code_lengths,
    accumulate_decision_counts,
    decision_cells,
    distinct_events,
    count_context_events,
    history_hashes,
    leave_group_out_log_odds,
    quantize_log_odds,
    merge_counts,
    to_token_stream,
)
from reelrank.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    group_round_robin,
    skew_join_aggregate,
    pack_rows,
    materialize_step,
    unpack_rows,
    text_or_empty,
)
from reelrank.operators.batches import Batches, map_batches, register_pickle_by_value
from reelrank.storage.scratch import saved_in_parts

WARM_UP_TEXTS = 256
MAX_BROADCAST_BYTES = 64 << 20
# Each byte uses about three cells, so most cells stay empty and unseen contexts rarely collide.
_CELLS_PER_HISTORY = 8
# A k-minimum-values (KMV) sketch of this size estimates the distinct count to within about 2%.
_SKETCH_SIZE = 4096
# Maximum number of scoring rounds. Each round's shuffle files are freed before the next starts.
_NUM_ROUNDS = 8
# Above this many rounds, writing the texts partitioned by round is cheaper than rescanning them.
_MAX_SCANS = 4
# Minimum number of blocks for mixer training, so that most counts remain when one is held out.
_MIN_BLOCKS = 8
_TEXT_OVERHEAD = 64
_PART_BITS = 18
_CHUNK_BYTES = 4 << 20
# A task flushes its counts above this many distinct events, or before a counter can overflow.
_MAX_EVENTS = 8 << 20
_MAX_COUNTED_BYTES = 1 << 28
# Pre-aggregate counts in groups of this many tasks, so that no reducer reads from every task.
_FAN_IN = 1024
_COUNTS_SCHEMA = "predictor INT, part INT, payload BINARY"
# Requests pack each event into 32 bits: the event in the low bits and its count within the block in
# the high bits. Counts that overflow are stored in the ``many`` column.
_EVENT_BITS = _PART_BITS + 8
_OVERFLOW_COUNT = (1 << 32 - _EVENT_BITS) - 1
# Approximate number of events per lookup batch in a table partition. A batch can span blocks.
_LOOKUP_BATCH_EVENTS = 1 << 13
_RESPONSE_SCHEMA = "part INT, block INT, predictor INT, payload BINARY"
_REQUEST_SCHEMA = f"{_RESPONSE_SCHEMA}, many BINARY"
_COSTS_SCHEMA = "doc_id LONG, text_hash LONG, bits DOUBLE, bytes LONG"
_PART_SHAPE = (len(CONTEXT_ORDERS), 1 << _PART_BITS, 2)


@dataclass(frozen=True)
class LanguageModel:
    """A byte codebook, one log-odds table per predictor, and the initial mixer state for scoring.

    ``parts`` holds the tables, of ``2 ** table_bits`` cells each, for the lifetime of the Spark
    application. ``tables`` is an in-memory copy, set only if they are small enough to broadcast.
    """

    code: ByteCodebook
    tables: np.ndarray | None
    mixer: Mixer
    parts: DataFrame
    table_bits: int


def train_language_model(
    documents: DataFrame, warm_up_texts: int = WARM_UP_TEXTS
) -> LanguageModel:
    """Train on every byte of ``text``, treating nulls as empty and counting every duplicate row.

    The codebook, tables and mixer are all fitted on the full corpus. The mixer, a logistic
    classifier of the next bit, sees each text with that text's counts held out, so it learns how to
    weight each predictor on unseen text. It is trained in batches of ``warm_up_texts`` texts and
    keeps adapting within each scored text. An empty corpus yields a model of eight bits per byte.
    """
    if warm_up_texts < 1:
        raise ValueError("the mixer must read at least one text at a time")
    documents = documents.select("doc_id", text_or_empty().alias("text"))
    texts = documents.select("text")
    code, num_histories = _profile_corpus(texts)
    table_bits = max((_CELLS_PER_HISTORY * num_histories).bit_length(), _PART_BITS)

    def finalize_part(key: tuple, partial_counts: Batches) -> Batches:
        counts = np.zeros(_PART_SHAPE, np.int64)
        for batch in partial_counts:
            for row in batch.to_pylist():
                cells, cell_counts = _decompress_counts(row["payload"])
                counts[row["predictor"]].reshape(-1)[cells] += cell_counts
        cells = np.flatnonzero(counts > 0)
        log_odds = np.zeros(counts.size // 2, np.int8)
        log_odds[cells >> 1] = quantize_log_odds(
            counts.reshape(-1, 2).take(cells >> 1, axis=0)
        )
        tables_blob = pa.compress(log_odds.tobytes(), "zstd", asbytes=True)
        part = pa.array([key[0].as_py()], pa.int32())
        counts_blob = _compress_counts(cells, counts.take(cells))
        yield pa.record_batch(
            [part, [tables_blob], [counts_blob]], ["part", "tables", "counts"]
        )

    parts = materialize_step(
        _decision_counts(texts, code, table_bits)
        .groupBy("part")
        .applyInArrow(finalize_part, "part INT, tables BINARY, counts BINARY")
    )
    mixer = _fit_mixer(
        documents, parts.select("part", "counts"), code, table_bits, warm_up_texts
    )
    parts = parts.select("part", "tables")
    can_broadcast = len(CONTEXT_ORDERS) << table_bits <= MAX_BROADCAST_BYTES
    tables = _collect_tables(parts, table_bits) if can_broadcast else None
    return LanguageModel(code, tables, mixer, parts, table_bits)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``log10_probability`` and ``bits_per_byte`` columns, computed over each full text.

    Texts are normalized by lower-casing A-Z, collapsing whitespace and appending an end marker, so
    a null or empty text is scored on that marker alone. Identical texts get identical scores, and
    other columns pass through. Texts from the training set score better than unseen ones would.
    """
    register_pickle_by_value()
    if model.tables is None:
        # When Spark knows the join keys are unique, it can eliminate the join if no score is read.
        costs = _score_by_block(documents, model).dropDuplicates(DOCUMENT_KEY_COLUMNS)
        joined = skew_join_aggregate(
            pack_rows(documents), costs, DOCUMENT_KEY_COLUMNS, "left"
        )
        return unpack_rows(joined, **_scores(col("bits"), col("bytes")))

    broadcast_tables = documents.sparkSession.sparkContext.broadcast(
        _CopyOnUnpickle(model.tables)
    )
    code, mixer = model.code, model.mixer

    @arrow_udf("bits DOUBLE, bytes LONG")
    def compute_cost(texts: pa.Array) -> pa.Array:
        bits, sizes = [], []
        for streams in map(_to_token_streams, chunk_texts(texts, 2 * _CHUNK_BYTES)):
            bits.extend(code_lengths(streams, code, broadcast_tables.value, mixer))
            sizes.extend(map(len, streams))
        columns = pa.array(bits, pa.float64()), pa.array(sizes, pa.int64())
        return pa.StructArray.from_arrays(columns, ["bits", "bytes"])

    return documents.withColumns(
        _scores(compute_cost("text").bits, compute_cost("text").bytes)
    )


def _scores(bits: Column, size: Column) -> dict[str, Column]:
    return {"log10_probability": -bits * math.log10(2), "bits_per_byte": bits / size}


def _score_by_block(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's key, ``bits`` and ``bytes`` using distributed table lookups."""
    code = model.code
    mixer = model.mixer
    table_bits = model.table_bits

    def build_requests(key: tuple, block: pa.Table) -> pa.Table:
        events_by_predictor = distinct_events(
            _to_token_streams(read_block_documents(block)["text"]), code, table_bits
        )
        return pa.concat_tables(
            _build_lookup_requests(key[0].as_py(), *entry)
            for entry in enumerate(events_by_predictor)
        )

    def serve_requests(requests: pa.Table, part: pa.Table) -> pa.Table:
        tables = np.zeros(_PART_SHAPE[:2], np.int8)
        if part.num_rows and requests.num_rows:
            tables = _decode_part_tables(part["tables"][0].as_py())
        requests = requests.sort_by("predictor")
        events, offsets = from_blobs(requests["payload"], np.uint32)

        def look_up_log_odds(
            predictor: int, event_slice: slice, row_offsets: np.ndarray
        ) -> tuple:
            positions, cells = decision_cells(events[event_slice], code)
            return tables[predictor].take(cells, mode="wrap"), positions.searchsorted(
                row_offsets
            )

        return _build_lookup_responses(requests, offsets, look_up_log_odds)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        block = read_block_documents(block)
        streams = _to_token_streams(block["text"])
        table_subset = _subset_from_responses(streams, responses, code, table_bits)
        bits = code_lengths(streams, code, table_subset, mixer)
        sizes = list(map(len, streams))
        return pa.table(
            {name: block[name] for name in DOCUMENT_KEY_COLUMNS}
            | {"bits": bits, "bytes": sizes}
        )

    return _run_lookup_rounds(
        partition_documents(documents),
        model.parts,
        build_requests,
        serve_requests,
        score_block,
        _COSTS_SCHEMA,
    )


def _fit_mixer(
    documents: DataFrame,
    parts: DataFrame,
    code: ByteCodebook,
    table_bits: int,
    batch_size: int,
) -> Mixer:
    """Fit a mixer per block using the other blocks' counts, and return the byte-weighted mean."""

    def build_requests(key: tuple, block: pa.Table) -> pa.Table:
        counts_by_predictor = [EMPTY_EVENT_COUNTS] * len(CONTEXT_ORDERS)
        copy_counts = block["copies"].to_numpy().astype(np.int64)
        for num_copies in np.unique(copy_counts):
            texts = block["text"].filter(copy_counts == num_copies).combine_chunks()
            for streams in map(_to_token_streams, chunk_texts(texts, 2 * _CHUNK_BYTES)):
                counts_by_predictor = list(
                    count_context_events(
                        streams, code, table_bits, counts_by_predictor, num_copies
                    )
                )
        block_id = key[0].as_py()
        return pa.concat_tables(
            _build_lookup_requests(block_id, predictor, *event_counts)
            for predictor, event_counts in enumerate(counts_by_predictor)
        )

    def serve_requests(requests: pa.Table, part: pa.Table) -> pa.Table:
        cells = totals = np.zeros(0, np.int64)
        if part.num_rows and requests.num_rows:
            cells, totals = _decompress_counts(part["counts"][0].as_py())
        # Use the smallest dtype and read one predictor at a time to keep counts in the CPU cache.
        counts = np.zeros(_PART_SHAPE, np.min_scalar_type(totals.max(initial=0)))
        counts.reshape(-1)[cells] = totals
        requests = requests.sort_by("predictor")
        events, offsets = from_blobs(requests["payload"], np.uint32)
        held_out_counts = (events >> _EVENT_BITS).astype(counts.dtype)
        held_out_counts[held_out_counts == _OVERFLOW_COUNT] = from_blobs(
            requests["many"], np.int64
        )[0]

        def look_up_log_odds(
            predictor: int, event_slice: slice, row_offsets: np.ndarray
        ) -> tuple:
            return leave_group_out_log_odds(
                counts[predictor],
                events[event_slice],
                held_out_counts[event_slice],
                row_offsets,
                code,
            )

        return _build_lookup_responses(requests, offsets, look_up_log_odds)

    def fit_block_mixer(block: pa.Table, responses: pa.Table) -> pa.Table:
        streams = _to_token_streams(read_block_documents(block)["text"])
        mixer = Mixer.neutral()
        table_subset = _subset_from_responses(streams, responses, code, table_bits)
        for start in range(0, len(streams), batch_size):
            batch = streams[start : start + batch_size]
            batch_subset = table_subset.select(start + np.arange(len(batch)))
            code_lengths(batch, code, batch_subset, mixer, learn=True)
        params = np.append(mixer.weights, mixer.corrections)
        return pa.table({"learned": [params], "bytes": [sum(map(len, streams))]})

    # Block assignment depends only on the data, so the mixer is reproducible across clusters.
    corpus_bytes = documents.agg(
        zeroifnull(F.sum(octet_length("text") + _TEXT_OVERHEAD))
    ).first()[0]
    num_blocks = max(block_count(corpus_bytes, BLOCK_BYTES), _MIN_BLOCKS)
    block = pmod(xxhash64(*DOCUMENT_KEY_COLUMNS), lit(num_blocks)).cast("int")
    blocks = TextBlocks(
        partition_documents(documents).rows.withColumn("block", block), num_blocks
    )
    mixers = _run_lookup_rounds(
        blocks,
        parts,
        build_requests,
        serve_requests,
        fit_block_mixer,
        "learned ARRAY<FLOAT>, bytes LONG",
    )
    # Sum as decimals so that the result does not depend on aggregation order.
    weighted_sum = F.sum(col("col").cast("decimal(16, 8)") * col("bytes")).cast(
        "double"
    )
    entries = mixers.select("bytes", posexplode("learned"))
    means = entries.groupBy("pos").agg(weighted_sum / F.sum("bytes"))
    params = np.array([mean for _, mean in sorted(means.collect())])
    mixer = Mixer.neutral()
    if len(params):
        mixer.weights.flat[:], mixer.corrections[:] = np.split(
            params, [mixer.weights.size]
        )
    return mixer


def _build_lookup_requests(
    block: int, predictor: int, events: np.ndarray, counts: np.ndarray | None = None
) -> pa.Table:
    """Pack a block's sorted events and optional counts into one request row per table partition."""
    parts, offsets = _part_offsets(events)
    packed = events.astype(np.uint32) & (1 << _EVENT_BITS) - 1
    overflow_counts = pa.nulls(len(parts), pa.binary())
    if counts is not None:
        packed |= np.minimum(counts, _OVERFLOW_COUNT).astype(np.uint32) << _EVENT_BITS
        overflow_indices = np.flatnonzero(counts >= _OVERFLOW_COUNT)
        overflow_counts = to_blobs(
            counts[overflow_indices].astype(np.int64),
            overflow_indices.searchsorted(offsets),
        )
    columns = {
        "part": parts,
        "block": np.full(len(parts), block, np.int32),
        "predictor": np.full(len(parts), predictor, np.int32),
        "payload": to_blobs(packed, offsets),
        "many": overflow_counts,
    }
    return pa.table(columns)


def _build_lookup_responses(
    requests: pa.Table, offsets: np.ndarray, lookup_fn: Callable
) -> pa.Table:
    """Build the responses to a table partition's requests, which must be sorted by predictor.

    ``offsets`` delimits each request's events. ``lookup_fn`` takes a predictor, a slice of the
    events and the row offsets within that slice. It returns the log-odds and their row offsets.
    """
    values = [np.zeros(0, np.int8)]
    sizes = np.zeros(requests.num_rows, np.int64)
    predictor_offsets = (
        requests["predictor"]
        .to_numpy()
        .searchsorted(np.arange(len(CONTEXT_ORDERS) + 1))
    )
    for predictor, (start, end) in enumerate(pairwise(predictor_offsets)):
        for row_slice in slices_by_size(
            np.diff(offsets[start : end + 1]), _LOOKUP_BATCH_EVENTS
        ):
            batch_offsets = offsets[
                start + row_slice.start : start + row_slice.stop + 1
            ]
            log_odds, result_offsets = lookup_fn(
                predictor,
                slice(batch_offsets[0], batch_offsets[-1]),
                batch_offsets - batch_offsets[0],
            )
            values.append(log_odds)
            sizes[start:end][row_slice] = result_offsets[1:] - result_offsets[:-1]
    payloads = to_blobs(np.concatenate(values), lengths_to_offsets(sizes))
    return requests.drop_columns(["payload", "many"]).append_column("payload", payloads)


def _subset_from_responses(
    streams: list[bytes], responses: pa.Table, code: ByteCodebook, table_bits: int
) -> TableSubset:
    responses = responses.sort_by([("predictor", "ascending"), ("part", "ascending")])
    return TableSubset.of(
        streams, code, table_bits, from_blobs(responses["payload"], np.int8)[0]
    )


def _run_lookup_rounds(
    blocks: TextBlocks,
    parts: DataFrame,
    build_requests: Callable,
    serve_requests: Callable,
    process_block: Callable,
    schema: str,
) -> DataFrame:
    """Run a distributed table lookup over the blocks in rounds and union the results.

    ``build_requests`` runs per block, ``serve_requests`` per table partition, and ``process_block``
    on each block cogrouped with its responses.
    """

    def run_round(round_df: DataFrame) -> DataFrame:
        # Both passes over the blocks reuse the same shuffle files.
        texts = group_round_robin(round_df, "block")
        requests = group_round_robin(
            texts.applyInArrow(build_requests, _REQUEST_SCHEMA), "part"
        )
        by_part = requests.cogroup(group_round_robin(parts, "part"))
        responses = group_round_robin(
            by_part.applyInArrow(serve_requests, _RESPONSE_SCHEMA), "block"
        )
        return materialize_step(
            texts.cogroup(responses).applyInArrow(process_block, schema)
        )

    num_cores = parts.sparkSession.sparkContext.defaultParallelism
    blocks_per_round = num_cores * max(
        math.ceil(blocks.count / (_NUM_ROUNDS * num_cores)), 2
    )
    num_rounds = math.ceil(blocks.count / blocks_per_round)
    df = blocks.rows.withColumn("wave", floor(col("block") / blocks_per_round))
    with ExitStack() as stack:
        if num_rounds > _MAX_SCANS:
            df = stack.enter_context(saved_in_parts(df, "wave"))
        round_dfs = (
            df.filter(col("wave") == round_id).drop("wave")
            for round_id in range(num_rounds)
        )
        return reduce(DataFrame.unionByName, map(run_round, round_dfs))


@dataclass(frozen=True)
class _CopyOnUnpickle:
    """Wrapper that unpickles as a NumPy-allocated copy, using huge pages for faster lookups."""

    values: np.ndarray

    def __reduce__(self) -> tuple:
        return np.array, (self.values,)


def _to_token_streams(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return [
        to_token_stream(text or b"")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _profile_corpus(texts: DataFrame) -> tuple[ByteCodebook, int]:
    """Fit the codebook on all texts and estimate the number of distinct eight-byte sequences.

    There are at most 2 ** 24 byte trigrams to count. The distinct count comes from a KMV sketch.
    """

    def profile_partition(batches: Batches) -> Batches:
        min_hashes = np.zeros(0, np.int64)
        trigram_counts = (np.zeros(0, np.uint64),) * 2
        for batch in batches:
            for streams in map(
                _to_token_streams, chunk_texts(batch["text"], _CHUNK_BYTES // 4)
            ):
                trigram_counts = merge_counts(
                    [trigram_counts, _count_distinct_events(byte_trigrams(streams))]
                )
                hashes = history_hashes(streams).view(np.int64)
                if len(min_hashes) == _SKETCH_SIZE:
                    hashes = hashes[hashes < min_hashes[-1]]
                hashes = np.sort(np.concatenate([min_hashes, hashes]))
                min_hashes = hashes[is_group_start(hashes)][:_SKETCH_SIZE]
        for is_hash, (keys, counts) in (False, trigram_counts), (
            True,
            (min_hashes, np.ones_like(min_hashes)),
        ):
            columns = [
                np.full(len(keys), is_hash),
                keys.view(np.int64),
                counts.view(np.int64),
            ]
            yield pa.record_batch(columns, ["is_hash", "key", "repeats"])

    stats = map_batches(
        texts, profile_partition, "is_hash BOOLEAN, key LONG, repeats LONG"
    )
    stats = materialize_step(
        stats.groupBy("is_hash", "key").agg(F.sum("repeats").alias("repeats"))
    )
    trigrams = stats.filter(~col("is_hash")).toArrow()
    code = ByteCodebook.fit(trigrams["key"].to_numpy(), trigrams["repeats"].to_numpy())
    sketch = stats.filter("is_hash").orderBy("key").limit(_SKETCH_SIZE)
    num_hashes, max_hash = sketch.agg(count("*"), F.max("key")).first()
    return code, (
        num_hashes
        if num_hashes < _SKETCH_SIZE
        else (num_hashes << 64) // (max_hash + (1 << 63))
    )


def _decode_part_tables(payload: bytes) -> np.ndarray:
    cells = pa.decompress(payload, len(CONTEXT_ORDERS) << _PART_BITS, "zstd")
    return np.frombuffer(cells, np.int8).reshape(len(CONTEXT_ORDERS), -1)


def _collect_tables(parts: DataFrame, table_bits: int) -> np.ndarray:
    tables = np.zeros((len(CONTEXT_ORDERS), 1 << table_bits), np.int8)
    for part, payload in parts.toLocalIterator():
        tables[:, part << _PART_BITS : (part + 1) << _PART_BITS] = _decode_part_tables(
            payload
        )
    return tables


def _build_warm_up_subset(
    parts: DataFrame, streams: list[bytes], code: ByteCodebook, table_bits: int
) -> TableSubset:
    """Return the table cells used by the warm-up texts, with those texts' counts held out."""
    entries_by_predictor = [[] for _ in CONTEXT_ORDERS]
    values = []
    for part, payload in sorted(parts.select("part", "warm_up").dropna().collect()):
        cells, log_odds = _decompress_counts(payload)
        predictors, cells = np.divmod(cells, 1 << _PART_BITS)
        entries = (part << _PART_BITS | cells) << 8 | log_odds
        for predictor, entry_chunks in enumerate(entries_by_predictor):
            entry_chunks.append(entries[predictors == predictor])
    for entry_chunks, events in zip(
        entries_by_predictor, distinct_events(streams, code, table_bits), strict=True
    ):
        entries = np.concatenate(entry_chunks)
        cells = decision_cells(events, code)[1]
        values.append(entries[entries.searchsorted(cells << 8)].astype(np.int8))
    return TableSubset.of(streams, code, table_bits, np.concatenate(values))


def _decision_counts(
    texts: DataFrame, code: ByteCodebook, table_bits: int
) -> DataFrame:
    """Return partial counts by cell and outcome, in a few rows per partition of each table."""
    num_parts = 1 << (table_bits - _PART_BITS)

    def aggregate_decisions(key: tuple, batches: Batches) -> Batches:
        counts = np.zeros(_PART_SHAPE, np.int64)
        for batch in batches:
            for row in batch.sort_by("predictor").to_pylist():
                accumulate_decision_counts(
                    counts[row["predictor"]], *_decompress_counts(row["payload"]), code
                )
        for predictor, cell_counts in enumerate(
            counts.reshape(len(CONTEXT_ORDERS), -1)
        ):
            if len(cells := np.flatnonzero(cell_counts > 0)):
                yield _build_counts_batch(
                    predictor,
                    [key[0].as_py() % num_parts],
                    [_compress_counts(cells, cell_counts[cells])],
                )

    events = map_batches(
        texts, lambda batches: _count_events(batches, code, table_bits), _COUNTS_SCHEMA
    )
    reducer_id = floor(spark_partition_id() / _FAN_IN) * num_parts + col("part")
    events = events.withColumn("adder", reducer_id.cast("int"))
    return group_round_robin(events, "adder").applyInArrow(
        aggregate_decisions, _COUNTS_SCHEMA
    )


def _count_events(batches: Batches, code: ByteCodebook, table_bits: int) -> Batches:
    """Count a task's events, buffering the sorted events and their counts per predictor."""
    counts_by_predictor = [EMPTY_EVENT_COUNTS] * len(CONTEXT_ORDERS)
    bytes_since_flush = 0

    def flush() -> Batches:
        for predictor, event_counts in enumerate(counts_by_predictor):
            yield _encode_event_counts(predictor, event_counts)
            counts_by_predictor[predictor] = EMPTY_EVENT_COUNTS

    for batch in batches:
        for streams in map(
            _to_token_streams, chunk_texts(batch["text"], 2 * _CHUNK_BYTES)
        ):
            for predictor, event_counts in enumerate(
                count_context_events(streams, code, table_bits, counts_by_predictor)
            ):
                counts_by_predictor[predictor] = event_counts
            bytes_since_flush += sum(map(len, streams))
            num_buffered_events = sum(len(events) for events, _ in counts_by_predictor)
            if (
                num_buffered_events > _MAX_EVENTS
                or bytes_since_flush > _MAX_COUNTED_BYTES
            ):
                yield from flush()
                bytes_since_flush = 0
    yield from flush()


def _part_offsets(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the table partition ids of sorted events and the offsets delimiting each partition."""
    parts = events >> _EVENT_BITS
    starts = np.flatnonzero(is_group_start(parts))
    return parts[starts].astype(np.int32), np.append(starts, len(events))


def _count_distinct_events(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    events.sort()
    starts = np.flatnonzero(is_group_start(events))
    return events[starts], np.diff(starts, append=len(events)).astype(np.uint32)


def _encode_event_counts(predictor: int, event_counts: tuple) -> pa.RecordBatch:
    events, counts = event_counts
    parts, offsets = _part_offsets(events)
    spans = map(slice, offsets[:-1], offsets[1:])
    return _build_counts_batch(
        predictor,
        parts,
        [_compress_counts(events[span], counts[span]) for span in spans],
    )


def _build_counts_batch(
    predictor: int, parts: np.ndarray | list, payloads: list[bytes]
) -> pa.RecordBatch:
    id_columns = [
        pa.array(ids, pa.int32()) for ids in ([predictor] * len(parts), parts)
    ]
    columns = [*id_columns, pa.array(payloads, pa.binary())]
    return pa.record_batch(columns, ["predictor", "part", "payload"])


def _compress_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted keys and compress them with their counts.

    The values are small, so they compress well when split into byte planes.
    """
    values = np.stack(
        [np.diff(keys.astype(np.int64), prepend=0), counts], dtype=np.int64
    )
    byte_width = max(int(values.max()).bit_length() + 7, 8) // 8
    # Make a contiguous copy first, or ``tobytes`` would copy one byte at a time.
    planes = values.view(np.uint8).reshape(-1, 8).T[:byte_width].copy().tobytes()
    header = np.array([len(keys), byte_width], np.int64).tobytes()
    return header + pa.compress(planes, "zstd", asbytes=True)


def _decompress_counts(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    num_keys, byte_width = np.frombuffer(payload, np.int64, 2).tolist()
    planes = pa.decompress(payload[16:], 2 * num_keys * byte_width, "zstd")
    value_bytes = np.zeros((2 * num_keys, 8), np.uint8)
    for index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(byte_width, -1)
    ):
        value_bytes[:, index] = plane
    deltas, counts = value_bytes.view(np.int64).reshape(2, num_keys)
    return np.cumsum(deltas), counts
