"""Online logistic context mixing, based on the PAQ compressors (Mahoney, 2005).

A text is encoded as binary decisions. For each decision, several predictors look up what followed
their hashed context in the training texts. A mixer sums their log-odds using weights selected by a
gate, and an adaptive probability map refines the result. A text's code length is the sum of
``-log2`` of the probabilities assigned to the true outcomes.

Bytes are converted to decisions by Huffman-coding their ranks, which takes fewer than three
decisions per byte instead of eight. Texts are processed in batches, one segment of decisions at a
time. After each segment, every text takes a gradient step on its own copy of the weights and the
map, so each text is scored independently.

Bytes with the same history have the same contexts and predictions. A single sort groups them, so
they are hashed, counted and looked up only once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelrank.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix,
    is_group_start,
    slices_by_size,
)
from reelrank.llm.words import NON_WHITESPACE

# Context length in bytes for each predictor. ``None`` is the current word, from 2 to 8 bytes.
# It must come last.
CONTEXT_ORDERS = (3, 5, 7, None)
EMPTY_EVENT_COUNTS = np.zeros(0, np.uint64), np.zeros(0, np.uint32)

_END_MARKER = b"\n"
# Prepended to each text so that no context extends into the previous text. It is never encoded.
_PADDING = b"\t" * 8
_NODES = 256
_WORD_POSITIONS = 8
# From this position on, the word context includes the eighth byte back, unlike any other context.
_MAX_WORD_POSITION = _WORD_POSITIONS - 1
# Word position, indexed by a bitmask of which of the last eight bytes are letters (MSB is latest).
_WORD_POSITION_LOOKUP = np.array(
    [min(8 - (255 - mask).bit_length(), _MAX_WORD_POSITION) for mask in range(256)],
    "u1",
)
_NUM_GATES = _WORD_POSITIONS * 4
# Tables store log-odds quantized in steps of 1/12 to fit a signed byte.
_LOG_ODDS_SCALE = 12
_PRIOR = 0.3
_MAX_LOG_ODDS = 12
_MAP_STEPS = 2 * _MAX_LOG_ODDS + 1
_SEGMENT_SIZE = 256
_TEXT_LEARNING_RATE = 0.001
_SHARED_LEARNING_RATE = 0.005
_MAX_GRADIENT = 50
# These sizes keep the working arrays in the CPU cache. Also for speed, lookups whose indices are
# in range by construction use NumPy's "wrap" mode, which needs no temporary buffer.
_PIECE_BYTES = 1 << 14
_CHUNK_BYTES = 3 << 19
_CHUNK_TEXTS = 160
# Scoring batches are smaller because each text has its own mixer copy. Does not affect scores.
_SCORING_BATCH_SIZE = 64
_SORTED_BYTES = 1 << 15
# The mixer's input record for one decision. It is copied as a single 64-bit integer for speed.
_DECISION_DTYPE = np.dtype(
    [
        ("inputs", np.int8, len(CONTEXT_ORDERS)),
        ("sign", np.int8),
        ("gate", np.uint8),
        ("row", np.int16),
    ]
)
# Pads a text's last segment. It has no outcome, the first gate and a map row that no node uses.
_PADDING_DECISION = (
    np.array((0, 0, 0, (_NODES - 1) * _MAP_STEPS), _DECISION_DTYPE)
    .view(np.int64)
    .item()
)


def to_token_stream(text: bytes) -> bytes:
    """Normalize text for the model: lowercase A-Z, collapse whitespace and append an end marker."""
    normalized = text.translate(NON_WHITESPACE).strip()
    return (
        b" ".join(normalized.split()) if b"  " in normalized else normalized
    ) + _END_MARKER


@dataclass(frozen=True)
class ByteCodebook:
    """A Huffman codebook that maps bytes to binary decisions.

    A byte's symbol is its rank among the bytes that follow the preceding byte pair, which is
    ``ranks[rows[pair] + byte]``. Symbol ``s`` is encoded as ``lengths[s]`` decisions starting at
    ``steps[starts[s]]``. A step is twice the index of a node in the Huffman tree, plus the outcome
    at that node. ``depths[step]`` is the number of decisions before that step in its symbol's code.
    """

    rows: np.ndarray
    ranks: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    steps: np.ndarray
    depths: np.ndarray

    @classmethod
    def fit(cls, trigrams: np.ndarray, trigram_counts: np.ndarray) -> ByteCodebook:
        """Fit a codebook to counts of :func:`byte_trigrams`. It can also encode unseen bytes."""
        # Unseen pairs share the first row.
        pairs = np.unique(trigrams >> 8)
        rows = np.zeros(1 << 16, np.intp)
        rows[pairs] = 256 * np.arange(1, len(pairs) + 1)
        next_byte_counts = np.zeros((len(pairs) + 1, 256), np.int64)
        np.add.at(
            next_byte_counts.reshape(-1),
            rows[trigrams >> 8] + (trigrams & 0xFF),
            trigram_counts,
        )
        scores = next_byte_counts + next_byte_counts.sum(axis=0) / (
            trigram_counts.sum() + 1
        )
        # The padding byte always ranks last, and that symbol has no decisions.
        scores[:, _PADDING[0]] = -1
        ranks = np.argsort(np.argsort(-scores, kind="stable")).astype(np.uint8).ravel()
        symbol_counts = np.bincount(ranks, next_byte_counts.ravel()) + 1
        heap = sorted(
            (int(count), [symbol]) for symbol, count in enumerate(symbol_counts)
        )
        paths: list[list[int]] = [[] for _ in symbol_counts]
        while len(heap) > 1:
            children = heapq.heappop(heap), heapq.heappop(heap)
            for outcome, (_, leaves) in enumerate(children):
                for symbol in leaves:
                    paths[symbol].insert(0, 2 * len(heap) + outcome)
            heapq.heappush(
                heap, (children[0][0] + children[1][0], children[0][1] + children[1][1])
            )
        paths[-1] = []
        lengths = np.array([len(path) for path in paths])
        steps = np.array(sum(paths, []), np.int16)
        starts = lengths_to_offsets(lengths)[:-1]
        depths = np.zeros(2 * _NODES, np.intp)
        depths[steps] = np.arange(len(steps)) - np.repeat(starts, lengths)
        return cls(rows, ranks, lengths, starts, steps, depths)

    def symbols(self, padded: np.ndarray) -> np.ndarray:
        """Return the symbol of every byte after the first eight."""
        indices = (
            self.rows.take(_preceding_byte_pairs(padded), mode="wrap") + padded[8:]
        )
        return self.ranks.take(indices, mode="wrap")

    def symbols_after(self, history: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the symbol of each byte, given its eight preceding bytes packed as an integer."""
        rows = self.rows.take((history >> 48).view(np.int64), mode="wrap")
        return self.ranks.take(rows + next_bytes.astype(np.intp), mode="wrap")

    def decisions(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand symbols into decisions, returning each decision's symbol position and step."""
        symbols = symbols.astype(np.intp)
        lengths = self.lengths.take(symbols, mode="wrap")
        positions = np.repeat(np.arange(len(symbols)), lengths)
        shifts = self.starts.take(symbols, mode="wrap") - lengths.cumsum() + lengths
        indices = shifts.take(positions, mode="wrap")
        indices += np.arange(len(indices))
        return positions, self.steps.take(indices, mode="wrap")


@dataclass(frozen=True)
class TableSubset:
    """The subset of externally stored log-odds tables needed by a set of streams.

    ``decisions`` holds the packed mixer records for each history. For each stream and byte,
    ``places`` is the offset of its first decision and ``lengths`` is its number of decisions.
    """

    decisions: np.ndarray
    places: Sequence[np.ndarray]
    lengths: Sequence[np.ndarray]

    @classmethod
    def of(
        cls,
        streams: Sequence[bytes],
        codebook: ByteCodebook,
        table_bits: int,
        log_odds: np.ndarray,
    ) -> TableSubset:
        """Build a subset from the per-decision log-odds of the streams' :func:`distinct_events`."""
        if not streams:
            return cls(np.zeros(0, np.int64), [], [])
        padded = _concat_with_padding([*streams, b""])
        decision_offsets = np.zeros(
            len(padded), np.min_scalar_type(-len(padded) * codebook.lengths.max())
        )
        lengths = np.zeros(len(padded), np.uint8)
        chunks, runs, offset = [], [], 0
        for order, is_start, word_positions, events in _group_by_history(
            padded, codebook, table_bits, lengths
        ):
            symbols = events[0].astype(np.uint8)
            length = int(codebook.lengths[symbols[0]])
            decision_offsets[order] = is_start.cumsum(
                dtype=decision_offsets.dtype
            ) * length + (offset - length)
            chunks.append(
                (
                    slice(offset, offset + length * len(symbols)),
                    length,
                    symbols,
                    word_positions,
                )
            )
            runs.append(list(map(_run_length_encode, events)))
            offset += length * len(symbols)

        entries_by_predictor, log_odds_offset = [], 0
        for event_runs in zip(*runs, strict=True):
            chunk_entries, log_odds_offset = _build_log_odds_entries(
                [events for events, _ in event_runs],
                codebook,
                log_odds,
                log_odds_offset,
            )
            entries_by_predictor.append(chunk_entries)

        decisions = np.empty(offset, np.int64)
        packed_steps = _pack_decisions(codebook.steps)
        for chunk, event_runs, *chunk_entries in zip(
            chunks, runs, *entries_by_predictor, strict=True
        ):
            span, length, symbols, word_positions = chunk
            paths = packed_steps.take(
                codebook.starts[:, None] + np.arange(length), mode="clip"
            )
            paths = paths.take(symbols, 0, decisions[span].reshape(-1, length), "wrap")
            inputs = [
                _expand_log_odds_entries(entries.repeat(run_lengths), log_odds, length)
                for entries, (_, run_lengths) in zip(
                    chunk_entries, event_runs, strict=True
                )
            ]
            for depth in range(length):
                _fill_predictions(
                    paths[:, depth],
                    [predictions[:, depth] for predictions in inputs],
                    word_positions,
                )
        stream_offsets = lengths_to_offsets(
            [len(stream) + len(_PADDING) for stream in streams]
        ).tolist()
        spans = list(map(slice, stream_offsets, stream_offsets[1:]))
        return cls(
            decisions, [decision_offsets[s] for s in spans], [lengths[s] for s in spans]
        )

    @property
    def values(self) -> np.ndarray:
        """The log-odds of all predictors, flattened in decision order."""
        return self.decisions.view(_DECISION_DTYPE)["inputs"].ravel()

    @property
    def starts(self) -> list[np.ndarray]:
        """The offset in ``values`` of the first decision for each stream, predictor and byte."""
        predictors = np.arange(len(CONTEXT_ORDERS))[:, None]
        return [
            len(CONTEXT_ORDERS) * offsets.astype(np.intp) + predictors
            for offsets in self.places
        ]

    def select(self, stream_indices: np.ndarray) -> TableSubset:
        """Return the subset for the given streams."""
        decision_offsets, lengths = (
            [arrays[index] for index in stream_indices]
            for arrays in (self.places, self.lengths)
        )
        return TableSubset(self.decisions, decision_offsets, lengths)


def byte_trigrams(streams: Sequence[bytes]) -> np.ndarray:
    """Return a packed trigram for every byte, with the two preceding bytes in the high bits."""
    padded = _concat_with_padding(streams)
    trigrams = _preceding_byte_pairs(padded).astype(np.uint32) << 8 | padded[8:]
    return trigrams[padded[8:] != _PADDING[0]]


def history_hashes(streams: Sequence[bytes]) -> np.ndarray:
    """Hash every eight-byte window, which is the longest context any predictor uses."""
    padded = _concat_with_padding([*streams, b""])
    return mix(np.ndarray(len(padded) - 8, "<u8", padded, strides=1))


def context_events(
    streams: Sequence[bytes], codebook: ByteCodebook, table_bits: int
) -> np.ndarray:
    """Return the events to count for each predictor, packed as ``context_slot << 8 | symbol``."""
    padded = _concat_with_padding(streams)
    events = np.empty((len(CONTEXT_ORDERS), len(padded) - len(_PADDING)), np.uint64)
    offset = 0
    for chunk, slots, _ in _iter_contexts(padded, table_bits):
        events[:, offset : offset + slots.shape[1]] = slots.view(
            np.uint64
        ) << 8 | codebook.symbols(chunk)
        offset += slots.shape[1]
    return events


def count_context_events(
    streams: Sequence[bytes],
    codebook: ByteCodebook,
    table_bits: int,
    initial_counts: Sequence[tuple] = (EMPTY_EVENT_COUNTS,) * len(CONTEXT_ORDERS),
    copies: int = 1,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted distinct :func:`context_events` and their counts for each predictor.

    Every stream is counted ``copies`` times, and the result includes ``initial_counts``.
    """
    runs_by_predictor = _preaggregate_events(
        _concat_with_padding(streams), codebook, table_bits
    )
    for predictor_counts in initial_counts:
        runs = runs_by_predictor.pop(0)
        if copies > 1:
            runs = [(events, counts * np.uint64(copies)) for events, counts in runs]
        yield merge_counts([predictor_counts, *runs])


def merge_counts(partial_counts: Sequence[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Merge pairs of unsigned keys and counts into sorted distinct keys and their total counts."""
    keys, counts = _sort_by_key(*map(np.concatenate, zip(*partial_counts, strict=True)))
    # Aggregate in place, one chunk at a time, to avoid allocating a second copy.
    boundaries = np.union1d(keys.searchsorted(keys[::_SORTED_BYTES]), len(keys))
    offset = 0
    for span in map(slice, boundaries, boundaries[1:]):
        distinct_keys, sums = _run_length_encode(
            keys[span], lengths_to_offsets(counts[span])
        )
        keys[offset : offset + len(sums)], counts[offset : offset + len(sums)] = (
            distinct_keys,
            sums,
        )
        offset += len(sums)
    for array in keys, counts:
        array.resize(offset, refcheck=False)
    return keys, counts


def distinct_events(
    streams: Sequence[bytes], codebook: ByteCodebook, table_bits: int
) -> list[np.ndarray]:
    """Return each predictor's sorted distinct events, whose log-odds a :class:`TableSubset` holds."""
    runs_by_predictor = _preaggregate_events(
        _concat_with_padding([*streams, b""]), codebook, table_bits
    )
    events_by_predictor = [
        np.concatenate([events for events, _ in runs]) for runs in runs_by_predictor
    ]
    for predictor_events in events_by_predictor:
        predictor_events.sort()
    return [
        predictor_events[is_group_start(predictor_events)]
        for predictor_events in events_by_predictor
    ]


def decision_cells(
    events: np.ndarray, codebook: ByteCodebook
) -> tuple[np.ndarray, np.ndarray]:
    """Expand events into decisions, returning each decision's event position and table cell."""
    positions, steps = codebook.decisions(events & 0xFF)
    return positions, (events >> 8).astype(np.intp).take(positions, mode="wrap") ^ (
        steps >> 1
    )


def accumulate_decision_counts(
    counts: np.ndarray,
    events: np.ndarray,
    event_counts: np.ndarray,
    codebook: ByteCodebook,
) -> None:
    """Add events to ``counts``, which holds both outcome counts for each cell of a table shard."""
    np.add.at(
        counts.reshape(-1),
        *_locate_outcomes(counts, events, event_counts, codebook)[1:],
    )


def leave_group_out_log_odds(
    counts: np.ndarray,
    events: np.ndarray,
    event_counts: np.ndarray,
    offsets: np.ndarray,
    codebook: ByteCodebook,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-odds of each decision, excluding the counts from its event's group.

    ``offsets`` delimits the groups in ``events``. Their offsets in the decisions are also returned.
    """
    positions, outcome_indices, decision_counts = _locate_outcomes(
        counts, events, event_counts, codebook
    )
    offsets = positions.searchsorted(offsets)
    cells = outcome_indices >> 1
    flat_counts = counts.reshape(-1)
    out_of_group_counts = np.empty((len(cells), 2), counts.dtype)
    for group in map(slice, offsets.tolist(), offsets[1:].tolist()):
        np.subtract.at(flat_counts, outcome_indices[group], decision_counts[group])
        counts.take(cells[group], 0, out_of_group_counts[group], "wrap")
        np.add.at(flat_counts, outcome_indices[group], decision_counts[group])
    return quantize_log_odds(out_of_group_counts), offsets


def quantize_log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert pairs of outcome counts to int8 log-odds. Zero is reserved for unseen cells."""
    smoothed = counts.astype(np.float32, order="C")
    seen = (smoothed > 0).view(np.uint16)[..., 0] > 0
    smoothed += _PRIOR
    scaled = np.log(smoothed[..., 1] / smoothed[..., 0])
    scaled *= _LOG_ODDS_SCALE
    signs = seen.view(np.int8) - 2 * (scaled < 0).view(np.int8)
    quantized = np.rint(scaled.clip(-127, 127, scaled), scaled).astype(np.int8)
    return quantized + signs * (quantized == 0).view(np.int8)


@dataclass(frozen=True)
class Mixer:
    """The weights for each predictor and gate, and the probability map's corrections."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def neutral(cls) -> Mixer:
        """Return a mixer with uniform weights and zero corrections."""
        weights = np.full(
            (len(CONTEXT_ORDERS), _NUM_GATES), 1 / len(CONTEXT_ORDERS), np.float32
        )
        return cls(weights, np.zeros(_NODES * _MAP_STEPS, np.float32))


def code_lengths(
    streams: Sequence[bytes],
    codebook: ByteCodebook,
    tables: np.ndarray | TableSubset,
    mixer: Mixer,
    learn: bool = False,
) -> np.ndarray:
    """Return each stream's code length in bits. With ``learn``, also train ``mixer`` in place."""
    sizes = np.array([len(stream) for stream in streams], np.int64)
    order = np.argsort(-sizes, kind="stable")
    bits = np.zeros(len(streams))
    effective_sizes = np.maximum(
        sizes[order], _CHUNK_BYTES // (_CHUNK_TEXTS if learn else _SCORING_BATCH_SIZE)
    )
    for batch in slices_by_size(effective_sizes, _CHUNK_BYTES):
        stream_indices = order[batch]
        if isinstance(tables, TableSubset):
            decisions, ends = _look_up_subset_decisions(tables.select(stream_indices))
        else:
            decisions, ends = _look_up_decisions(
                [streams[index] for index in stream_indices], codebook, tables
            )
        bits[stream_indices] = _mix_predictions(decisions, ends, mixer, learn)
    return bits


def _locate_outcomes(
    counts: np.ndarray,
    events: np.ndarray,
    event_counts: np.ndarray,
    codebook: ByteCodebook,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each decision's event position, flat index into ``counts``, and event count.

    The length of ``counts`` must be a power of two.
    """
    positions, steps = codebook.decisions(events & 0xFF)
    slots = (events >> 8).astype(np.intp) & len(counts) - 1
    outcome_indices = (2 * slots).take(positions, mode="wrap")
    outcome_indices ^= steps
    return (
        positions,
        outcome_indices,
        event_counts.astype(counts.dtype).take(positions, mode="wrap"),
    )


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort unsigned values by key. May overwrite both inputs; faster if a pair fits in 64 bits."""
    key_bits, value_bits = (
        int(array.max(initial=0)).bit_length() for array in (keys, values)
    )
    if key_bits + value_bits > 64:
        order = np.argsort(keys)
        return keys[order], values[order]
    keys <<= value_bits
    keys |= values
    keys.sort()
    np.bitwise_and(keys, (1 << value_bits) - 1, out=values)
    keys >>= value_bits
    return keys, values


def _concat_with_padding(streams: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(_PADDING + _PADDING.join(streams), np.uint8)


def _preceding_byte_pairs(padded: np.ndarray) -> np.ndarray:
    """Return the two preceding bytes as one integer, for every byte after the first eight."""
    return padded[7:-1].astype(np.uint16) << 8 | padded[6:-2]


def _iter_chunks(
    padded: np.ndarray, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk, prefixed with eight bytes of history, and its bytes' word positions."""
    for start in range(len(_PADDING), len(padded), chunk_size):
        chunk = padded[start - 8 : start + chunk_size]
        is_letter = chunk > ord(" ")
        word_positions = np.zeros(len(chunk) - 8, np.uint8)
        in_same_word = np.ones(len(chunk) - 8, bool)
        for lag in range(1, _WORD_POSITIONS):
            in_same_word &= is_letter[8 - lag : -lag]
            word_positions += in_same_word.view(np.uint8)
        yield chunk, word_positions


def _context_slots(
    history: np.ndarray, word_positions: np.ndarray, table_bits: int
) -> np.ndarray:
    """Hash packed eight-byte histories to table slots for each predictor."""
    slots = np.empty((len(CONTEXT_ORDERS), len(history)), np.uint64)
    for predictor_slots, order in zip(slots, CONTEXT_ORDERS, strict=True):
        np.right_shift(
            history,
            64 - 8 * (order or np.maximum(word_positions, 1) + 1),
            out=predictor_slots,
        )
    slots *= GOLDEN_RATIO_64
    slots >>= 64 - table_bits
    return slots


def _iter_contexts(
    padded: np.ndarray, table_bits: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each chunk with eight bytes of history, its predictor slots and its word positions."""
    for chunk, word_positions in _iter_chunks(padded, _PIECE_BYTES):
        history = np.ndarray(len(chunk) - 8, "<u8", chunk, strides=1).copy()
        yield chunk, _context_slots(history, word_positions, table_bits).view(
            np.int64
        ), word_positions


def _word_positions(history: np.ndarray) -> np.ndarray:
    """Return the position within its word of the byte that follows each history."""
    letter_masks = np.packbits(history.view(np.uint8) > ord(" "), bitorder="little")
    return _WORD_POSITION_LOOKUP.take(letter_masks, mode="wrap")


def _events(
    history: np.ndarray,
    word_positions: np.ndarray,
    symbols: np.ndarray,
    table_bits: int,
) -> np.ndarray:
    """Return each predictor's events for the symbols that follow the given histories."""
    events = _context_slots(history, word_positions, table_bits)
    events <<= 8
    events |= symbols.astype(np.uint64, copy=False)
    return events


def _preaggregate_events(
    padded: np.ndarray, codebook: ByteCodebook, table_bits: int
) -> list[list[tuple]]:
    """Return chunks of events and counts for each predictor, with most duplicates combined.

    Each byte is sorted together with its seven preceding bytes, latest first, so that equal
    shorter contexts are also adjacent.
    """
    runs_by_predictor = [[EMPTY_EVENT_COUNTS] for _ in CONTEXT_ORDERS]
    windows = np.sort(np.ndarray(len(padded) - 7, "<u8", padded, strides=1)[1:])
    for start in range(0, len(windows), _SORTED_BYTES):
        batch = windows[start : start + _SORTED_BYTES]
        run_offsets = _run_offsets(batch)
        batch = batch.take(run_offsets[:-1], mode="wrap")
        run_offsets = run_offsets.astype(np.uint32)
        history = batch << 8
        word_positions = _word_positions(history)
        symbols = codebook.symbols_after(history, batch >> 56)
        *fixed_order_events, word_events = _events(
            history, word_positions, symbols, table_bits
        )
        for runs, events in zip(
            runs_by_predictor[:-1], fixed_order_events, strict=True
        ):
            runs.append(_run_length_encode(events, run_offsets))
        short_indices = np.flatnonzero(word_positions < _MAX_WORD_POSITION)
        runs_by_predictor[-1].append(
            _run_length_encode(
                word_events[short_indices],
                lengths_to_offsets(np.diff(run_offsets)[short_indices]).astype(
                    np.uint32
                ),
            )
        )
    for chunk, word_positions in _iter_chunks(padded, 8 * _PIECE_BYTES):
        long_indices = np.flatnonzero(word_positions == _MAX_WORD_POSITION)
        history = np.ndarray(len(chunk) - 8, "<u8", chunk, strides=1)[long_indices]
        symbols = codebook.symbols_after(history, chunk[8:][long_indices])
        word_events = _events(
            history, word_positions[long_indices], symbols, table_bits
        )[-1]
        runs_by_predictor[-1].append(
            (word_events.copy(), np.ones(len(long_indices), np.uint32))
        )
    return runs_by_predictor


def _group_by_history(
    padded: np.ndarray, codebook: ByteCodebook, table_bits: int, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Group bytes with the same symbol and contexts, and write their code lengths to ``lengths``.

    Yields batches of groups with equal code length. Each batch has the byte positions, a mask of
    group starts, and each group's word position and events. Equal symbols are sorted by a digest
    of their history, which leaves room for the position in the sort key. The full histories are
    compared afterwards, so a digest collision can split a group but never merges two.
    """
    size = len(padded) - len(_PADDING)
    keys = np.empty(size, np.uint64)
    position_bits = size.bit_length()
    for start in range(0, size, _PIECE_BYTES):
        chunk = padded[start : start + 8 + _PIECE_BYTES]
        stop = min(start + _PIECE_BYTES, size)
        symbols = codebook.symbols(chunk).astype(np.intp)
        lengths[start:stop] = codebook.lengths.take(symbols, mode="wrap")
        low_bits = (chunk & 0x1F).astype(np.uint32)
        pairs = low_bits[1:] << 5 | low_bits[:-1]
        digests = np.ndarray(stop - start, "<u8", chunk, strides=1) >> 40
        digests *= GOLDEN_RATIO_64
        digests >>= 28 + position_bits
        digests <<= 20
        digests |= pairs[3:-4] << 10 | pairs[1:-6]
        digests <<= position_bits
        digests |= np.arange(start, stop, dtype=np.uint64)
        np.bitwise_or(symbols.view(np.uint64) << 56, digests, out=keys[start:stop])
    keys.sort()

    length_changes = np.flatnonzero(is_group_start(codebook.lengths)).astype(np.uint64)
    # The last change in code length is at the padding symbol, which has no decisions.
    boundaries = keys.searchsorted(length_changes << 56)
    boundaries = np.union1d(boundaries, np.arange(0, boundaries[-1], _SORTED_BYTES))
    histories = np.ndarray(size, "<u8", padded, strides=1)
    for batch in np.split(keys, boundaries)[1:-1]:
        order = (batch & (1 << position_bits) - 1).view(np.int64)
        symbols = batch >> 56
        history = histories[order]
        word_positions = _word_positions(history)
        history.view(np.uint8)[::8] *= (word_positions == _MAX_WORD_POSITION).view(
            np.uint8
        )
        is_start = is_group_start(history, symbols)
        group_starts = np.flatnonzero(is_start)
        word_positions = word_positions[group_starts]
        yield order, is_start, word_positions, _events(
            history[group_starts], word_positions, symbols[group_starts], table_bits
        )


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def _run_length_encode(
    events: np.ndarray, cumulative_counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's event and length, or its total count if ``cumulative_counts`` is given."""
    run_offsets = _run_offsets(events)
    cumulative_counts = (
        run_offsets.astype(np.uint32)
        if cumulative_counts is None
        else cumulative_counts.take(run_offsets, mode="wrap")
    )
    return (
        events.take(run_offsets[:-1], mode="wrap"),
        cumulative_counts[1:] - cumulative_counts[:-1],
    )


def _build_log_odds_entries(
    event_chunks: Sequence[np.ndarray],
    codebook: ByteCodebook,
    log_odds: np.ndarray,
    offset: int,
) -> tuple[list[np.ndarray], int]:
    """Return an entry for each event, and the end offset of the log-odds consumed.

    ``log_odds`` is read from ``offset`` in sorted event order. An entry stores up to eight log-odds
    inline, or their start offset if there are more.
    """
    events = np.concatenate(event_chunks)
    order = np.arange(len(events), dtype=np.min_scalar_type(len(events)))
    events, order = _sort_by_key(events, order)
    symbols = events.astype(np.uint8)
    is_start = is_group_start(events)
    entries = events.view(np.int64)
    for start in range(0, len(events), _SORTED_BYTES):
        span = slice(start, start + _SORTED_BYTES)
        lengths = codebook.lengths.take(symbols[span], mode="wrap")
        ends = offset + np.cumsum(lengths * is_start[span])
        starts, offset = ends - lengths, ends[-1]
        padded_log_odds = np.append(log_odds[starts[0] : offset], np.zeros(7, np.int8))
        batch_entries = np.ndarray(
            len(padded_log_odds) - 7, np.int64, padded_log_odds, strides=1
        ).take(starts - starts[0])
        long_indices = np.flatnonzero(lengths > 8)
        batch_entries[long_indices] = starts[long_indices]
        entries[order[span].astype(np.intp)] = batch_entries
    return np.split(entries, np.cumsum(list(map(len, event_chunks))))[:-1], offset


def _expand_log_odds_entries(
    entries: np.ndarray, log_odds: np.ndarray, length: int
) -> np.ndarray:
    """Expand each :func:`_build_log_odds_entries` entry to a row starting with ``length`` log-odds."""
    if length > 8:
        return log_odds.take(entries[:, None] + np.arange(length))
    return entries.view(np.int8).reshape(-1, 8)


def _pack_decisions(steps: np.ndarray) -> np.ndarray:
    """Pack steps into decision records with the outcome and map row set, but no predictions."""
    decisions = np.zeros(len(steps), _DECISION_DTYPE)
    decisions["sign"] = 2 * (steps & 1) - 1
    decisions["row"] = (steps >> 1) * _MAP_STEPS
    return decisions.view(np.int64)


def _fill_predictions(
    decisions: np.ndarray, inputs: Sequence[np.ndarray], word_positions: np.ndarray
) -> None:
    decisions = decisions.view(_DECISION_DTYPE)
    for predictor, log_odds in enumerate(inputs):
        decisions["inputs"][:, predictor] = log_odds
    # The gate encodes the word position and whether the two longest contexts were seen.
    unseen = [
        (np.ascontiguousarray(log_odds) == 0).view(np.uint8) for log_odds in inputs[-2:]
    ]
    decisions["gate"] = word_positions * 4 + unseen[0] * 2 + unseen[1]


def _look_up_decisions(
    streams: Sequence[bytes], codebook: ByteCodebook, tables: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all streams' decisions followed by a padding segment, and each stream's end offset."""
    decision_chunks, ends, offset = [], [], 0
    for chunk, slots, word_positions in _iter_contexts(
        _concat_with_padding(streams), tables.shape[1].bit_length() - 1
    ):
        symbols = codebook.symbols(chunk)
        positions, steps = codebook.decisions(symbols)
        nodes = (steps >> 1).astype(np.intp)
        inputs = [
            table.take(
                predictor_slots.take(positions, mode="wrap") ^ nodes, mode="wrap"
            )
            for table, predictor_slots in zip(tables, slots, strict=True)
        ]
        decision_chunks.append(_pack_decisions(steps))
        _fill_predictions(
            decision_chunks[-1], inputs, word_positions.take(positions, mode="wrap")
        )
        ends.append(
            offset
            + np.cumsum(codebook.lengths.take(symbols))[chunk[8:] == _END_MARKER[0]]
        )
        offset += len(steps)
    return np.concatenate(
        [*decision_chunks, np.full(_SEGMENT_SIZE, _PADDING_DECISION)]
    ), np.concatenate(ends)


def _look_up_subset_decisions(subset: TableSubset) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as :func:`_look_up_decisions`, using only a table subset."""
    decision_offsets = np.concatenate(subset.places)
    all_lengths = np.concatenate(subset.lengths)
    stream_starts = lengths_to_offsets(list(map(len, subset.lengths)))[:-1]
    ends = np.add.reduceat(
        all_lengths, stream_starts, dtype=decision_offsets.dtype
    ).cumsum()
    decisions = np.empty(ends[-1] + _SEGMENT_SIZE, np.int64)
    offset = 0
    for start in range(0, len(decision_offsets), _PIECE_BYTES):
        lengths = all_lengths[start : start + _PIECE_BYTES].astype(np.intp)
        indices = (
            decision_offsets[start : start + _PIECE_BYTES] - lengths.cumsum() + lengths
        ).repeat(lengths)
        indices += np.arange(len(indices))
        subset.decisions.take(
            indices, out=decisions[offset : offset + len(indices)], mode="wrap"
        )
        offset += len(indices)
    decisions[offset:] = _PADDING_DECISION
    return decisions, ends


def _mix_predictions(
    decisions: np.ndarray, ends: np.ndarray, mixer: Mixer, learn: bool
) -> np.ndarray:
    segments = sliding_window_view(decisions, _SEGMENT_SIZE)
    starts = np.append(0, ends[:-1])
    nats = np.zeros(len(ends))
    # These arrays, the adjustments and the per-text weights track only the unfinished texts.
    active_texts = np.arange(len(ends))
    sizes = ends - starts
    adjustments = np.zeros((len(CONTEXT_ORDERS), len(ends), 1), np.float32)
    weights = mixer.weights[:, None]
    corrections = mixer.corrections
    if not learn:
        weights = np.repeat(weights, len(ends), axis=1)
        # The view restores NumPy's built-in dtype: ``add.at`` is far slower on an unpickled one.
        corrections = np.tile(corrections, len(ends)).view(np.float32)
    gate_offsets = np.repeat(_NUM_GATES * active_texts, _SEGMENT_SIZE)
    min_size = sizes.min()
    map_offsets = (len(mixer.corrections) * active_texts[:, None]).astype(np.int32)
    rates = _damped_learning_rates(
        np.arange(_SEGMENT_SIZE * (len(ends) if learn else 1) + 1)
    )
    gate_rates = rates / _LOG_ODDS_SCALE
    for offset in range(0, sizes.max(), _SEGMENT_SIZE):
        segment = segments[starts + offset]
        if any_text_ends := min_size <= offset + _SEGMENT_SIZE:
            pad_lengths = np.maximum(offset + _SEGMENT_SIZE - sizes, 0)
            for row in pad_lengths.nonzero()[0]:
                segment[row, -pad_lengths[row] :] = _PADDING_DECISION
        segment, shape = segment.ravel().view(_DECISION_DTYPE), segment.shape
        inputs = segment["inputs"].T.astype(np.float32, order="C")
        sign = segment["sign"].astype(np.float32)
        gates = segment["gate"].astype(np.intp)
        map_cells = segment["row"].astype(np.int32)
        per_text_gates = np.add(
            gates, gate_offsets[: len(gates)], None if learn else gates
        )

        weighted = (
            (weights + adjustments)
            .reshape(len(CONTEXT_ORDERS), -1)
            .take(per_text_gates, 1, mode="wrap")
        )
        weighted *= inputs
        log_odds = np.add.reduce(weighted)
        # Free these early so that their memory is reused while still in the CPU cache.
        del segment, per_text_gates, weighted
        log_odds /= _LOG_ODDS_SCALE
        log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS, out=log_odds)
        map_cells += (log_odds + _MAP_STEPS / 2).astype(np.int32)
        if not learn:
            map_cells = (map_cells.reshape(shape) + map_offsets).ravel()
        map_cells = map_cells.astype(np.intp)
        log_odds += corrections.take(map_cells, mode="wrap")

        log_odds *= sign
        inverse_prob = np.exp(np.negative(log_odds, log_odds), log_odds)
        # Padding decisions have a sign of zero, so they add no loss.
        inverse_prob += np.abs(sign) if any_text_ends else 1
        nats[active_texts] += np.add.reduce(np.log(inverse_prob).reshape(shape), axis=1)
        error = np.subtract(
            sign, np.divide(sign, inverse_prob, inverse_prob), inverse_prob
        )

        gradients = np.einsum(
            "ptd,td->pt", inputs.reshape(-1, *shape), error.reshape(shape)
        )
        gradients /= _LOG_ODDS_SCALE
        adjustments[..., 0] += _TEXT_LEARNING_RATE * gradients.clip(
            -_MAX_GRADIENT, _MAX_GRADIENT
        )
        gate_counts = np.bincount(gates, minlength=weights[0].size)
        if any_text_ends:
            gate_counts[::_NUM_GATES] -= pad_lengths.sum() if learn else pad_lengths
        inputs *= error
        weight_updates = _sums_by_gate(inputs, gates, len(gate_counts))
        weight_updates *= gate_rates.take(gate_counts, mode="wrap")
        weights += weight_updates.reshape(weights.shape)
        if learn:
            error *= rates.take(np.bincount(map_cells), mode="wrap").take(
                map_cells, mode="wrap"
            )
        else:
            # A single text's segment is too short to overshoot, so its update needs no damping.
            error *= _SHARED_LEARNING_RATE
        np.add.at(corrections, map_cells, error.view(np.float32))
        del inputs, sign, gates, map_cells

        if any_text_ends:
            is_active = sizes > offset + _SEGMENT_SIZE
            active_texts = active_texts[is_active]
            starts = starts[is_active]
            sizes = sizes[is_active]
            map_offsets = map_offsets[is_active]
            adjustments = adjustments.compress(is_active, 1)
            min_size = sizes.min(initial=ends[-1])
            weights = weights if learn else weights.compress(is_active, 1)
    return nats / np.log(2)


def _sums_by_gate(values: np.ndarray, gates: np.ndarray, num_gates: int) -> np.ndarray:
    """Sum each row of ``values`` by gate, using complex numbers to process two rows per pass."""
    half = len(values) // 2
    sums = np.zeros((half, num_gates), np.complex128)
    row_pair = np.empty(len(gates), np.complex128)
    for row in range(half):
        row_pair.real, row_pair.imag = values[row], values[half + row]
        np.add.at(sums[row], gates, row_pair)
    return np.concatenate([sums.real, sums.imag])


def _damped_learning_rates(decision_counts: np.ndarray) -> np.ndarray:
    """Return learning rates damped by the number of decisions that share a cell."""
    return 8 * _SHARED_LEARNING_RATE / (decision_counts + 8.0)
