"""Interleave sources according to target weights using Pfair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks, and the mixture is a sequence of slots with one block
each. Block ``j`` (zero-based) of a source with weight ``w`` is released at slot ``floor(j / w)``
and due before slot ``ceil((j + 1) / w)``. Earliest-deadline-first scheduling meets every deadline,
so after any number of slots ``t``, each source is less than one block from its target ``w * t``.
Training can therefore stop at any point and still have seen the target mixture.

With integer weights, the schedule repeats with a period equal to their sum. One period is
precomputed and broadcast, and each document's slot is derived from it arithmetically.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from reelrank.llm.frames import unpack_rows
from reelrank.operators.ranking import exclusive_running_sum
from reelrank.session import shuffle_partitions
from reelrank.storage.scratch import empty_table

BLOCK_SIZE = 4
# Weights that need a longer period are rounded. This limits the size of the broadcast table.
MAX_PERIOD = 1 << 18
MAX_SOURCES = 1 << 16

SourceWeights = Mapping[str | None, float]


def mix_sources(
    documents: DataFrame,
    weights: SourceWeights,
    slots: int | Mapping[str | None, int] | None = None,
    block_size: int = BLOCK_SIZE,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each row of ``documents`` a position in a weighted mixture of the ``source`` values.

    A block holds ``block_size`` documents, or that many units of ``size`` (e.g. a token count) if
    given. A document then belongs to the block in which it starts, and sizes that are null or below
    1 count as 1. Adds ``target_weight``, ``slot``, ``position`` (the sort key for training order)
    and ``in_mix``, which flags the first ``slots`` slots. By default, the mixture ends as soon as
    any source is exhausted. In a longer mixture, exhausted sources leave their slots empty.
    ``slots`` may also map each source to a number of blocks to include, regardless of their slots.

    Use the key ``None`` for the null source. Rows from unweighted sources get a null slot and are
    not in the mixture. Ids and texts only seed the shuffle, so null, empty or long values are fine.
    Duplicate rows get distinct positions, and other columns pass through.
    """
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    spark = documents.sparkSession
    quotas = compute_slot_quotas(weights)
    period = max(sum(quotas.values()), 1)
    schedule = build_pfair_schedule(list(quotas.values()))
    if slots is None:
        block_counts = count_source_blocks(documents, block_size, size)
        period_counts = [
            divmod(block_counts.get(source, 0), quota)
            for source, quota in quotas.items()
        ]
        first_empty_slots = (
            full_periods * period + source_slots[remainder]
            for (full_periods, remainder), source_slots in zip(
                period_counts, schedule, strict=True
            )
        )
        slots = min(first_empty_slots, default=0)
    if isinstance(slots, Mapping):
        budgets, in_mix = slots, col("block") < col("budget")
    else:
        budgets, in_mix = {}, col("slot") < slots

    sources_df = _broadcast_table(
        spark,
        "name STRING, lane LONG, quota LONG, budget LONG",
        [
            (name, source_id, quotas[name], budgets.get(name, 0))
            for source_id, name in enumerate(quotas)
        ],
    )
    schedule_df = _broadcast_table(
        spark,
        "lane LONG, turn LONG, first_slot LONG",
        [
            (source_id, *entry)
            for source_id, source_slots in enumerate(schedule)
            for entry in enumerate(source_slots)
        ],
    )
    packed_df = documents.select(
        struct("*").alias("row"),
        col("source").cast("string").alias("source"),
        _size(size).alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    ).join(sources_df, col("source").eqNullSafe(col("name")), "left")
    assigned_df = (
        _with_offsets(packed_df.fillna({"lane": -1}))
        .withColumn("block", expr(f"offset div {block_size}"))
        .withColumn("turn", col("block") % col("quota"))
        .join(schedule_df, ["lane", "turn"], "left")
        .withColumn("slot", expr("block div quota") * period + col("first_slot"))
    )
    return unpack_rows(
        assigned_df,
        target_weight=zeroifnull("quota") / period,
        slot=col("slot"),
        position=col("slot") * block_size + col("offset") % block_size,
        in_mix=coalesce(in_mix, lit(False)),
    )


def mix_with_capped_weights(documents: DataFrame, cap_factor: float = 1.0) -> DataFrame:
    """Run :func:`mix_sources` with capped weights so that large sources do not dominate.

    Each source is weighted by its size, capped at ``cap_factor`` times the mean source size. The
    mixture is as long as the cap allows, so smaller sources are included in full. If the weights
    have to be rounded to fit a period, blocks may be reordered but none are dropped.
    """
    block_counts = count_source_blocks(documents)
    cap = math.ceil(cap_factor * sum(block_counts.values()) / max(len(block_counts), 1))
    weights = {source: min(count, cap) for source, count in block_counts.items()}
    return mix_sources(documents, weights, slots=weights)


def count_source_blocks(
    documents: DataFrame, block_size: int = BLOCK_SIZE, size: Column | None = None
) -> dict[str | None, int]:
    """Return the number of blocks per source, including any partial final block."""
    totals = documents.groupBy(col("source").cast("string")).agg(F.sum(_size(size)))
    totals = totals.limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return {source: -(-total // block_size) for source, total in totals}


def compute_slot_quotas(weights: SourceWeights) -> dict[str | None, int]:
    """Return the slots per period for each source with a non-zero weight, sorted by name."""
    if len(weights) > MAX_SOURCES or not all(
        0 <= value < math.inf for value in weights.values()
    ):
        raise ValueError(f"need at most {MAX_SOURCES} weights, finite and not negative")
    names = sorted(
        (name for name in weights if weights[name]), key=lambda x: (x is None, x)
    )
    exact_weights = [Fraction(str(weights[name])) for name in names]
    total = sum(exact_weights)
    period = 1
    for weight in exact_weights:
        period = math.lcm(period, (weight / total).denominator)
        if period > MAX_PERIOD:
            period = MAX_PERIOD
            break
    quotas = (max(round(weight / total * period), 1) for weight in exact_weights)
    return dict(zip(names, quotas, strict=True))


def build_pfair_schedule(quotas: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period, scheduling released blocks by earliest deadline."""
    period = sum(quotas)
    schedule: list[list[int]] = [[] for _ in quotas]
    release_queue = [(0, source_id) for source_id in range(len(quotas))]
    ready_queue = []
    for slot in range(period):
        while release_queue and release_queue[0][0] <= slot:
            _, source_id = heapq.heappop(release_queue)
            deadline = -(-(len(schedule[source_id]) + 1) * period // quotas[source_id])
            heapq.heappush(ready_queue, (deadline, source_id))
        _, source_id = heapq.heappop(ready_queue)
        schedule[source_id].append(slot)
        heapq.heappush(
            release_queue,
            (len(schedule[source_id]) * period // quotas[source_id], source_id),
        )
    return schedule


def _broadcast_table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    if not rows:
        return empty_table(spark, struct_type)
    arrow_table = pa.table(
        [list(column) for column in zip(*rows, strict=True)], struct_type.names
    )
    return broadcast(spark.createDataFrame(arrow_table, struct_type))


def _size(size: Column | None) -> Column:
    return lit(1) if size is None else greatest(size.cast("long"), lit(1))


def _with_offsets(df: DataFrame) -> DataFrame:
    """Add ``offset``, the exclusive running sum of ``size`` per source, in ``draw`` hash order.

    The hash's leading bits partition each source into even ranges, so no task sorts a whole source.
    """
    range_bits = (4 * shuffle_partitions(df.sparkSession)).bit_length()
    df = df.withColumn("range", shiftright("draw", 64 - range_bits))
    range_totals = df.groupBy("lane", "range").agg(F.sum("size").alias("total"))
    range_offsets = range_totals.select(
        "lane",
        "range",
        exclusive_running_sum("total", "range", ["lane"]).alias("before"),
    )
    tie_breaker = xxhash64(col("row").cast("string"))
    preceding_window = (
        Window.partitionBy("lane", "range")
        .orderBy("draw", tie_breaker)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.join(range_offsets, ["lane", "range"]).withColumn(
        "offset", col("before") + zeroifnull(F.sum("size").over(preceding_window))
    )
