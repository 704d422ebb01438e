"""Top-k selection and row numbering. Every ordering ends in a tie-breaker for determinism."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from reelrank.functions.columns import ColumnOrName, column
from reelrank.storage.scratch import checkpoint

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def ranking_order(score: ColumnOrName, tie_breaker: str = "movie_id") -> list[Column]:
    """Return the ranking sort order: score descending with nulls last, then ``tie_breaker``."""
    return [column(score).desc_nulls_last(), asc(tie_breaker)]


def number_bounded_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    rank_col: str = "place",
    first: int = 1,
) -> DataFrame:
    """Add row numbers to a small, bounded DataFrame. Use :func:`number_rows` for full tables."""
    return df.withColumn(
        rank_col, row_number().over(Window.orderBy(*order_by)) + (first - 1)
    )


def top_k(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
    first: int = 1,
) -> DataFrame:
    """Return the top ``k`` rows, ranked. Each task keeps ``k`` rows, which avoids a full sort."""
    return number_bounded_rows(
        df.orderBy(*order_by).limit(k), order_by, rank_col, first
    )


def top_k_per_group(
    df: DataFrame,
    group_by: str,
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark limits each group to ``k`` rows per task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def exclusive_running_sum(
    value: ColumnOrName, order_by: str, group_by: Sequence[str] = ()
) -> Column:
    """Sum ``value`` over the preceding rows. Meant for small inputs, such as partition totals."""
    window = (
        Window.partitionBy(*group_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    rank_col: str = "place",
    running_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add global row numbers from 1 without moving the data into a single partition.

    The rows are range-partitioned, sorted and checkpointed, which keeps partitions stable across
    task retries. A row's number is its position in its partition plus the row count of all earlier
    partitions. ``running_sums`` maps output columns to source columns to accumulate in that order.
    """
    sum_cols = dict(running_sums or {})
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_run", shiftright("_id", _POSITION_BITS))
    partition_totals = sorted_df.groupBy("_run").agg(
        count("*").alias(rank_col),
        *[F.sum(src).alias(dst) for dst, src in sum_cols.items()],
    )
    offsets = partition_totals.select(
        "_run",
        *[
            exclusive_running_sum(name, "_run").alias(name)
            for name in (rank_col, *sum_cols)
        ],
    )
    window = (
        Window.partitionBy("_run")
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.join(broadcast(offsets), "_run").select(
        *df.columns,
        (col(rank_col) + col("_id") % (1 << _POSITION_BITS) + 1).alias(rank_col),
        *[
            (col(dst) + F.sum(src).over(window)).alias(dst)
            for dst, src in sum_cols.items()
        ],
    )
