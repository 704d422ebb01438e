"""Deterministic random ordering for tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from reelrank.operators.ranking import exclusive_running_sum
from reelrank.session import shuffle_partitions

COPIES_PER_TASK = 10_000


def shuffle_rows(
    df: DataFrame, seed: int, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Assign each row a random zero-based ``slot`` that depends only on the data and the seed.

    Rows are ordered by a hash of their values. The hash is uniform, so its high bits split that
    order into balanced buckets without sampling. A slot is the row's position in its bucket plus
    the row count of all earlier buckets.
    """
    bucket_bits = (16 * shuffle_partitions(df.sparkSession)).bit_length()
    hashed = (
        _number_duplicates(df, copies_per_task)
        .withColumn("_draw", xxhash64(lit(seed), "_copy", *df.columns))
        .withColumn("_bucket", shiftright("_draw", 64 - bucket_bits))
    )
    sizes = hashed.groupBy("_bucket").agg(count("*").alias("_size"))
    offsets = sizes.select(
        "_bucket", exclusive_running_sum("_size", "_bucket").alias("_offset")
    )
    bucket_window = Window.partitionBy("_bucket").orderBy("_draw", "_copy", *df.columns)
    return (
        hashed.withColumn("_position", row_number().over(bucket_window) - 1)
        .join(broadcast(offsets), "_bucket")
        .select((col("_offset") + col("_position")).alias("slot"), *df.columns)
    )


def _number_duplicates(df: DataFrame, copies_per_task: int) -> DataFrame:
    """Add a ``_copy`` index so that duplicate rows hash independently.

    To avoid skew, duplicates are aggregated to a count and large counts are exploded across tasks.
    """
    counts = df.groupBy(*df.columns).agg((count("*") - 1).alias("_last"))
    small_groups = counts.filter(col("_last") < copies_per_task).withColumn(
        "_first", lit(0)
    )
    large_groups = (
        counts.filter(col("_last") >= copies_per_task)
        .withColumn("_first", explode(sequence(lit(0), "_last", lit(copies_per_task))))
        .withColumn("_last", least("_last", col("_first") + (copies_per_task - 1)))
        .repartition(shuffle_partitions(df.sparkSession), "_first", *df.columns)
    )
    copy_index = explode(sequence("_first", "_last")).alias("_copy")
    return small_groups.unionByName(large_groups).select(*df.columns, copy_index)
