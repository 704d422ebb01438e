"""Broadcast and partition sizing helpers. They use optimiser statistics and trigger no job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import shuffle_partitions

_BYTES_PER_PARTITION = 16 << 20
_ROWS_PER_TASK = 2_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate: near the disk size for scans, much higher for joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def max_partition_bytes(spark: SparkSession) -> int:
    """``spark.sql.files.maxPartitionBytes`` in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def advisory_partition_bytes(spark: SparkSession) -> int:
    """Return ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)


def estimate_partitions(df: DataFrame, row_count: int | None = None) -> int:
    """Estimate a partition count for ``df`` where adaptive query execution cannot choose one.

    The count starts at one per core and grows with the table, capped at the session's number of
    shuffle partitions. A known ``row_count`` replaces the size estimate, which joins inflate.
    """
    spark = df.sparkSession
    size_bytes = (
        estimate_size_bytes(df)
        if row_count is None
        else row_count * len(df.columns) * 8
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_PARTITION
    )
    return min(num_partitions, shuffle_partitions(spark))


def estimate_in_memory_partitions(df: DataFrame, row_count: int) -> int:
    """Like :func:`estimate_partitions`, but uncapped, for tasks that hold their rows in memory."""
    return max(estimate_partitions(df, 0), row_count // _ROWS_PER_TASK + 1)
