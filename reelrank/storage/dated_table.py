"""Year-partitioned log tables that support efficient date-range reads."""

from __future__ import annotations

from datetime import date, timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year, zeroifnull

from reelrank.functions.calendar import UTC, event_date
from reelrank.operators.periods import filter_date_range
from reelrank.operators.sizes import (
    estimate_size_bytes,
    advisory_partition_bytes,
    max_partition_bytes,
)
from reelrank.session import overriding, shuffle_partitions
from reelrank.storage.saved_table import BatchId, VersionedTable

# Rows take far more space during a sort than on disk. Keep row groups, and therefore the input
# splits of downstream tasks, small enough to sort in memory.
_SPLIT_BYTES = 16 << 20
# Highly compressed files fit many more rows into a split, so cap the row count as well.
_ROWS_PER_SORT = 1_000_000


def in_time_order(rows: DataFrame) -> DataFrame:
    """Sort log rows by timestamp. The ID keys prevent skew when many rows share a timestamp."""
    sort_keys = "ts", "user_id", "movie_id"
    # Unlike ``orderBy``, this range partitioning is preserved when a join follows.
    return rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


class YearPartitionedTable(VersionedTable):
    """A versioned table partitioned by the UTC year of ``ts``, with undated rows in partition 0.

    Partition pruning skips the files of other years. Each file is sorted by timestamp, so Parquet
    statistics let readers skip pages outside the requested dates. Sorting the input with
    :func:`in_time_order` clusters the matching pages into a few files.
    """

    # Titles repeat on every row but exceed Parquet's dictionary size limit, so use a strong codec.
    _parquet_options: ClassVar[dict[str, str]] = {
        "compression": "zstd",
        "parquet.block.size": str(_SPLIT_BYTES),
        "parquet.block.row.count.limit": str(_ROWS_PER_SORT // 4),
    }

    def save(
        self,
        rows: DataFrame,
        batch: BatchId | None = None,
        source: DataFrame | None = None,
        row_count: int | None = None,
    ) -> YearPartitionedTable:
        """Overwrite the table with ``rows``.

        ``source`` is the log that ``rows`` is derived from and is used to size the tasks. Also pass
        ``row_count`` if ``rows`` has more rows than ``source``.
        """
        with overriding(
            rows.sparkSession,
            _in_memory_sort_settings(rows.sparkSession, source, row_count),
        ):
            self.replace(rows, zeroifnull(year(event_date("ts"))), batch, sort_by="ts")
        return self

    def between(self, first: date, last: date, zone: str = UTC) -> DataFrame:
        """Return the rows dated from ``first`` to ``last`` inclusive, in time zone ``zone``."""
        years = range(
            (first - timedelta(days=1)).year, (last + timedelta(days=1)).year + 1
        )
        return filter_date_range(self.read(map(str, years)), first, last, zone)


def _in_memory_sort_settings(
    spark: SparkSession, source: DataFrame | None, row_count: int | None
) -> dict[str, str]:
    """Return Spark settings that size input splits and shuffle partitions for in-memory sorts."""
    split_bytes = min(_SPLIT_BYTES, max_partition_bytes(spark))
    advisory_bytes = min(_SPLIT_BYTES, advisory_partition_bytes(spark))
    num_partitions = shuffle_partitions(spark)
    if (
        source is not None
        and (num_tasks := (row_count or source.count()) // _ROWS_PER_SORT + 1) > 1
    ):
        split_bytes = min(split_bytes, estimate_size_bytes(source) // num_tasks + 1)
        num_partitions = max(num_partitions, num_tasks)
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        # Spark's default file open cost would create one task per small file.
        "spark.sql.files.openCostInBytes": str(split_bytes // 64),
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_bytes),
    }
