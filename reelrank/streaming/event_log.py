"""Exactly-once event ingestion that handles late and out-of-order duplicates.

A watermark could only bound the deduplication state by dropping late events. The state is stored on
disk instead, partitioned by arrival time. All duplicates of an event share the same
``received_ts``, so a batch is only checked against the periods it covers.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat, lit

from reelrank.operators.merging import rebalance_by_partition
from reelrank.storage.saved_table import BatchId, VersionedTable
from reelrank.streaming.feed import partition_start, time_partition

# Once this many single-batch partitions exist, they are compacted into one partition per period.
MAX_BATCH_PARTS = 16
_MERGED = "merged"


class EventLog:
    """An append-only table of deduplicated events, with ``transform`` applied before writing.

    ``transform`` must preserve ``event_id`` and ``received_ts``. Partitions are named
    ``<period>-<batch>`` or ``<period>-merged``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        transform: Callable[[DataFrame], DataFrame] = lambda events: events,
    ):
        self._table = VersionedTable(spark, path)
        self._as_rows = transform

    def append(self, raw_events: DataFrame, batch: BatchId) -> None:
        """Deduplicate and append new events. Do nothing if ``batch`` is already committed."""
        if self._table.has(batch):
            return
        period = time_partition("received_ts")
        events = raw_events.distinct()
        if self._table.exists():
            self._compact()
            affected_periods = raw_events.agg(collect_set(period)).first()[0]
            events = events.join(
                self._table.read(self._parts_of(affected_periods)),
                "event_id",
                "left_anti",
            )
        part = concat(period, lit(f"-{batch.number}"))
        self._table.put(
            rebalance_by_partition(self._as_rows(events), period), part, batch
        )

    def read(self, batch: BatchId | None = None) -> DataFrame:
        """Read all rows, or only those added by ``batch``, which must be the latest batch."""
        if batch is None:
            return self._table.read()
        suffix = f"-{batch.number}"
        return self._table.read(
            part for part in self._table.parts() if part.endswith(suffix)
        )

    def received_since(self, start: int) -> DataFrame:
        """Read the rows with ``received_ts >= start``, pruning earlier partitions."""
        parts = [
            part
            for part in self._table.parts()
            if int(_partition_period(part)) >= partition_start(start)
        ]
        return self._table.read(parts).filter(col("received_ts") >= start)

    def _parts_of(self, periods: Collection[str]) -> list[str]:
        return [
            part for part in self._table.parts() if _partition_period(part) in periods
        ]

    def _compact(self) -> None:
        uncompacted = [
            part for part in self._table.parts() if not part.endswith(_MERGED)
        ]
        if len(uncompacted) >= MAX_BATCH_PARTS:
            parts = self._parts_of(set(map(_partition_period, uncompacted)))
            period = time_partition("received_ts")
            compacted = rebalance_by_partition(self._table.read(parts), period)
            self._table.put(
                compacted, concat(period, lit(f"-{_MERGED}")), instead_of=parts
            )


def _partition_period(part: str) -> str:
    return part.rpartition("-")[0]
