"""Incremental upserts into persisted keyed tables; cost scales with batch size, not table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, struct

from reelrank.storage.saved_table import DEFAULT_PARTITION, BatchId, VersionedTable
from reelrank.storage.scratch import checkpoint_with_metrics

MAX_LAYERS = 16


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, using map-side partial aggregation."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def rebalance_by_partition(df: DataFrame, partition_col: Column) -> DataFrame:
    """Cluster rows by ``partition_col`` to write fewer files; Spark splits oversized partitions."""
    return (
        df.withColumn("_cluster", partition_col)
        .hint("rebalance", "_cluster")
        .drop("_cluster")
    )


def merge_into_partitions(
    table: VersionedTable,
    changes: DataFrame,
    partition_col: Column,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    batch_id: BatchId | None = None,
) -> list[str]:
    """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing rows, changes)``.

    This suits time-partitioned tables, where a batch affects few partitions. Returns the names of
    those partitions. ``batch_id`` is recorded even if the batch changes nothing.
    """
    changes, metrics = checkpoint_with_metrics(
        changes, parts=collect_set(partition_col)
    )
    affected_partitions = metrics["parts"]
    if not table.exists():
        table.replace(
            rebalance_by_partition(changes, partition_col), partition_col, batch_id
        )
    elif affected_partitions or batch_id:
        table.put(
            rebalance_by_partition(
                merge_fn(table.read(affected_partitions), changes), partition_col
            ),
            partition_col,
            batch_id,
        )
    return affected_partitions


class LayeredTable:
    """A merge-on-read table with one row per key, for batches whose keys span the whole table.

    Rewriting the affected files would rewrite the whole table for every batch. Instead, each batch
    is written as a delta layer on top of the base and merged at read time. Once ``max_layers``
    layers exist, the next batch compacts the table into a new base.

    ``reduce_fn`` reduces any rows to one per key. It must not depend on their order or grouping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        max_layers: int = MAX_LAYERS,
    ):
        self.table = VersionedTable(spark, path)
        self._keys = list(keys)
        self._fold = reduce_fn
        self._max_layers = max_layers

    def start(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` if it does not already exist."""
        if not self.table.exists():
            self.table.replace(self._fold(df))

    def merge(self, df: DataFrame, batch_id: BatchId) -> None:
        """Upsert a batch idempotently, skipping it if ``batch_id`` is already committed."""
        if self.table.has(batch_id):
            return
        if len(self._layers()) < self._max_layers:
            self.table.put(self._fold(df), f"layer-{self.table.version()}", batch_id)
        else:
            self.table.replace(
                self._fold(self.table.read().unionByName(df)), batch=batch_id
            )

    def read(self) -> DataFrame:
        """Return the current rows. Base rows whose key is in no delta layer bypass the merge."""
        base = self.table.read([DEFAULT_PARTITION])
        if not self._layers():
            return base
        changes = self.table.read(self._layers())
        matched = base.join(changes, self._keys, "left_semi")
        unmatched = base.join(changes, self._keys, "left_anti")
        return self._fold(matched.unionByName(changes)).unionByName(unmatched)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``."""
        distinct_keys = keys_df.select(*self._keys).distinct()
        return self._fold(
            self.table.read().join(distinct_keys, self._keys, "left_semi")
        )

    def _layers(self) -> list[str]:
        return [name for name in self.table.parts() if name != DEFAULT_PARTITION]
