"""Versioned Parquet tables with atomic commits.

Spark's ``overwrite`` mode deletes a table before writing the new one, so a failed job, or a job
that reads the table it overwrites, loses data. Here each write goes to a new directory and is then
committed by a numbered JSON manifest that lists the table's current directories::

    <table>/versions/0000000003.json
    <table>/data/rows-<random>/[_part=<name>/]*.parquet

A table supports a single writer at a time and any number of concurrent readers.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.storage.paths import ManagedPath, StoragePath
from reelrank.storage.scratch import empty_table

DEFAULT_PARTITION = "whole"
# A writer retains superseded files for this many commits so that slow readers can finish.
KEPT_VERSIONS = 20
_PARTITION_COLUMN = "_part"
_FOLDER_LABEL = "rows"

log = logging.getLogger(__name__)


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically within a source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    parts: dict[str, str] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A table stored at ``path`` whose named partitions can be overwritten independently."""

    _parquet_options: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._versions = StoragePath(spark, f"{path}/versions")
        self._data = StoragePath(spark, f"{path}/data")
        self._last_used: dict[ManagedPath, int] = {}

    def version(self) -> int:
        """Return the number of commits so far. Incomplete writes are not counted."""
        return self._current().number

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def parts(self) -> list[str]:
        """Return the partition names of the current version."""
        return list(self._current().parts)

    def last_batch(self, source: str) -> int | None:
        """Return the last batch number committed from ``source``, if any."""
        return self._current().batches.get(source)

    def has(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has already been committed."""
        last_committed = self.last_batch(batch.source)
        return last_committed is not None and last_committed >= batch.number

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the partitions in ``parts``."""
        current = self._current()
        if current.schema is None:
            raise FileNotFoundError(f"no table has been saved at {self.path}")
        schema = StructType.fromJson(current.schema)
        names = (
            current.parts.keys() if parts is None else current.parts.keys() & set(parts)
        )
        if not names:
            return empty_table(self.spark, schema)
        paths = [f"{self._data.path}/{current.parts[name]}" for name in sorted(names)]
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        part: str | Column = DEFAULT_PARTITION,
        batch: BatchId | None = None,
        sort_by: str | None = None,
    ) -> VersionedTable:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        ``part`` is either a single partition name or a partition expression whose values contain
        only letters, digits and dashes. With an expression, ``sort_by`` sorts each file by one
        column.
        """
        current = self._current()
        self._commit(current, df.schema, self._write(df, part, sort_by), batch)
        return self

    def put(
        self,
        df: DataFrame,
        part: str | Column,
        batch: BatchId | None = None,
        instead_of: Iterable[str] = (),
    ) -> VersionedTable:
        """Add or overwrite the partitions in ``df``. Keep all others not in ``instead_of``."""
        current = self._current()
        dropped = set(instead_of)
        retained = {
            name: folder
            for name, folder in current.parts.items()
            if name not in dropped
        }
        self._commit(current, df.schema, retained | self._write(df, part), batch)
        return self

    def unused_folders(self, retained_versions: int = 1) -> list[str]:
        """List the data directories not referenced by the latest ``retained_versions`` versions.

        A writer only cleans up its own files, so the table's owner must delete those left by
        earlier runs. The result is only valid while there are no writes to the table.
        """
        if retained_versions < 1 or not self.exists():
            raise ValueError(
                f"at least one version of a table at {self.path} must be kept"
            )
        versions = self._latest(retained_versions)
        referenced = {
            path.partition("/")[0]
            for version in versions
            for path in version.parts.values()
        }
        data_folders = [
            name
            for name in self._data.entries()
            if name.startswith(f"{_FOLDER_LABEL}-")
        ]
        return [
            f"{self._data.path}/{name}"
            for name in data_folders
            if name not in referenced
        ]

    def _current(self) -> _Version:
        return next(iter(self._latest(1)), _Version())

    def _latest(self, count: int) -> list[_Version]:
        names = [name for name in self._versions.entries() if name.endswith(".json")]
        return [
            _Version(**json.loads(self._versions.read_file(name)))
            for name in names[-count:]
        ]

    def _write(
        self, df: DataFrame, part: str | Column, sort_by: str | None = None
    ) -> dict[str, str]:
        """Write to a new directory and return each partition's path relative to ``data/``."""
        folder = self._data.new_folder(_FOLDER_LABEL)
        self._last_used[folder] = 0
        if isinstance(part, str):
            df.write.options(**self._parquet_options).parquet(
                folder.path, mode="append"
            )
            return {part: folder.name}
        partitioned = df.withColumn(_PARTITION_COLUMN, part)
        if sort_by:
            partitioned = partitioned.sortWithinPartitions(_PARTITION_COLUMN, sort_by)
        writer = partitioned.write.options(**self._parquet_options)
        writer.parquet(folder.path, mode="append", partitionBy=_PARTITION_COLUMN)
        prefix = f"{_PARTITION_COLUMN}="
        return {
            entry.removeprefix(prefix): f"{folder.name}/{entry}"
            for entry in folder.entries()
            if entry.startswith(prefix)
        }

    def _commit(
        self,
        base: _Version,
        schema: StructType,
        parts: dict[str, str],
        batch: BatchId | None,
    ) -> None:
        batches = base.batches | ({batch.source: batch.number} if batch else {})
        version = _Version(base.number + 1, schema.jsonValue(), parts, batches)
        manifest = self._versions.new_file(
            f"{version.number:010d}.json", json.dumps(asdict(version))
        )
        log.info("Saved version %d of %s", version.number, self.path)
        self._last_used[manifest] = version.number
        self._drop_superseded(version)

    def _drop_superseded(self, version: _Version) -> None:
        """Delete paths written by this instance that no retained version references."""
        referenced = {path.partition("/")[0] for path in version.parts.values()}
        for managed_path, last_used in list(self._last_used.items()):
            if managed_path.name in referenced:
                self._last_used[managed_path] = version.number
            elif version.number - last_used > KEPT_VERSIONS:
                managed_path.remove()
                del self._last_used[managed_path]
