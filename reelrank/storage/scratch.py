"""Materialized intermediate results that survive executor loss.

Results are stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reelrank.session import overriding
from reelrank.storage.paths import ManagedPath, StoragePath

# Makes Spark delete a job's shuffle files as soon as the job finishes.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_temp_paths: ContextVar[list[ManagedPath] | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions may leave it unconfigured."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = (
            configured_dir
            or _create_temp_folder(spark, tempfile.gettempdir(), "reelrank").path
        )
        sc.setCheckpointDir(folder)
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    folder = _create_temp_folder(spark, get_shared_folder(spark), prefix)
    if (temp_paths := _scoped_temp_paths.get()) is not None:
        temp_paths.append(folder)
    return folder.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch directories and checkpoints created in this context when it exits."""
    temp_paths: list[ManagedPath] = []
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for folder in temp_paths:
            folder.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files from writes in this context without waiting for garbage collection."""
    with overriding(spark, SHUFFLE_CLEANUP_SETTINGS):
        yield


def _create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> ManagedPath:
    folder = StoragePath(spark, parent).new_folder(prefix)
    folder.remove_on_exit()
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage."""
    if _scoped_temp_paths.get() is not None:
        # Spark has no API for deleting a checkpoint, so use a scratch table instead.
        return materialize(rows)
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and compute the global aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *[expr.alias(name) for name, expr in metrics.items()]
    )
    return checkpoint(observed), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This costs slightly more than a checkpoint, but later scans benefit from column pruning, and
    Spark has accurate size statistics when choosing a join strategy.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def saved_in_parts(rows: DataFrame, partition_col: str) -> Iterator[DataFrame]:
    """Yield ``rows`` as a scratch table, deleted on exit, with pruning on ``partition_col``."""
    spark = rows.sparkSession
    folder = _create_temp_folder(spark, get_shared_folder(spark), "parts")
    try:
        rows.write.parquet(f"{folder.path}/rows", partitionBy=partition_col)
        yield spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    finally:
        folder.remove()


def materialize_local(rows: DataFrame, max_rows: int) -> DataFrame:
    """Collect a small result, such as a top-k, to the driver and embed it in downstream plans."""
    arrow_table = rows.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(f"expected a list of at most {max_rows} rows")
    return rows.sparkSession.createDataFrame(arrow_table, rows.schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can eliminate from downstream plans."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind ``rows`` to ``spark`` so that downstream queries use that session's configuration."""
    return empty_table(spark, rows.schema).union(rows)
