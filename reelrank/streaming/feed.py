"""Live feed reader, plus the base class and helpers shared by all streaming jobs.

An event may be redelivered at any time, always with its original ``received_ts``. Its event time,
``ts``, comes from the user's device and may be days old. Files may arrive in any order: no job
drops an event because its file is late, and no result depends on micro-batch boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.calendar import HOUR, floor_to_period
from reelrank.sources.tables import SCHEMAS
from reelrank.storage.saved_table import BatchId, VersionedTable
from reelrank.storage.scratch import short_lived_scratch

# An event is on time if it arrives at most this many seconds after its event time.
MAX_DELAY = 2 * HOUR
MAX_BATCH_BYTES = 1 << 30
_PARTITION_SECONDS = 6 * HOUR


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of ``table_name``.

    A backlog is processed ``max_batch_bytes`` at a time, which also limits how many rows a hot key
    can send to a single task.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(str(input_dir))


def arrival_delay() -> Column:
    """Return seconds from event time to first arrival; negative if the device clock is ahead."""
    return col("received_ts") - col("ts")


def time_partition(epoch_col: str) -> Column:
    """Derive a partition key from epoch seconds, so a live batch spans one or two partitions."""
    return floor_to_period(epoch_col, _PARTITION_SECONDS).cast("string")


def partition_start(ts: int) -> int:
    """Return the start of the :func:`time_partition` that contains ``ts``."""
    return ts - ts % _PARTITION_SECONDS


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``folder``.

    Output is written to the versioned table ``<folder>/published``. A new instance with the same
    folder resumes where the previous one stopped.
    """

    input_table = "rating_feed"
    input_columns = ("*",)

    def __init__(self, movies: DataFrame, folder: str):
        self.spark = movies.sparkSession
        self.movies = movies
        self.folder = str(folder)
        self._published = VersionedTable(self.spark, f"{self.folder}/published")

    def start(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start a streaming query that processes new input every ``interval``."""
        return self._start(stream, processingTime=interval)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        self._start(stream, availableNow=True).awaitTermination()

    def result(self) -> DataFrame:
        """Return the output published so far."""
        return self._published.read()

    def _prepare(self) -> None:
        """Initialise the job's state, unless a previous run already has."""

    @abstractmethod
    def _take(self, batch_df: DataFrame, batch: BatchId) -> None:
        """Process one micro-batch. The last batch is replayed after a crash."""

    def _start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch():
                self._take(batch_df, BatchId("stream", batch_id))

        with short_lived_scratch():
            self._prepare()
        writer = stream.select(*self.input_columns).writeStream.foreachBatch(
            process_batch
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/progress"
        )
