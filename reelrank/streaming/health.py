"""Live feed monitoring for duplicate, late, early and invalid events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from reelrank.functions.calendar import HOUR, floor_to_period
from reelrank.storage.saved_table import BatchId
from reelrank.streaming.event_log import EventLog
from reelrank.streaming.feed import MAX_DELAY, StreamJob, arrival_delay

_COUNT_COLUMNS = (
    "delivery_count",
    "event_count",
    "late_count",
    "early_count",
    "no_time_count",
    "unknown_count",
)


class FeedHealth(StreamJob):
    """Publishes ``hour_start``, six counts and ``max_delay``, grouped by hour of first arrival.

    ``delivery_count`` includes duplicates, however late they arrive, while the other counts use
    deduplicated events. Each batch is merged into the published table, which has one row per
    hour.
    """

    def __init__(self, movies: DataFrame, folder: str):
        super().__init__(movies, folder)
        self._events = EventLog(self.spark, f"{self.folder}/events")

    def _take(self, batch_df: DataFrame, batch: BatchId) -> None:
        if self._published.has(batch):
            return
        batch_df = batch_df.withColumn(
            "hour_start", floor_to_period("received_ts", HOUR)
        )
        self._events.append(batch_df, batch)
        counts = (
            batch_df.groupBy("hour_start")
            .agg(count("*").alias("delivery_count"))
            .unionByName(
                self._event_counts(self._events.read(batch)), allowMissingColumns=True
            )
        )
        if self._published.exists():
            counts = counts.unionByName(self._published.read())
        totals = counts.groupBy("hour_start").agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS],
            F.max("max_delay").alias("max_delay"),
        )
        self._published.replace(totals, batch=batch)

    def _event_counts(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate counts by hour and movie to avoid skew in the catalogue join."""
        return (
            events.groupBy("hour_start", "movie_id")
            .agg(
                count("*").alias("event_count"),
                count_if(arrival_delay() > MAX_DELAY).alias("late_count"),
                count_if(arrival_delay() < 0).alias("early_count"),
                count_if(col("ts").isNull()).alias("no_time_count"),
                F.max(arrival_delay()).alias("max_delay"),
            )
            .join(
                self.movies.select("movie_id", lit(True).alias("known")),
                "movie_id",
                "left",
            )
            .withColumn(
                "unknown_count", when(col("known").isNull(), col("event_count"))
            )
            .drop("movie_id", "known")
        )
