"""Windowed hot lists over the live feed, republished whenever new events change them.

Only on-time events are counted. Lateness is determined from an event's ``ts`` and ``received_ts``
rather than a watermark, so a late-arriving file still updates the windows it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, lit, sequence

from reelrank.functions.calendar import HOUR, floor_to_period
from reelrank.operators.aggregates import activity_aggs
from reelrank.operators.merging import rebalance_by_partition, merge_into_partitions
from reelrank.plans.recall.hot import build_hot_lists
from reelrank.storage.saved_table import BatchId, VersionedTable
from reelrank.streaming.event_log import EventLog
from reelrank.streaming.feed import MAX_DELAY, StreamJob, arrival_delay, time_partition


class HourlyHotLists(StreamJob):
    """Publishes a hot list per hourly tumbling window: ``hour_start, movie_id, place, hot_score``.

    Activity per movie and window is stored in a time-partitioned table. New events are merged in
    idempotently by batch number, and the affected partitions are re-ranked. A window is therefore
    published while it is still open.
    """

    period = "hour_start"
    slide = HOUR

    def __init__(self, movies: DataFrame, folder: str):
        super().__init__(movies, folder)
        self._events = EventLog(self.spark, f"{self.folder}/events")
        self._activity = VersionedTable(self.spark, f"{self.folder}/activity")

    def _take(self, batch_df: DataFrame, batch: BatchId) -> None:
        if self._published.has(batch):
            return
        self._events.append(
            batch_df.filter(arrival_delay().between(0, MAX_DELAY)), batch
        )
        updates = self._activity_of(self._events.read(batch))
        part = time_partition(self.period)
        if self._activity.has(batch):
            affected_partitions = updates.agg(collect_set(part)).first()[0]
        else:
            affected_partitions = merge_into_partitions(
                self._activity, updates, part, self._add, batch
            )
        matched_activity = self._activity.read(affected_partitions).join(
            self.movies, "movie_id", "left_semi"
        )
        self._published.put(
            rebalance_by_partition(
                build_hot_lists(matched_activity, self.period), part
            ),
            part,
            batch,
        )

    def _activity_of(self, events: DataFrame) -> DataFrame:
        latest_start = floor_to_period("ts", self.slide)
        window_starts = sequence(
            latest_start - HOUR + self.slide, latest_start, lit(self.slide).cast("long")
        )
        windowed_events = events.withColumn(self.period, explode(window_starts))
        return windowed_events.groupBy(self.period, "movie_id").agg(*activity_aggs())

    def _add(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates)
            .groupBy(self.period, "movie_id")
            .agg(
                F.sum("votes").alias("votes"),
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
            )
        )


class SlidingHotLists(HourlyHotLists):
    """Publishes a hot list per ``window_start`` for one-hour windows sliding every 15 minutes."""

    period = "window_start"
    slide = HOUR // 4
