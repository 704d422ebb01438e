"""Streaming jobs for the quality-filtered weekly list and quality threshold alerts.

Both jobs aggregate the history into per-movie totals on their first run and never read it again.
Each versioned table records its last committed batch, so replaying a batch after a crash only
completes the unfinished steps.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelrank.functions.calendar import event_date, floor_to_period
from reelrank.functions.scores import MAX_BAD_PCT, exceeds_pct, is_bad, passes_quality
from reelrank.operators.aggregates import quality_count_aggs, sum_aggs
from reelrank.operators.joins import join_lookup
from reelrank.operators.merging import (
    LayeredTable,
    rebalance_by_partition,
    merge_into_partitions,
)
from reelrank.operators.periods import WEEK_DAYS, filter_days
from reelrank.operators.ranking import ranking_order, number_bounded_rows, top_k
from reelrank.operators.sequences import running_sums
from reelrank.plans.recall.weekly import WEEKLY_SIZE, latest_week, movie_weights
from reelrank.storage.saved_table import BatchId, VersionedTable
from reelrank.storage.scratch import materialize, materialize_local
from reelrank.streaming.event_log import EventLog
from reelrank.streaming.feed import StreamJob, partition_start, time_partition

# To limit skew from popular movies, events are sorted in arrival-time buckets of this many seconds.
_SLICE_SECONDS = 600


class _QualityCountsJob(StreamJob):
    """Maintains per-movie ``rating_count`` and ``bad_count`` across the history and the feed."""

    def __init__(self, history: DataFrame, movies: DataFrame, folder: str):
        super().__init__(movies, folder)
        self._history = history
        self._events = EventLog(self.spark, f"{self.folder}/events")
        self._counts = LayeredTable(
            self.spark,
            f"{self.folder}/counts",
            ["movie_id"],
            lambda df: df.groupBy("movie_id").agg(
                *sum_aggs("rating_count", "bad_count")
            ),
        )

    @abstractmethod
    def _apply(self, events: DataFrame, batch: BatchId) -> None:
        """Process a batch of new events that have already been merged into the counts."""

    def _prepare(self) -> None:
        self._counts.start(_count(self._history))

    def _take(self, batch_df: DataFrame, batch: BatchId) -> None:
        self._events.append(batch_df, batch)
        events = self._events.read(batch)
        self._counts.merge(_count(events), batch)
        self._apply(events, batch)


class LiveQualityCandidates(_QualityCountsJob):
    """Maintains the quality-filtered weekly list: ``movie_id, place, week_rating``.

    New ratings can only advance the week, so daily sums are stored from the history's latest week
    onwards, partitioned by date. The catalogue's genre weights are applied at ingestion.
    """

    def __init__(self, history: DataFrame, movies: DataFrame, folder: str):
        super().__init__(history, movies, folder)
        self._daily = VersionedTable(self.spark, f"{self.folder}/daily")
        self._weights = movie_weights(self.movies)

    def _prepare(self) -> None:
        super()._prepare()
        if not self._daily.exists():
            week = latest_week(self._history, self._weights)
            self._add_daily_sums(filter_days(self._history, week), BatchId("history"))
        if not self._published.exists():
            self._publish()

    def _apply(self, events: DataFrame, batch: BatchId) -> None:
        if not self._daily.has(batch):
            self._add_daily_sums(events, batch)
        self._publish()

    def _publish(self) -> None:
        weekly_sums = (
            self._daily.read(self._week())
            .groupBy("movie_id")
            .agg(*sum_aggs("week_rating"))
        )
        top_movies = materialize_local(
            top_k(weekly_sums, ranking_order("week_rating"), WEEKLY_SIZE), WEEKLY_SIZE
        )
        eligible = (
            self._counts.lookup(top_movies)
            .filter(passes_quality())
            .join(top_movies, "movie_id")
        )
        ranked = number_bounded_rows(eligible, ["place"]).select(
            "movie_id", "place", "week_rating"
        )
        self._published.replace(ranked)

    def _week(self) -> list[str]:
        return sorted(self._daily.parts())[-WEEK_DAYS:]

    def _add_daily_sums(self, ratings: DataFrame, batch: BatchId) -> None:
        week = self._week()
        date_col = col("rating_date")
        daily_sums = (
            ratings.groupBy(event_date("ts").alias("rating_date"), "movie_id")
            .agg(F.sum("rating").alias("stars"))
            .filter(
                date_col >= week[0] if len(week) == WEEK_DAYS else date_col.isNotNull()
            )
            .join(self._weights, "movie_id")
            .select(
                date_col,
                "movie_id",
                (col("stars") * col("weight")).alias("week_rating"),
            )
        )

        def merge_sums(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return (
                existing.unionByName(updates)
                .groupBy(date_col, "movie_id")
                .agg(*sum_aggs("week_rating"))
            )

        merge_into_partitions(
            self._daily, daily_sums, date_col.cast("string"), merge_sums, batch
        )


class QualityStatusAlerts(_QualityCountsJob):
    """Emits an alert for each event that blocks or unblocks a movie.

    A movie is blocked while over 5% of its ratings are bad. Events are ordered by arrival time,
    then by ID. Publishes ``event_id, movie_id, received_ts, blocked, rating_count, bad_count``.

    Alerts for the movies in a batch are recomputed from its earliest ``received_ts``. If files
    arrive in order, this only covers the batch. If a file is late, subsequent alerts are corrected.
    """

    def _apply(self, events: DataFrame, batch: BatchId) -> None:
        if self._published.has(batch):
            return
        start_ts = events.agg(F.min("received_ts")).first()[0]
        part = time_partition("received_ts")
        if start_ts is None or not self._published.exists():
            self._published.put(
                rebalance_by_partition(self._flips(events), part), part, batch
            )
            return
        affected_movies = materialize(events.select("movie_id").distinct())
        replay_events = join_lookup(
            self._events.received_since(start_ts), affected_movies, "movie_id"
        )
        stale_partitions = [
            name
            for name in self._published.parts()
            if int(name) >= partition_start(start_ts)
        ]
        existing = self._published.read(stale_partitions)
        is_earlier = col("received_ts") < start_ts
        alerts = (
            self._flips(replay_events)
            .unionByName(existing.filter(is_earlier))
            .unionByName(
                existing.filter(~is_earlier).join(
                    affected_movies, "movie_id", "left_anti"
                )
            )
        )
        self._published.put(
            rebalance_by_partition(alerts, part),
            part,
            batch,
            instead_of=stale_partitions,
        )

    def _flips(self, events: DataFrame) -> DataFrame:
        """Return status-change alerts for ``events``, which must be each movie's latest events.

        The running counts start from the current totals minus the contribution of these events.
        """
        rated_events = events.dropna(subset="rating")
        event_counts = _count(rated_events).toDF("movie_id", "own_ratings", "own_bad")
        initial_counts = (
            self._counts.lookup(rated_events)
            .join(event_counts, "movie_id")
            .select(
                "movie_id",
                (col("rating_count") - col("own_ratings")).alias("rating_count"),
                (col("bad_count") - col("own_bad")).alias("bad_count"),
            )
        )
        bad_flag = is_bad().cast("long")
        running_counts = running_sums(
            rated_events,
            "movie_id",
            floor_to_period("received_ts", _SLICE_SECONDS),
            ["received_ts", "event_id"],
            {"rating_count": lit(1), "bad_count": bad_flag},
            initial_counts,
        )
        was_blocked = exceeds_pct(
            col("bad_count") - bad_flag, col("rating_count") - 1, MAX_BAD_PCT
        )
        return (
            running_counts.withColumn(
                "blocked", exceeds_pct("bad_count", "rating_count", MAX_BAD_PCT)
            )
            .filter(col("blocked") != was_blocked)
            .join(self.movies.select("movie_id"), "movie_id")
            .select(
                "event_id",
                "movie_id",
                "received_ts",
                "blocked",
                "rating_count",
                "bad_count",
            )
        )


def _count(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(*quality_count_aggs())
