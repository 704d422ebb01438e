"""Streaming jobs that maintain the fact table and the genre distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelrank.operators.aggregates import sum_aggs
from reelrank.operators.joins import join_lookup
from reelrank.plans.profile.facts import to_facts
from reelrank.plans.profile.genres import count_ratings_by_genre, with_shares
from reelrank.storage.saved_table import BatchId
from reelrank.streaming.event_log import EventLog
from reelrank.streaming.feed import StreamJob


class LiveFacts(StreamJob):
    """Appends each event's fact rows, including ``event_id``, to a versioned table exactly once."""

    def __init__(self, movies: DataFrame, folder: str):
        super().__init__(movies, folder)
        self._facts = EventLog(self.spark, self._published.path, self._as_facts)

    def result(self) -> DataFrame:
        return self._facts.read().drop("received_ts")

    def _take(self, batch_df: DataFrame, batch: BatchId) -> None:
        self._facts.append(batch_df, batch)

    def _as_facts(self, events: DataFrame) -> DataFrame:
        joined = join_lookup(events, self.movies, "movie_id", derived=True)
        return to_facts(joined, keep=["event_id", "received_ts"])


class LiveGenreDistribution(StreamJob):
    """Updates ``genre, rating_count, share_pct`` as rating files arrive, in any order.

    The published table is the job's only state. Each batch's counts are added to it and committed
    atomically with the batch number.
    """

    input_table = "ratings"
    input_columns = ("movie_id",)

    def _take(self, batch_df: DataFrame, batch: BatchId) -> None:
        if self._published.has(batch):
            return
        counts = count_ratings_by_genre(batch_df, self.movies)
        if self._published.exists():
            existing = self._published.read().select(*counts.columns)
            counts = (
                existing.unionByName(counts)
                .groupBy("genre")
                .agg(*sum_aggs("rating_count"))
            )
        self._published.replace(with_shares(counts), batch=batch)
