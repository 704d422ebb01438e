"""Incremental upserts of new ratings and catalogue edits into persisted tables.

Each batch is committed atomically with its batch ID, so an interrupted run is safe to restart.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, trunc

from reelrank.functions.calendar import DAY, event_date, floor_to_period
from reelrank.operators.aggregates import quality_count_aggs, sum_aggs
from reelrank.operators.merging import (
    LayeredTable,
    rebalance_by_partition,
    latest_by_key,
    merge_into_partitions,
)
from reelrank.sources.tables import read_table
from reelrank.storage.saved_table import BatchId, VersionedTable
from reelrank.storage.scratch import create_scratch_folder


class CurrentRatings:
    """The latest rating per user and movie. Timestamp ties resolve to the higher rating."""

    def __init__(self, spark: SparkSession, path: str):
        keys = ["user_id", "movie_id"]
        self._table = LayeredTable(
            spark, path, keys, lambda df: latest_by_key(df, keys, ["ts", "rating"])
        )

    def start(self, ratings: DataFrame) -> None:
        """Initialize the table from historical ratings if it does not exist."""
        self._table.start(self._usable(ratings))

    def merge(self, ratings: DataFrame, batch_id: BatchId) -> None:
        """Upsert a batch of ratings. Late-arriving ratings never overwrite newer ones."""
        self._table.merge(self._usable(ratings), batch_id)

    def read(self) -> DataFrame:
        """Return the current ratings: ``user_id, movie_id, rating, ts``."""
        return self._table.read()

    @staticmethod
    def _usable(ratings: DataFrame) -> DataFrame:
        return ratings.select("user_id", "movie_id", "rating", "ts").dropna()


class Catalogue:
    """The movie catalogue, maintained from edits that may arrive out of order.

    Each movie stores the timestamp and ID of its latest edit. Deleted movies are retained as
    tombstones, so an older edit cannot overwrite or restore them.
    """

    # Sentinel that sorts the initial rows before every edit.
    _BEFORE_ANY_EDIT = -(2**63)

    def __init__(self, spark: SparkSession, path: str):
        keys = ["movie_id"]
        self._table = LayeredTable(
            spark,
            path,
            keys,
            lambda df: latest_by_key(df, keys, ["edited_ts", "edit_id"]),
        )

    def start(self, movies: DataFrame) -> None:
        """Initialize the table from a catalogue snapshot if it does not exist."""
        sentinel = lit(self._BEFORE_ANY_EDIT)
        self._table.start(
            movies.withColumns(
                {"removed": lit(False), "edited_ts": sentinel, "edit_id": sentinel}
            )
        )

    def merge(self, edits: DataFrame, batch_id: BatchId) -> None:
        """Apply a batch of inserts, updates and deletes."""
        self._table.merge(edits, batch_id)

    def read(self) -> DataFrame:
        """Return ``movie_id, title, genres``, excluding deleted movies."""
        return (
            self._table.read()
            .filter(~col("removed"))
            .select("movie_id", "title", "genres")
        )


class DailyTotals:
    """Rating totals per UTC date and movie, partitioned by month.

    Each batch rewrites only the affected partitions, without rescanning the rating log.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)

    def start(self, ratings: DataFrame) -> None:
        """Initialize the totals from historical ratings if the table does not exist."""
        if not self._table.exists():
            month = self._month()
            self._table.replace(
                rebalance_by_partition(self._totals(ratings), month), month
            )

    def merge(self, events: DataFrame, batch_id: BatchId) -> None:
        """Merge a batch from :func:`split_daily_batches`, skipping rows that are already merged."""
        if self._table.has(batch_id):
            return
        high_watermark = self._table.last_batch(batch_id.source)
        if high_watermark is not None:
            events = events.filter(col("received_ts") > high_watermark)
        totals = self._totals(events.distinct())
        merge_into_partitions(self._table, totals, self._month(), self._add, batch_id)

    def read(self) -> DataFrame:
        """Return the totals: ``rating_date, movie_id, rating_count, bad_count, rating_sum``."""
        return self._table.read()

    @staticmethod
    def _month() -> Column:
        return trunc("rating_date", "month").cast("string")

    @staticmethod
    def _totals(ratings: DataFrame) -> DataFrame:
        return (
            ratings.filter(col("ts").isNotNull())
            .groupBy(event_date("ts").alias("rating_date"), "movie_id")
            .agg(*quality_count_aggs(), F.sum("rating").alias("rating_sum"))
        )

    @staticmethod
    def _add(existing_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
        grouped = existing_totals.unionByName(new_totals).groupBy(
            "rating_date", "movie_id"
        )
        return grouped.agg(*sum_aggs("rating_count", "bad_count", "rating_sum"))


def split_daily_batches(feed: DataFrame) -> Iterator[tuple[DataFrame, BatchId]]:
    """Split a feed into one batch per UTC arrival date, oldest first.

    Duplicate deliveries of an event share a ``received_ts``, so they fall in the same batch. The
    batch number is its maximum ``received_ts``, so the next run picks up an incomplete day again.
    The feed must be complete up to that timestamp.
    """
    day_bounds = feed.groupBy(floor_to_period("received_ts", DAY)).agg(
        F.max("received_ts")
    )
    for start_ts, max_ts in sorted(day_bounds.collect()):
        yield feed.filter(col("received_ts").between(start_ts, max_ts)), BatchId(
            f"day-{start_ts}", max_ts
        )


def split_edit_batches(
    edits: DataFrame, num_batches: int
) -> Iterator[tuple[DataFrame, BatchId]]:
    """Split edits into up to ``num_batches`` batches of similar size, in arrival order.

    Batches are numbered by max ``edit_id``, so a restart skips applied ones even if bounds change.
    """
    quantiles = percentile_approx(
        "edit_id", [(index + 1) / num_batches for index in range(num_batches)]
    )
    remaining = edits
    for max_id in sorted(set(edits.agg(quantiles).first()[0] or [])):
        yield remaining.filter(col("edit_id") <= max_id), BatchId("edits", max_id)
        remaining = edits.filter(col("edit_id") > max_id)


def catch_up(
    table: CurrentRatings | Catalogue | DailyTotals,
    initial_df: DataFrame,
    batches: Iterator[tuple[DataFrame, BatchId]],
) -> DataFrame:
    """Initialize the table if needed, merge any pending batches and return its rows."""
    table.start(initial_df)
    for batch_df, batch_id in batches:
        table.merge(batch_df, batch_id)
    return table.read()


def update_current_ratings(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Update the current ratings at ``path`` from the rating log and feed in ``data_dir``."""
    batches = split_daily_batches(read_table(spark, data_dir, "rating_feed"))
    return catch_up(
        CurrentRatings(spark, path), read_table(spark, data_dir, "ratings"), batches
    )


def update_catalogue(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Update the catalogue at ``path`` from the edits in ``data_dir``, in up to three batches."""
    batches = split_edit_batches(read_table(spark, data_dir, "movie_edits"), 3)
    return catch_up(
        Catalogue(spark, path), read_table(spark, data_dir, "movies"), batches
    )


def update_daily_totals(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Update the daily totals at ``path`` from the rating log and feed in ``data_dir``."""
    batches = split_daily_batches(read_table(spark, data_dir, "rating_feed"))
    return catch_up(
        DailyTotals(spark, path), read_table(spark, data_dir, "ratings"), batches
    )


def current_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and movie after merging the feed in daily batches."""
    return update_current_ratings(
        spark, data_dir, create_scratch_folder(spark, "current-ratings")
    )


def edited_catalogue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue after applying its edits in batches."""
    return update_catalogue(spark, data_dir, create_scratch_folder(spark, "catalogue"))


def daily_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating totals per date and movie after merging the feed in daily batches."""
    return update_daily_totals(
        spark, data_dir, create_scratch_folder(spark, "daily-totals")
    )
