"""Transformations that denormalise ratings into a fact table with movie, date and genre columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from reelrank.functions.calendar import (
    UTC,
    day_key,
    event_date,
    to_local_seconds,
    local_time,
    weekday_name,
)
from reelrank.operators.aggregates import explode_genres
from reelrank.operators.joins import join_movies
from reelrank.operators.shuffling import shuffle_rows
from reelrank.sources.tables import read_ratings_and_movies, read_table
from reelrank.storage.dated_table import YearPartitionedTable, in_time_order
from reelrank.storage.scratch import create_scratch_folder

FACTS_VIEW = "rating_facts"
FACT_COLUMNS = (
    "rating_date",
    "weekday",
    "ts",
    "user_id",
    "movie_id",
    "title",
    "genre",
    "rating",
)


def with_calendar_columns(df: DataFrame, zone: str = UTC) -> DataFrame:
    """Add ``rating_date``, ``day_key`` and ``weekday``, all derived from ``ts`` in ``zone``."""
    dated_df = df.withColumn("rating_date", event_date("ts", zone))
    return dated_df.withColumns(
        {"day_key": day_key("rating_date"), "weekday": weekday_name("rating_date")}
    )


def to_facts(joined: DataFrame, zone: str = UTC, keep: Sequence[str] = ()) -> DataFrame:
    """Convert ratings joined with title and genres to fact rows. Also supports streaming input."""
    return explode_genres(with_calendar_columns(joined, zone)).select(
        *keep, *FACT_COLUMNS
    )


def rating_facts(
    ratings: DataFrame, movies: DataFrame, *, zone: str = UTC
) -> DataFrame:
    """Build the fact table for known movies, with one row per rating and genre."""
    return to_facts(join_movies(ratings, movies), zone)


def publish_facts(
    ratings: DataFrame,
    movies: DataFrame,
    path: str,
    *,
    zone: str = UTC,
    view: str = FACTS_VIEW,
) -> YearPartitionedTable:
    """Write the fact table sorted by time and register it as the temporary view ``view``.

    It is stored as Parquet rather than cached: the table is larger than the rating log, outlives
    any executor, and lets later queries prune the columns and dates they do not need.
    """
    table = YearPartitionedTable(ratings.sparkSession, path)
    table.save(
        to_facts(join_movies(ratings, movies, in_time_order), zone), source=ratings
    )
    table.read().createOrReplaceTempView(view)
    return table


def build_local_calendar(ratings: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Derive each rating's local time, date, date key and weekday per time zone in one scan."""
    zone_structs = [
        struct(
            lit(zone).alias("zone_name"), to_local_seconds("ts", zone).alias("clock")
        )
        for zone in zones
    ]
    ratings_by_zone = ratings.select("*", inline(array(*zone_structs)))
    return ratings_by_zone.withColumn("local_date", event_date("clock")).select(
        "user_id",
        "movie_id",
        "ts",
        "zone_name",
        local_time("clock").cast("string").alias("local_time"),
        "local_date",
        day_key("local_date").alias("day_key"),
        weekday_name("local_date").alias("weekday"),
    )


def rating_facts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fact table for reuse, register it as the ``rating_facts`` view and return it."""
    inputs = read_ratings_and_movies(spark, data_dir)
    return publish_facts(*inputs, create_scratch_folder(spark, "facts")).read()


def local_calendar_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's local time and date in Shanghai and in New York."""
    ratings = read_table(spark, data_dir, "ratings")
    return build_local_calendar(ratings, ["Asia/Shanghai", "America/New_York"])


def shuffled_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings with a deterministic random ordering."""
    return shuffle_rows(read_table(spark, data_dir, "ratings"), seed=42)
