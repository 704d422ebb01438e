"""Approximate aggregations that use mergeable sketches to avoid shuffling the full rating log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from reelrank.functions.calendar import UTC, event_date
from reelrank.operators.aggregates import explode_genres
from reelrank.operators.frequency import frequent_values
from reelrank.operators.joins import join_movies, filter_known_movies
from reelrank.operators.periods import WEEK_DAYS, explode_rolling_weeks
from reelrank.sources.tables import read_ratings_and_movies, read_table
from reelrank.storage.saved_table import VersionedTable
from reelrank.storage.scratch import create_scratch_folder

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# Percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_genre_audience(
    ratings: DataFrame, movies: DataFrame, *, zone: str = UTC
) -> DataFrame:
    """Estimate distinct users per genre and year: ``genre, rating_year, user_estimate``.

    Sketches are built per full genre list and then exploded, which avoids exploding raw ratings.
    """
    sketches = (
        join_movies(
            ratings.filter(col("ts").isNotNull()), movies.select("movie_id", "genres")
        )
        .groupBy("genres", year(event_date("ts", zone)).alias("rating_year"))
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    )
    return (
        explode_genres(sketches)
        .groupBy("genre", "rating_year")
        .agg(hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"))
    )


def build_daily_user_sketches(
    ratings: DataFrame, movies: DataFrame, *, zone: str = UTC
) -> DataFrame:
    """Build a HyperLogLog sketch of user IDs for each date: ``rating_date, users``."""
    return (
        filter_known_movies(ratings.filter(col("ts").isNotNull()), movies)
        .groupBy(event_date("ts", zone).alias("rating_date"))
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    )


def estimate_weekly_audience(
    sketches: DataFrame, *, days: int = WEEK_DAYS
) -> DataFrame:
    """Estimate distinct users per rolling week from :func:`build_daily_user_sketches` output.

    Returns ``as_of, day_count, user_estimate``.
    """
    dates = sketches.select("rating_date").toArrow()[0].to_pylist()
    return (
        explode_rolling_weeks(sketches, dates, days)
        .groupBy("as_of")
        .agg(
            count("*").cast("int").alias("day_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"),
        )
    )


def find_heavy_hitter_movies(
    ratings: DataFrame, *, min_share: float = 0.001
) -> DataFrame:
    """Find movies with at least ``min_share`` of all rows: ``movie_id, count_estimate, total_rows``.

    There are no false negatives. Counts are overestimated by at most ``min_share / 4`` of all rows.
    """
    heavy_hitters = frequent_values(
        ratings, "movie_id", min_share, max_error=min_share / 4
    )
    return heavy_hitters.withColumnRenamed("value", "movie_id")


def estimate_popularity_quantiles(
    ratings: DataFrame, *, pcts: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of rows per movie and per user: ``subject, pct, count_estimate``."""

    def estimate_quantiles(entity: str) -> DataFrame:
        quantiles = percentile_approx(
            "count", [pct / 100 for pct in pcts], QUANTILE_ACCURACY
        )
        by_pct = map_from_arrays(lit(list(pcts)), quantiles).alias("by_pct")
        summary = ratings.groupBy(f"{entity}_id").count().agg(by_pct)
        return summary.select(
            lit(entity).alias("subject"),
            explode("by_pct").alias("pct", "count_estimate"),
        )

    return estimate_quantiles("movie").unionByName(estimate_quantiles("user"))


def genre_audience_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct user count per genre and year."""
    return estimate_genre_audience(*read_ratings_and_movies(spark, data_dir))


def weekly_audience_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct user count per rolling week, from saved daily sketches."""
    table = VersionedTable(spark, create_scratch_folder(spark, "daily-users"))
    table.replace(build_daily_user_sketches(*read_ratings_and_movies(spark, data_dir)))
    return estimate_weekly_audience(table.read())


def heavy_movies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that account for at least 0.1% of all ratings."""
    return find_heavy_hitter_movies(read_table(spark, data_dir, "ratings"))


def popularity_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the number of ratings per movie and per user."""
    return estimate_popularity_quantiles(read_table(spark, data_dir, "ratings"))
