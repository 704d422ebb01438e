"""Point-in-time backfills of the three recall rules for every date or hour, each in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from reelrank.functions.calendar import HOUR, UTC, event_date, floor_to_period
from reelrank.functions.scores import (
    BAD_MAX,
    GRAVITY,
    MAX_BAD_PCT,
    passes_quality,
    percent,
)
from reelrank.operators.aggregates import activity_aggs, quality_count_aggs
from reelrank.operators.joins import filter_known_movies
from reelrank.operators.periods import WEEK_DAYS, distinct_days, explode_rolling_weeks
from reelrank.operators.ranking import ranking_order, top_k_per_group
from reelrank.operators.sizes import estimate_partitions
from reelrank.plans.recall.hot import HOT_SIZE, build_hot_lists
from reelrank.plans.recall.weekly import WEEKLY_SIZE, movie_weights
from reelrank.sources.tables import read_ratings_and_movies


def hourly_hot_backfill(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    k: int = HOT_SIZE,
    gravity: float = GRAVITY,
) -> DataFrame:
    """Backfill the hot list for every hour: ``hour_start, movie_id, place, hot_score``."""
    hourly_totals = (
        ratings.filter(col("ts").isNotNull())
        .groupBy(floor_to_period("ts", HOUR).alias("hour_start"), "movie_id")
        .agg(*activity_aggs())
        .join(movies, "movie_id", "left_semi")
    )
    return build_hot_lists(hourly_totals, "hour_start", k, gravity)


def weekly_top_backfill(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    k: int = WEEKLY_SIZE,
    days: int = WEEK_DAYS,
    zone: str = UTC,
) -> DataFrame:
    """Backfill the weekly list as of each day's end: ``as_of, movie_id, place, week_rating``."""
    weekly_lists = _build_weekly_lists(ratings, movie_weights(movies), k, days, zone)
    return weekly_lists.select("as_of", "movie_id", "place", "week_rating")


def quality_candidates_backfill(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    k: int = WEEKLY_SIZE,
    days: int = WEEK_DAYS,
    bad_max: float = BAD_MAX,
    max_pct: float = MAX_BAD_PCT,
    zone: str = UTC,
) -> DataFrame:
    """Backfill the quality list as of each day's end, using only the ratings made by then.

    Returns ``as_of, movie_id, place, week_rating, bad_pct``.
    """
    weekly_lists = _build_weekly_lists(
        ratings, movie_weights(movies), k, days, zone, bad_max
    )
    return weekly_lists.filter(passes_quality(max_pct=max_pct)).select(
        "as_of",
        "movie_id",
        row_number().over(Window.partitionBy("as_of").orderBy("place")).alias("place"),
        "week_rating",
        percent("bad_count", "rating_count").alias("bad_pct"),
    )


def _build_weekly_lists(
    ratings: DataFrame,
    weights: DataFrame,
    k: int,
    days: int,
    zone: str,
    bad_max: float = BAD_MAX,
) -> DataFrame:
    """Build each date's weekly top ``k``, with each movie's cumulative quality counts to that date.

    Each movie has only one total per date, so partitioning by movie is safe from popularity skew.
    The catalogue join, the running counts and the weekly sums all reuse that partitioning.
    """
    dates = distinct_days(filter_known_movies(ratings, weights), zone)
    daily_totals = (
        ratings.filter(col("ts").isNotNull())
        .groupBy(event_date("ts", zone).alias("rating_date"), "movie_id")
        .agg(F.sum("rating").alias("rating_sum"), *quality_count_aggs(bad_max))
        .repartition(estimate_partitions(ratings), "movie_id")
        .join(weights, "movie_id")
    )
    window = (
        Window.partitionBy("movie_id")
        .orderBy("rating_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    count_cols = ("rating_count", "bad_count")
    cumulative = daily_totals.withColumns(
        {name: F.sum(name).over(window) for name in count_cols}
    )
    weekly_totals = (
        explode_rolling_weeks(cumulative, dates, days)
        .groupBy("as_of", "movie_id")
        .agg(
            F.sum(col("rating_sum") * col("weight")).alias("week_rating"),
            # Running counts never decrease, so the week's maximum is also its latest value.
            *[F.max(name).alias(name) for name in count_cols],
        )
    )
    return top_k_per_group(weekly_totals, "as_of", ranking_order("week_rating"), k)


def hourly_hot_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 hot movies for every hour in the rating log."""
    return hourly_hot_backfill(*read_ratings_and_movies(spark, data_dir))


def weekly_top_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 500 as of the end of each day."""
    return weekly_top_backfill(*read_ratings_and_movies(spark, data_dir))


def quality_candidates_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality list as of the end of each day."""
    return quality_candidates_backfill(*read_ratings_and_movies(spark, data_dir))
