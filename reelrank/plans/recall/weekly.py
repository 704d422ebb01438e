"""Recall rule 1: rank movies by their rating sum in the latest week.

The week consists of the seven latest dates with ratings of eligible movies; the dates need not be
consecutive. By default a rating counts once per genre of its movie, matching the fact table. This
weight is applied after aggregating by movie, to avoid exploding the rating log.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from reelrank.functions.calendar import UTC
from reelrank.functions.genres import genre_count
from reelrank.functions.scores import damped_mean
from reelrank.operators.aggregates import explode_genres, rating_sums
from reelrank.operators.periods import WEEK_DAYS, filter_days, latest_days
from reelrank.operators.ranking import ranking_order, top_k, top_k_per_group
from reelrank.sources.tables import read_ratings_and_movies

WEEKLY_SIZE = 500

log = logging.getLogger(__name__)


def movie_weights(movies: DataFrame, genre_weighted: bool = True) -> DataFrame:
    """Return ``movie_id, weight`` for eligible movies. Genre weighting excludes null ``genres``."""
    if not genre_weighted:
        return movies.select("movie_id", lit(1).alias("weight"))
    return movies.dropna(subset="genres").select(
        "movie_id", genre_count().alias("weight")
    )


def latest_week(
    ratings: DataFrame,
    eligible_movies: DataFrame | None,
    days: int = WEEK_DAYS,
    zone: str = UTC,
) -> list[date]:
    """Log and return the dates of the latest week, in descending order."""
    week = latest_days(ratings, eligible_movies, days, zone)
    log.info("The week is %s", ", ".join(map(str, week)) or "empty")
    return week


def latest_weeks(
    ratings: DataFrame,
    movies: DataFrame,
    num_weeks: int,
    days: int = WEEK_DAYS,
    zone: str = UTC,
) -> list[list[date]]:
    """Return the latest ``num_weeks`` weeks, newest first. Weeks that predate the log are empty."""
    dates = latest_days(ratings, movie_weights(movies), num_weeks * days, zone)
    return [dates[start : start + days] for start in range(0, num_weeks * days, days)]


def rank_weekly_movies(
    ratings: DataFrame,
    weights: DataFrame,
    week: Sequence[date],
    k: int = WEEKLY_SIZE,
    zone: str = UTC,
) -> DataFrame:
    """Return the top ``k`` for ``week`` using :func:`movie_weights`.

    The output columns are ``movie_id, place, week_rating``.
    """
    weighted = (
        rating_sums(filter_days(ratings, week, zone))
        .join(weights, "movie_id")
        .select("movie_id", (col("rating_sum") * col("weight")).alias("week_rating"))
    )
    return top_k(weighted, ranking_order("week_rating"), k).select(
        "movie_id", "place", "week_rating"
    )


def weekly_top(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    k: int = WEEKLY_SIZE,
    days: int = WEEK_DAYS,
    genre_weighted: bool = True,
    zone: str = UTC,
) -> DataFrame:
    """Return the latest week's top ``k`` movies as ``movie_id, place, week_rating``."""
    weights = movie_weights(movies, genre_weighted)
    return rank_weekly_movies(
        ratings, weights, latest_week(ratings, weights, days, zone), k, zone
    )


def weekly_top_by_genre(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    k: int = 10,
    days: int = WEEK_DAYS,
    zone: str = UTC,
) -> DataFrame:
    """Rank the top ``k`` movies per genre, using the same week for every genre.

    Returns ``genre, movie_id, place, title, week_rating``.
    """
    week = latest_week(ratings, movie_weights(movies), days, zone)
    per_genre = (
        explode_genres(
            rating_sums(filter_days(ratings, week, zone)).join(movies, "movie_id")
        )
        .groupBy("genre", "movie_id", "title")
        .agg(F.sum("rating_sum").alias("week_rating"))
    )
    ranked = top_k_per_group(per_genre, "genre", ranking_order("week_rating"), k)
    return ranked.select("genre", "movie_id", "place", "title", "week_rating")


def weekly_rank_movement(
    ratings: DataFrame, movies: DataFrame, *, k: int = WEEKLY_SIZE, zone: str = UTC
) -> DataFrame:
    """Return week-over-week rank changes as ``movie_id, place, previous_place, movement``."""
    current, previous = (
        rank_weekly_movies(ratings, movie_weights(movies), week, k, zone).select(
            "movie_id", "place"
        )
        for week in latest_weeks(ratings, movies, 2, zone=zone)
    )
    rank = col("place")
    previous_rank = col("previous_place")
    movement = (
        when(previous_rank.isNull(), "new")
        .when(rank.isNull(), "dropped")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    joined = current.join(
        previous.withColumnRenamed("place", "previous_place"), "movie_id", "full"
    )
    return joined.withColumn("movement", movement)


def damped_mean_top(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    k: int = WEEKLY_SIZE,
    prior_weight: float = 25,
    zone: str = UTC,
) -> DataFrame:
    """Rank the week's movies by damped mean (Bayesian average) rating.

    A rating sum favours popular movies, and a plain mean favours those with a single five-star
    rating. Instead, each movie is ranked as if it had ``prior_weight`` additional ratings at the
    week's global mean. Returns ``movie_id, place, rating_count, mean_rating, damped_mean``.
    """
    valid_ratings = ratings.dropna(subset="rating")
    totals = (
        filter_days(valid_ratings, latest_week(valid_ratings, movies, zone=zone), zone)
        .groupBy("movie_id")
        .agg(F.sum("rating").alias("rating_sum"), count("*").alias("rating_count"))
        .join(movies, "movie_id", "left_semi")
    )
    global_mean = totals.agg(F.sum("rating_sum") / F.sum("rating_count")).scalar()
    scored = totals.withColumns(
        {
            "mean_rating": col("rating_sum") / col("rating_count"),
            "damped_mean": damped_mean(
                "rating_sum", "rating_count", global_mean, prior_weight
            ),
        }
    )
    ranked = top_k(scored, ranking_order("damped_mean"), k)
    return ranked.select(
        "movie_id", "place", "rating_count", "mean_rating", "damped_mean"
    )


def weekly_top_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week's top 500 movies by genre-weighted rating sum."""
    return weekly_top(*read_ratings_and_movies(spark, data_dir))


def weekly_top_unweighted_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week's top 500 movies by unweighted rating sum."""
    return weekly_top(*read_ratings_and_movies(spark, data_dir), genre_weighted=False)


def weekly_top_by_genre_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week's top 10 movies per genre."""
    return weekly_top_by_genre(*read_ratings_and_movies(spark, data_dir))


def weekly_rank_movement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank changes in the weekly top 500, including new and dropped movies."""
    return weekly_rank_movement(*read_ratings_and_movies(spark, data_dir))


def damped_mean_top_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week's top 500 movies by damped mean, which adjusts for low rating counts."""
    return damped_mean_top(*read_ratings_and_movies(spark, data_dir))
