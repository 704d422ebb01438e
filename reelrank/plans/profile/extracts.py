"""Row-level extracts of the ratings used by each list, for investigating unexpected results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from reelrank.functions.calendar import UTC
from reelrank.operators.joins import join_movies
from reelrank.operators.periods import (
    WEEK_DAYS,
    filter_days,
    filter_period,
    latest_days,
)
from reelrank.plans.profile.facts import with_calendar_columns
from reelrank.plans.profile.popularity import REPORT_PERIOD
from reelrank.plans.recall.hot import REPORT_HOUR
from reelrank.sources.tables import read_ratings_and_movies


def get_ratings_for_dates(
    ratings: DataFrame, movies: DataFrame, dates: Sequence[date], *, zone: str = UTC
) -> DataFrame:
    """Return the ratings for the given dates, enriched with movie and calendar columns."""
    return with_calendar_columns(
        join_movies(filter_days(ratings, dates, zone), movies), zone
    )


def get_week_ratings(
    ratings: DataFrame, movies: DataFrame, *, days: int = WEEK_DAYS, zone: str = UTC
) -> DataFrame:
    """Return the ratings aggregated by the genre-weighted weekly rule."""
    eligible = movies.filter(col("genres").isNotNull())
    return get_ratings_for_dates(
        ratings, eligible, latest_days(ratings, eligible, days, zone), zone=zone
    )


def joined_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings of known movies, with title and genres."""
    return join_movies(*read_ratings_and_movies(spark, data_dir))


def week_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings used to build the weekly list."""
    return get_week_ratings(*read_ratings_and_movies(spark, data_dir))


def week_dates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count for each of the seven dates covered by the weekly list."""
    by_date = week_ratings_query(spark, data_dir).groupBy("rating_date", "weekday")
    return by_date.agg(count("*").alias("row_count"))


def hour_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings used to build the report hour's hot list."""
    ratings, movies = read_ratings_and_movies(spark, data_dir)
    return join_movies(filter_period(ratings, REPORT_HOUR), movies)


def period_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings used to build the report period's bar chart."""
    start_date, end_date = REPORT_PERIOD
    dates = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    return get_ratings_for_dates(*read_ratings_and_movies(spark, data_dir), dates)
