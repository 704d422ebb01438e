"""Movie popularity rankings, for a date range and for all time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.calendar import UTC
from reelrank.functions.scores import percent, span_hours
from reelrank.operators.aggregates import activity_aggs, rating_sums, row_counts
from reelrank.operators.periods import filter_date_range
from reelrank.operators.ranking import ranking_order, number_rows, top_k
from reelrank.sources.tables import read_ratings_and_movies

# Inclusive date range and number of bars for the standard bar chart.
REPORT_PERIOD = (date(1996, 6, 23), date(1996, 6, 29))
BAR_COUNT = 10


def top_movies_for_chart(totals: DataFrame, k: int = BAR_COUNT) -> DataFrame:
    """Return the top ``k`` movies by rating sum, with a zero-based ``slot``. Null sums become 0."""
    ranked = top_k(
        totals.fillna({"rating_sum": 0}),
        ranking_order("rating_sum"),
        k,
        "slot",
        first=0,
    )
    return ranked.select("movie_id", "slot", "rating_sum")


def period_top(
    ratings: DataFrame,
    movies: DataFrame,
    start_date: date,
    end_date: date,
    *,
    k: int = BAR_COUNT,
    zone: str = UTC,
) -> DataFrame:
    """Return the top ``k`` movies in an inclusive date range: ``movie_id, slot, rating_sum``."""
    totals = rating_sums(filter_date_range(ratings, start_date, end_date, zone))
    return top_movies_for_chart(totals.join(movies, "movie_id", "left_semi"), k)


def rank_movie_activity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank rated movies by rating sum: ``movie_id, place, votes, first_ts, last_ts, span_hours``."""
    totals = (
        ratings.groupBy("movie_id")
        .agg(*activity_aggs())
        .join(movies, "movie_id", "left_semi")
    )
    return number_rows(totals, ranking_order("votes")).select(
        "movie_id",
        "place",
        "votes",
        "first_ts",
        "last_ts",
        span_hours().alias("span_hours"),
    )


def popularity_long_tail(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank the full catalogue by rating count: ``movie_id, place, rating_count, cumulative_pct``.

    ``cumulative_pct`` is the share of ratings covered by the movies up to and including that rank.
    """
    counts = (
        movies.select("movie_id")
        .join(row_counts(ratings), "movie_id", "left")
        .fillna(0)
    )
    ranked = number_rows(
        counts, ranking_order("rating_count"), running_sums={"held": "rating_count"}
    )
    total = ranked.agg(F.sum("rating_count")).scalar()
    return ranked.select(
        "movie_id",
        "place",
        "rating_count",
        percent("held", total).alias("cumulative_pct"),
    )


def period_top_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies of the report period, numbered for a bar chart."""
    return period_top(*read_ratings_and_movies(spark, data_dir), *REPORT_PERIOD)


def movie_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rated movies ranked by rating sum, with their first and last rating timestamps."""
    return rank_movie_activity(*read_ratings_and_movies(spark, data_dir))


def popularity_long_tail_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of ratings by movie popularity rank."""
    return popularity_long_tail(*read_ratings_and_movies(spark, data_dir))
