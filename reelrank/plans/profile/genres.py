"""Rating volume by genre.

A rating counts once for each genre of its movie. Ratings are pre-aggregated per movie, so genres
are exploded on the aggregates rather than on individual ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    inline,
    lag,
    lit,
    posexplode,
    struct,
    trunc,
    when,
)

from reelrank.functions.calendar import UTC, event_date
from reelrank.functions.genres import split_genres
from reelrank.functions.scores import percent
from reelrank.operators.aggregates import explode_genres, share_of_total, sum_aggs
from reelrank.sources.tables import read_ratings_and_movies, read_table

RATING_LEVELS = tuple(half_stars / 2 for half_stars in range(1, 11))


def explode_movie_genres(movies: DataFrame) -> DataFrame:
    """Explode each movie's genre list into rows: ``movie_id, genre_index, genre, title``."""
    exploded_genres = posexplode(split_genres()).alias("genre_index", "genre")
    return movies.select("movie_id", exploded_genres, "title")


def count_ratings_by_genre(
    ratings: DataFrame, movies: DataFrame, *group_by: str
) -> DataFrame:
    """Compute ``rating_count`` per ``genre`` and any extra ``group_by`` columns of the ratings."""
    per_movie = ratings.groupBy("movie_id", *group_by).agg(
        F.count("*").alias("rating_count")
    )
    per_movie_genre = explode_genres(per_movie.join(movies, "movie_id"))
    return per_movie_genre.groupBy(*group_by, "genre").agg(*sum_aggs("rating_count"))


def with_shares(counts: DataFrame) -> DataFrame:
    """Add ``share_pct``, each row's percentage of the total ``rating_count``."""
    return counts.withColumn("share_pct", share_of_total(counts, "rating_count"))


def genre_distribution(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each genre's rating count and share: ``genre, rating_count, share_pct``."""
    return with_shares(count_ratings_by_genre(ratings, movies))


def monthly_genre_share(
    ratings: DataFrame, movies: DataFrame, *, zone: str = UTC
) -> DataFrame:
    """Compute monthly shares: ``month_start, genre, rating_count, share_pct, previous_share_pct``.

    ``previous_share_pct`` is the prior calendar month's share, or null if the genre had no ratings.
    """
    valid_ratings = ratings.filter(col("ts").isNotNull())
    monthly = valid_ratings.withColumn(
        "month_start", trunc(event_date("ts", zone), "month")
    )
    month_total = F.sum("rating_count").over(Window.partitionBy("month_start"))
    window = Window.partitionBy("genre").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    return (
        count_ratings_by_genre(monthly, movies, "month_start")
        .withColumn("share_pct", percent("rating_count", month_total))
        .withColumn(
            "previous_share_pct", when(is_consecutive, lag("share_pct").over(window))
        )
    )


def genre_rating_histogram(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a ten-bin histogram per genre: ``genre, rating, rating_count, share_pct, at_most_pct``."""
    rating = col("rating")
    count = col("rating_count")
    bins = []
    for level in RATING_LEVELS:
        bin_count = F.sum(when(rating == level, count).otherwise(0))
        cumulative_count = F.sum(when(rating <= level, count).otherwise(0))
        bins.append(
            struct(
                lit(level).alias("rating"),
                bin_count.alias("rating_count"),
                percent(bin_count, F.sum(count)).alias("share_pct"),
                percent(cumulative_count, F.sum(count)).alias("at_most_pct"),
            )
        )
    return (
        count_ratings_by_genre(ratings.filter(rating.isNotNull()), movies, "rating")
        .groupBy("genre")
        .agg(array(*bins).alias("bars"))
        .select("genre", inline("bars"))
    )


def movie_genres_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with one row per movie and genre."""
    return explode_movie_genres(read_table(spark, data_dir, "movies"))


def genre_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and share of ratings per genre."""
    return genre_distribution(*read_ratings_and_movies(spark, data_dir))


def monthly_genre_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of ratings by month."""
    return monthly_genre_share(*read_ratings_and_movies(spark, data_dir))


def genre_rating_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's rating distribution across the half-star levels."""
    return genre_rating_histogram(*read_ratings_and_movies(spark, data_dir))
