"""Merge the quality list and the hot list into a single candidate pool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, least

from reelrank.operators.ranking import number_bounded_rows
from reelrank.plans.recall.hot import REPORT_HOUR, hourly_hot
from reelrank.plans.recall.quality import quality_candidates
from reelrank.sources.tables import read_ratings_and_movies


def interleave_lists(quality: DataFrame, hot: DataFrame) -> DataFrame:
    """Interleave two top-k lists without duplicates, keeping the columns of both.

    The input ranks become ``quality_place`` and ``hot_place``. ``pool_place`` is ordered by the
    better of the two.
    """
    merged = quality.withColumnRenamed("place", "quality_place").join(
        hot.withColumnRenamed("place", "hot_place"), "movie_id", "full"
    )
    return number_bounded_rows(
        merged, [least("quality_place", "hot_place"), "movie_id"], "pool_place"
    )


def candidate_pool(ratings: DataFrame, movies: DataFrame, hour_start: int) -> DataFrame:
    """Return the merged lists as ``movie_id, title, pool_place, quality_place, hot_place``."""
    pool = interleave_lists(
        quality_candidates(ratings, movies), hourly_hot(ratings, movies, hour_start)
    )
    with_titles = movies.join(broadcast(pool), "movie_id")
    return with_titles.select(
        "movie_id", "title", "pool_place", "quality_place", "hot_place"
    )


def candidate_pool_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the quality list and the report hour's hot list into one candidate pool."""
    return candidate_pool(*read_ratings_and_movies(spark, data_dir), REPORT_HOUR)
