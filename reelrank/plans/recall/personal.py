"""Filter candidate lists to the movies each user has not rated yet.

To avoid cross joining users with a full list, each user's history is aggregated into a bitset of
the ranks they have rated, whose size is bounded regardless of their activity. Only the top unseen
ranks are exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
)

from reelrank.functions.bitsets import collect_bitset, first_missing_values
from reelrank.operators.aggregates import explode_genres
from reelrank.operators.joins import join_lookup, join_movies_by_user
from reelrank.operators.ranking import ranking_order, top_k_per_group
from reelrank.plans.recall.quality import quality_candidates
from reelrank.plans.recall.weekly import WEEKLY_SIZE, weekly_top_by_genre
from reelrank.sources.tables import read_ratings_and_movies
from reelrank.storage.scratch import materialize, materialize_local

CANDIDATES_PER_USER = 10


def user_unseen_candidates(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    per_user: int = CANDIDATES_PER_USER,
    k: int = WEEKLY_SIZE,
) -> DataFrame:
    """Return top unrated quality candidates per user: ``user_id, movie_id, place, week_rating``."""
    candidates = materialize_local(quality_candidates(ratings, movies, k=k), k)
    candidates = broadcast(candidates.withColumnRenamed("place", "list_place"))
    user_bitsets = (
        ratings.join(candidates, "movie_id", "left")
        .groupBy("user_id")
        .agg(collect_bitset("list_place", k).alias("seen"))
    )
    user_candidates = _top_unseen_candidates(user_bitsets, per_user).join(
        candidates, "list_place"
    )
    return user_candidates.select("user_id", "movie_id", "place", "week_rating")


def user_genre_candidates(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    per_user: int = CANDIDATES_PER_USER,
    k: int = WEEKLY_SIZE,
) -> DataFrame:
    """Select each user's top unrated weekly movies from the genre with their highest rating sum.

    Returns ``user_id, movie_id, place, genre, week_rating``.
    """
    genre_lists = materialize(
        weekly_top_by_genre(ratings, movies, k=k).select(
            "genre", "movie_id", col("place").alias("list_place"), "week_rating"
        )
    )
    ranks = genre_lists.groupBy("movie_id").agg(
        _collect_map("genre", "list_place").alias("places")
    )
    movie_lookup = materialize(
        movies.select("movie_id", "genres").join(ranks, "movie_id", "left")
    )
    user_genre_stats = (
        explode_genres(join_movies_by_user(ratings, movie_lookup))
        .withColumn("list_place", try_element_at("places", "genre"))
        .groupBy("user_id", "genre")
        .agg(
            F.sum("rating").alias("stars"),
            collect_bitset("list_place", k).alias("seen"),
        )
        .dropna(subset="stars")
    )
    top_genres = top_k_per_group(
        user_genre_stats, "user_id", ranking_order("stars", "genre"), 1
    )
    unseen = _top_unseen_candidates(top_genres, per_user).drop("stars")
    user_candidates = join_lookup(
        unseen, genre_lists, ["genre", "list_place"], derived=True
    )
    return user_candidates.select(
        "user_id", "movie_id", "place", "genre", "week_rating"
    )


def _top_unseen_candidates(user_bitsets: DataFrame, limit: int) -> DataFrame:
    """Explode the first ``limit`` ranks missing from ``seen`` into ``list_place`` rows."""
    unseen_ranks = first_missing_values("seen", limit)
    exploded = user_bitsets.select(
        "*", posexplode(unseen_ranks).alias("position", "list_place")
    )
    return exploded.withColumn("place", col("position") + 1).drop("seen", "position")


def _collect_map(key_col: str, value_col: str) -> Column:
    return map_from_entries(collect_list(struct(key_col, value_col)))


def user_unseen_candidates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unrated quality candidates."""
    return user_unseen_candidates(*read_ratings_and_movies(spark, data_dir))


def user_genre_candidates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unrated movies of the week in their favourite genre."""
    return user_genre_candidates(*read_ratings_and_movies(spark, data_dir))
