"""Exact nearest neighbours of each movie, by cosine similarity over user likes.

A user who likes n movies generates n * n pairs, so one shared account or bot could produce more
pairs than the rest of the log. Heavy users are therefore not expanded into pairs. Each is encoded
as one bit in a per-movie bitmask, and the bits two movies share are added to their co-occurrence
count afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    inline_outer,
    lit,
    sqrt,
    struct,
)

from reelrank.functions.bitsets import (
    collect_bitset,
    bitset_size,
    bitset_intersection_size,
)
from reelrank.mining.audiences import audience_pairs, like_pairs
from reelrank.operators.aggregates import sum_aggs
from reelrank.operators.frequency import hot_values
from reelrank.operators.joins import join_lookup
from reelrank.operators.overlaps import count_shared_groups
from reelrank.operators.ranking import (
    ranking_order,
    number_bounded_rows,
    top_k_per_group,
)
from reelrank.operators.sizes import estimate_in_memory_partitions
from reelrank.sources.tables import read_ratings_and_movies
from reelrank.storage.scratch import checkpoint, materialize

NUM_NEIGHBOURS = 10
MIN_SHARED_USERS = 3
HEAVY_USER_THRESHOLD = 1024
# A heavy user must also account for over 1 / this of all likes, which bounds the bitmask length.
_HEAVY_ONE_IN = 8192
# Fixed-point scale: similarities are summed as integers so that the sum is order-independent.
_SCORE_SCALE = 10**9


def find_co_liked_movies(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    k: int = NUM_NEIGHBOURS,
    min_shared: int = MIN_SHARED_USERS,
    heavy_likes: int = HEAVY_USER_THRESHOLD,
) -> DataFrame:
    """Find each movie's top ``k`` neighbours among those co-liked by at least ``min_shared`` users.

    Returns ``movie_id, neighbour_id, place, shared_fans, similarity``. Users with more than
    ``heavy_likes`` likes are encoded in the bitmasks. That threshold affects only performance.
    """
    return _find_neighbours(
        checkpoint(like_pairs(ratings, movies)), k, min_shared, heavy_likes
    )


def user_co_liked_candidates(
    ratings: DataFrame, movies: DataFrame, *, k: int = 10
) -> DataFrame:
    """Find each user's top ``k`` unrated movies by similarity to the movies they like.

    A movie's score is the sum of its similarities to the liked movies that list it as a neighbour.
    Returns ``user_id, movie_id, place, score, like_count``; ``like_count`` counts those likes.

    Each like is shuffled with its movie's whole neighbour list, which is exploded only in the task
    that holds all of the user's rows and selects their top ``k``. Only hot users' candidates are
    shuffled as individual rows.
    """
    scaled_similarity = floor(col("similarity") * _SCORE_SCALE).alias("units")
    likes = checkpoint(like_pairs(ratings, movies))
    neighbours = _find_neighbours(
        likes, NUM_NEIGHBOURS, MIN_SHARED_USERS, HEAVY_USER_THRESHOLD
    )
    candidates_agg = collect_list(struct("neighbour_id", scaled_similarity)).alias(
        "offers"
    )
    neighbour_lists = neighbours.groupBy("movie_id").agg(candidates_agg)
    neighbour_lists = materialize(
        neighbour_lists.select("movie_id", "offers.neighbour_id", "offers.units")
    )
    candidates = join_lookup(likes, neighbour_lists, "movie_id").drop("movie_id")
    combined = candidates.unionByName(
        audience_pairs(ratings, movies), allowMissingColumns=True
    )

    num_partitions = estimate_in_memory_partitions(
        likes, NUM_NEIGHBOURS * likes.count() + ratings.count()
    )
    is_hot = col("user_id").isin(hot_values(ratings, "user_id", one_in=num_partitions))
    cold_rows = combined.filter(~is_hot | col("user_id").isNull()).repartition(
        num_partitions, "user_id"
    )
    return _top_unrated_candidates(cold_rows, k).unionByName(
        _top_unrated_candidates(combined.filter(is_hot), k)
    )


def _top_unrated_candidates(df: DataFrame, k: int) -> DataFrame:
    """Score the candidates and return each user's top ``k`` unrated movies.

    Each input row has either arrays of ``neighbour_id`` and ``units``, or a rated ``movie_id``.
    """
    candidate = inline_outer(arrays_zip("neighbour_id", "units"))
    scored = (
        df.select("user_id", col("movie_id").alias("rated_id"), candidate)
        .groupBy("user_id", coalesce("neighbour_id", "rated_id").alias("movie_id"))
        .agg(
            (F.sum("units") / _SCORE_SCALE).alias("score"),
            count("units").alias("like_count"),
            count("*").alias("row_count"),
        )
        .filter(col("like_count") == col("row_count"))
    )
    ranked = top_k_per_group(scored, "user_id", ranking_order("score"), k)
    return ranked.select("user_id", "movie_id", "place", "score", "like_count")


def _find_neighbours(
    likes: DataFrame, k: int, min_shared: int, heavy_likes: int
) -> DataFrame:
    heavy_threshold = max(heavy_likes, likes.count() // _HEAVY_ONE_IN)
    heavy_users = (
        likes.groupBy("user_id")
        .count()
        .filter(col("count") > heavy_threshold)
        .drop("count")
    )
    heavy_user_bits = materialize(
        number_bounded_rows(heavy_users, ["user_id"], "bit", first=0)
    )
    heavy_count = heavy_user_bits.count()
    likes = likes.join(broadcast(heavy_user_bits), "user_id", "left")
    is_heavy = col("bit").isNotNull()
    profiles = materialize(
        likes.groupBy("movie_id")
        .agg(count("*").alias("fans"), collect_bitset("bit", heavy_count).alias("mask"))
        .filter(col("fans") >= min_shared)
    )
    likes = checkpoint(join_lookup(likes, profiles.select("movie_id"), "movie_id"))

    adjusted_min_shared = (min_shared - bitset_size("mask")).alias("min_shared")
    threshold_overrides = profiles.select("movie_id", adjusted_min_shared).filter(
        col("min_shared") < min_shared
    )
    pairs = _symmetrize_pairs(
        count_shared_groups(
            likes.filter(~is_heavy),
            "user_id",
            "movie_id",
            min_shared,
            exceptions=threshold_overrides,
        )
    )
    if heavy_count >= min_shared:
        mask_pairs = _candidate_pairs_from_masks(
            likes.filter(is_heavy), profiles, k, min_shared
        )
        pairs = (
            pairs.unionByName(mask_pairs)
            .groupBy("movie_id", "neighbour_id")
            .agg(*sum_aggs("shared"))
        )

    shared_heavy_count = bitset_intersection_size("mask", "neighbour_mask", heavy_count)
    pair_counts = (
        _join_profiles(pairs, profiles)
        .withColumn("shared", col("shared") + shared_heavy_count)
        .filter(col("shared") >= min_shared)
    )
    norm = sqrt(col("fans").cast("double") * col("neighbour_fans"))
    return top_k_per_group(pair_counts, "movie_id", _similarity_order(), k).select(
        "movie_id",
        "neighbour_id",
        "place",
        col("shared").alias("shared_fans"),
        (col("shared") / norm).alias("similarity"),
    )


def _candidate_pairs_from_masks(
    heavy_likes: DataFrame, profiles: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return pairs that could rank in a top ``k`` on heavy users alone, with ``shared`` set to 0.

    Movies with the same mask have the same heavy-user overlaps, so among them fewer likes means a
    higher cosine similarity. Only the ``k + 1`` least liked movies per mask can therefore qualify
    as neighbours this way, and all movies with a given mask have the same top ``k + 1`` such
    neighbours, which may include the movie itself.
    """
    eligible = profiles.filter(bitset_size("mask") >= min_shared)
    representatives = top_k_per_group(eligible, "mask", ["fans", "movie_id"], k + 1)
    representative_likes = checkpoint(
        heavy_likes.join(representatives, "movie_id", "left_semi")
    )
    pairs = _symmetrize_pairs(
        count_shared_groups(representative_likes, "user_id", "movie_id", min_shared)
    )
    mask_neighbours = (
        _join_profiles(pairs, profiles).drop("movie_id", "fans").distinct()
    )
    neighbour_lists = (
        top_k_per_group(mask_neighbours, "mask", _similarity_order(), k + 1)
        .groupBy("mask")
        .agg(collect_list("neighbour_id").alias("neighbours"))
    )
    return (
        join_lookup(eligible, materialize(neighbour_lists), "mask")
        .select(
            "movie_id",
            explode("neighbours").alias("neighbour_id"),
            lit(0).alias("shared"),
        )
        .filter(col("movie_id") != col("neighbour_id"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    directions = [
        struct(col(src).alias("movie_id"), col(dst).alias("neighbour_id"))
        for src, dst in (("movie_id", "partner"), ("partner", "movie_id"))
    ]
    return pairs.select(inline(array(*directions)), "shared")


def _join_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    neighbour_profiles = profiles.toDF(
        "neighbour_id", "neighbour_fans", "neighbour_mask"
    )
    pairs = join_lookup(pairs, neighbour_profiles, "neighbour_id", derived=True)
    return join_lookup(pairs, profiles, "movie_id", derived=True)


def _similarity_order() -> list[Column]:
    """Order a movie's neighbours by cosine, avoiding the square root to preserve exact ties."""
    shared_squared = col("shared").cast("double") * col("shared")
    return ranking_order(shared_squared / col("neighbour_fans"), "neighbour_id")


def co_liked_movies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most similar movies, based on user likes."""
    return find_co_liked_movies(*read_ratings_and_movies(spark, data_dir))


def user_co_liked_candidates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten unrated movies most similar to the ones they like."""
    return user_co_liked_candidates(*read_ratings_and_movies(spark, data_dir))
