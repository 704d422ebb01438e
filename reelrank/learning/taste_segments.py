"""Segment active users by genre mix using k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    from_json,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    zeroifnull,
)
from pyspark.sql.types import StructType

from reelrank.functions.genres import split_genres
from reelrank.operators.aggregates import sum_aggs
from reelrank.operators.joins import join_lookup, join_movies_by_user
from reelrank.operators.periods import filter_days
from reelrank.operators.ranking import ranking_order, number_rows, top_k_per_group
from reelrank.operators.sizes import estimate_in_memory_partitions, estimate_partitions
from reelrank.plans.recall.weekly import latest_week
from reelrank.sources.tables import read_ratings_and_movies
from reelrank.storage.saved_table import VersionedTable
from reelrank.storage.scratch import checkpoint, materialize, create_scratch_folder


@dataclass(frozen=True)
class Segments:
    """Members (``user_id, row_count, segment, distance``) and centroids (``segment, genre, centre``)."""

    members: DataFrame
    centres: DataFrame


def aggregate_user_genres(
    ratings: DataFrame, movies: DataFrame, *group_cols: str
) -> DataFrame:
    """Count genre occurrences per user, genre and ``group_cols``, in the ``pieces`` column.

    ``row_count`` counts each rating only once, under its movie's first genre.
    """
    return (
        join_movies_by_user(ratings, movies.select("movie_id", "genres"))
        .select(
            "user_id",
            *group_cols,
            posexplode(split_genres()).alias("position", "genre"),
        )
        .groupBy("user_id", *group_cols, "genre")
        .agg(
            F.count("*").alias("pieces"),
            count_if(col("position") == 0).alias("row_count"),
        )
    )


def compute_genre_mixes(
    genre_counts: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return ``user_id, row_count, mix``, where ``mix`` maps each genre to its relative frequency."""
    per_user = (
        genre_counts.repartition(
            num_partitions or estimate_partitions(genre_counts), "user_id"
        )
        .groupBy("user_id", "genre")
        .agg(*sum_aggs("row_count", "pieces"))
        .groupBy("user_id")
        .agg(
            *sum_aggs("row_count", "pieces"),
            map_from_entries(collect_list(struct("genre", "pieces"))).alias("counts"),
        )
    )
    mix = transform_values("counts", lambda _, count: count / col("pieces"))
    return per_user.select("user_id", "row_count", mix.alias("mix"))


def genre_share_array(genres: Sequence[str]) -> Column:
    """Return the shares of ``genres`` in a user's ``mix`` as an array."""
    names = lit(list(genres)).cast("array<string>")
    return transform(names, lambda genre: zeroifnull(try_element_at("mix", genre)))


def fit_taste_segments(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    count: int = 8,
    min_rows: int = 10,
    seed: int = 42,
) -> Segments:
    """Cluster users with at least ``min_rows`` ratings into ``count`` segments."""
    num_partitions = estimate_in_memory_partitions(ratings, ratings.count())
    mixes = compute_genre_mixes(aggregate_user_genres(ratings, movies), num_partitions)
    active_users = mixes.filter(col("row_count") >= min_rows)
    users = checkpoint(_assign(checkpoint(active_users), count, seed))
    shares = users.select(
        "user_id", "row_count", "segment", explode("mix").alias("genre", "share")
    )
    centroids = materialize(
        shares.groupBy("segment", "genre")
        .agg(*sum_aggs("share"))
        .join(broadcast(users.groupBy("segment").count()), "segment")
        .select("segment", "genre", (col("share") / col("count")).alias("centre"))
    )
    return Segments(_centroid_distances(shares, centroids), centroids)


def segment_weekly_top(
    ratings: DataFrame, movies: DataFrame, members: DataFrame, *, k: int = 20
) -> DataFrame:
    """Rank each segment's weekly top ``k`` by the unweighted rating sum of its members.

    ``members`` has ``user_id, segment``. Returns ``segment, movie_id, place, week_rating``.
    """
    week_ratings = filter_days(ratings, latest_week(ratings, movies))
    sums_by_segment = (
        join_lookup(
            week_ratings, materialize(members.select("user_id", "segment")), "user_id"
        )
        .groupBy("segment", "movie_id")
        .agg(F.sum("rating").alias("week_rating"))
        .join(movies, "movie_id", "left_semi")
    )
    top_movies = top_k_per_group(
        sums_by_segment, "segment", ranking_order("week_rating"), k
    )
    return top_movies.select("segment", "movie_id", "place", "week_rating")


def _assign(users: DataFrame, count: int, seed: int) -> DataFrame:
    """Assign each user a ``segment`` with k-means. Sparse vectors keep rare genres cheap."""
    shares = users.select("user_id", explode("mix").alias("genre", "share"))
    genres = materialize(number_rows(shares.select("genre").distinct(), ["genre"]))
    if not (num_genres := genres.count()):
        return users.withColumn("segment", lit(0))
    entry = struct((col("place") - 1).alias("index"), "share")
    user_vectors = (
        join_lookup(shares, genres, "genre")
        .repartition(estimate_partitions(users, users.count()), "user_id")
        .groupBy("user_id")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .withColumn(
            "features", _sparse_vector(num_genres, "entries.index", "entries.share")
        )
        .drop("entries")
    )
    # Fix the row order so the seeded k-means initialisation gives reproducible segments.
    user_vectors = checkpoint(user_vectors.sortWithinPartitions("user_id"))
    model = KMeans(
        k=count, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(user_vectors)
    return users.join(model.transform(user_vectors).drop("features"), "user_id")


def _sparse_vector(size: int, indices_col: str, values_col: str) -> Column:
    """Build a sparse MLlib vector via JSON, since Spark SQL has no constructor for one."""
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        col(indices_col).alias("indices"),
        col(values_col).alias("values"),
    )
    vector_json = to_json(struct(fields.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _centroid_distances(shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each user's Euclidean distance to their segment's centroid.

    Uses |s - c|^2 = |c|^2 + sum(s * (s - 2c)) for shares s and centroid c, so the sum only needs
    the genres in the user's mix.
    """
    share, centroid = col("share"), col("centre")
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(centroid * centroid).alias("centre_term")
    )
    squared_distance = greatest(col("own_term") + col("centre_term"), lit(0.0))
    return (
        join_lookup(shares, centroids, ["segment", "genre"])
        .groupBy("user_id", "row_count", "segment")
        .agg(F.sum(share * (share - 2 * centroid)).alias("own_term"))
        .join(broadcast(squared_norms), "segment")
        .select(
            "user_id", "row_count", "segment", sqrt(squared_distance).alias("distance")
        )
    )


def taste_segments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active user to one of eight segments and save the centroids as a table."""
    segments = fit_taste_segments(*read_ratings_and_movies(spark, data_dir))
    VersionedTable(spark, create_scratch_folder(spark, "segment-centres")).replace(
        segments.centres
    )
    return segments.members


def segment_weekly_top_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's top twenty movies for each taste segment."""
    inputs = read_ratings_and_movies(spark, data_dir)
    return segment_weekly_top(*inputs, fit_taste_segments(*inputs).members)
