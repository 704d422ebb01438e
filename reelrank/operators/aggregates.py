"""Per-movie aggregations shared by the rules.

Rules aggregate the log before joining the catalogue. Partial aggregation then reduces a popular
movie to one row per task before the shuffle, and the join sees one row per movie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode, xxhash64

from reelrank.functions.genres import split_genres
from reelrank.functions.scores import BAD_MAX, is_bad, percent
from reelrank.operators.frequency import hot_values
from reelrank.operators.sizes import estimate_in_memory_partitions


def rating_sums(ratings: DataFrame) -> DataFrame:
    """Return ``movie_id, rating_sum``; the sum is null if all of a movie's ratings are null."""
    return ratings.groupBy("movie_id").agg(F.sum("rating").alias("rating_sum"))


def row_counts(ratings: DataFrame) -> DataFrame:
    """Return ``movie_id, rating_count``, counting all rows, including those with a null rating."""
    return ratings.groupBy("movie_id").agg(count("*").alias("rating_count"))


def quality_count_aggs(bad_max: float = BAD_MAX) -> list[Column]:
    """Return aggregate expressions for ``rating_count`` (non-null ratings) and ``bad_count``."""
    return [
        count("rating").alias("rating_count"),
        count_if(is_bad("rating", bad_max)).alias("bad_count"),
    ]


def activity_aggs() -> list[Column]:
    """Return aggregate expressions for ``votes`` (the rating sum), ``first_ts`` and ``last_ts``."""
    return [
        F.sum("rating").alias("votes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]


def sum_aggs(*col_names: str) -> list[Column]:
    """Return aggregate expressions that sum partial totals, preserving the column names."""
    return [F.sum(name).alias(name) for name in col_names]


def repartition_cold_keys(
    rows: DataFrame, *keys: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition all but the hot keys ahead of an aggregation with large per-key state.

    A rare key spread over many tasks would use memory in each and shuffle its state once per row.
    After repartitioning, each task holds a bounded number of rows. Hot keys are not repartitioned,
    because every task has enough of their rows for partial aggregation. If ``rows`` is expensive to
    compute, pass a DataFrame with roughly the same keys as ``like`` to count and sample instead.
    """
    like = rows if like is None else like
    num_partitions = estimate_in_memory_partitions(like, like.count())
    key_hash = xxhash64(*keys)
    hot_keys = hot_values(like, key_hash, one_in=num_partitions)
    if not hot_keys:
        return rows.repartition(num_partitions, *keys)
    is_hot = key_hash.isin(hot_keys)
    return (
        rows.filter(~is_hot)
        .repartition(num_partitions, *keys)
        .unionByName(rows.filter(is_hot))
    )


def share_of_total(rows: DataFrame, weight_col: str) -> Column:
    """Return each row's ``weight_col`` as a percentage of its sum over all ``rows``."""
    return percent(weight_col, rows.agg(F.sum(weight_col)).scalar())


def explode_genres(rows: DataFrame) -> DataFrame:
    """Return one row per genre, replacing the delimited ``genres`` column with ``genre``."""
    return rows.withColumn("genres", explode(split_genres())).withColumnRenamed(
        "genres", "genre"
    )
