"""Skew-aware joins to lookup tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from reelrank.operators.aggregates import repartition_cold_keys
from reelrank.operators.frequency import MAX_HOT_VALUES, hot_values
from reelrank.operators.sizes import broadcast_limit, fits_broadcast
from reelrank.storage.scratch import checkpoint, materialize

DataFrameTransform = Callable[[DataFrame], DataFrame]


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    derived: bool = False,
    arrange: DataFrameTransform = lambda df: df,
) -> DataFrame:
    """Join ``df`` to a table with few rows per key (inner, left, left_semi or left_anti).

    A small lookup is broadcast. Otherwise ``df`` is sampled to detect hot keys. Their lookup rows,
    which are bounded in number, are broadcast, so a hot key is joined in place rather than shuffled
    to a single task. Only the long tail is shuffled. This reads ``df`` more than once, so set
    ``derived`` to checkpoint it first if it is expensive to recompute rather than a plain scan.

    ``arrange`` can repartition the rows that are broadcast-joined, before the join widens them.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return arrange(df).join(broadcast(lookup), join_keys, how)
    if derived:
        df = checkpoint(df)
    key_expr = col(join_keys[0]) if len(join_keys) == 1 else xxhash64(*join_keys)
    hot_keys = hot_values(df, key_expr, one_in=MAX_HOT_VALUES)
    if not hot_keys:
        return df.join(lookup, join_keys, how)
    is_hot = key_expr.isin(hot_keys)
    hot_joined = arrange(df.filter(is_hot)).join(
        broadcast(lookup.filter(is_hot)), join_keys, how
    )
    return hot_joined.unionByName(
        df.filter(~is_hot | key_expr.isNull()).join(lookup, join_keys, how)
    )


def join_movies(
    df: DataFrame, movies: DataFrame, arrange: DataFrameTransform = lambda df: df
) -> DataFrame:
    """Add the catalogue's columns to log rows, dropping the rows of unknown movies."""
    movie_cols = [name for name in movies.columns if name != "movie_id"]
    return join_lookup(df, movies, "movie_id", arrange=arrange).select(
        *df.columns, *movie_cols
    )


def join_movies_by_user(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Apply :func:`join_movies` ahead of an aggregation by user and genre.

    Rows are repartitioned by user. With a broadcast join, the repartition runs first, before the
    join widens the rows.
    """
    if fits_broadcast(movies):
        return join_movies(repartition_cold_keys(df, "user_id"), movies)
    return repartition_cold_keys(join_movies(df, movies), "user_id", like=df)


def filter_known_movies(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the log rows whose movie is in the catalogue.

    Unknown ids are far fewer than known ones. When the catalogue is too large to broadcast, an
    anti-join against the unknown ids is used instead, which usually avoids shuffling the log.
    """
    ids, how = movies.select("movie_id"), "left_semi"
    if not fits_broadcast(ids) and broadcast_limit(df.sparkSession) > 0:
        unknown_ids = (
            df.select("movie_id").distinct().join(ids, "movie_id", "left_anti")
        )
        ids, how = materialize(unknown_ids), "left_anti"
    return join_lookup(df, ids, "movie_id", how).select(*df.columns)
