"""Rating activity by date and by user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    sequence,
    try_divide,
)

from reelrank.functions.calendar import UTC, event_date, floor_to_period, weekday_name
from reelrank.operators.aggregates import (
    activity_aggs,
    repartition_cold_keys,
    quality_count_aggs,
    sum_aggs,
)
from reelrank.operators.joins import filter_known_movies
from reelrank.operators.periods import WEEK_DAYS
from reelrank.sources.tables import read_ratings_and_movies, read_table
from reelrank.storage.scratch import checkpoint

SESSION_GAP_SECONDS = 1800


def daily_activity(
    ratings: DataFrame, movies: DataFrame, *, zone: str = UTC
) -> DataFrame:
    """Aggregate ratings for each date in the log's range, including dates with no ratings.

    Returns ``rating_date, weekday, row_count, user_count, movie_count, mean_rating, week_rows``,
    where ``week_rows`` is the rolling seven-day row count ending on that date.
    """
    valid_ratings = filter_known_movies(ratings.filter(col("ts").isNotNull()), movies)
    dated_ratings = valid_ratings.withColumn("rating_date", event_date("ts", zone))

    def count_daily_distinct(entity: str) -> DataFrame:
        keys = "rating_date", f"{entity}_id"
        pairs = repartition_cold_keys(dated_ratings.select(*keys), *keys).distinct()
        return pairs.groupBy("rating_date").agg(
            count(f"{entity}_id").alias(f"{entity}_count")
        )

    daily_stats = checkpoint(
        dated_ratings.groupBy("rating_date")
        .agg(count("*").alias("row_count"), avg("rating").alias("mean_rating"))
        .join(count_daily_distinct("user"), "rating_date")
        .join(count_daily_distinct("movie"), "rating_date")
        .select("rating_date", "row_count", "user_count", "movie_count", "mean_rating")
    )
    date_range = daily_stats.agg(
        sequence(F.min("rating_date"), F.max("rating_date")).alias("dates")
    )
    date_spine = date_range.select(explode("dates").alias("rating_date"))
    # An unpartitioned window is safe here because there is only one row per date.
    week_window = Window.orderBy("rating_date").rowsBetween(
        1 - WEEK_DAYS, Window.currentRow
    )
    return (
        date_spine.withColumn("weekday", weekday_name("rating_date"))
        .join(daily_stats, "rating_date", "left")
        .fillna(0, ["row_count", "user_count", "movie_count"])
        .withColumn("week_rows", F.sum("row_count").over(week_window))
    )


def user_activity(
    ratings: DataFrame, *, session_gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Summarise each user's ratings and sessions; a gap over ``session_gap`` seconds ends a session.

    Returns ``user_id, row_count, movie_count, mean_rating, bad_count, first_ts, last_ts,
    active_days, session_count``.

    Rows are pre-aggregated into time buckets no longer than the gap, so no bucket spans two
    sessions. The window then sorts each user's buckets, whose count is bounded by the time range
    even for a shared account.
    """
    time_buckets = ratings.groupBy(
        "user_id",
        event_date("ts").alias("day"),
        floor_to_period("ts", session_gap).alias("slot"),
    ).agg(count("*").alias("row_count"), *quality_count_aggs(), *activity_aggs())
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    is_first = col("day").isNotNull() & lag("day").over(user_window).isNull()
    gap_seconds = col("first_ts") - lag("last_ts").over(user_window)
    user_totals = (
        time_buckets.withColumns(
            {
                "new_day": is_first | (col("day") != lag("day").over(user_window)),
                "new_session": is_first | (gap_seconds > session_gap),
            }
        )
        .groupBy("user_id")
        .agg(
            *sum_aggs("row_count", "bad_count"),
            try_divide(F.sum("votes"), F.sum("rating_count")).alias("mean_rating"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            count_if("new_day").alias("active_days"),
            count_if("new_session").alias("session_count"),
        )
    )
    movie_counts = ratings.groupBy("user_id").agg(
        count_distinct("movie_id").alias("movie_count")
    )
    return user_totals.join(movie_counts, "user_id").select(
        "user_id",
        "row_count",
        "movie_count",
        "mean_rating",
        "bad_count",
        "first_ts",
        "last_ts",
        "active_days",
        "session_count",
    )


def daily_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating volume per calendar date, including dates with no ratings."""
    return daily_activity(*read_ratings_and_movies(spark, data_dir))


def user_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics and session counts for each user."""
    return user_activity(read_table(spark, data_dir, "ratings"))
