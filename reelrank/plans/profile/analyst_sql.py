"""Analyst reports written in Spark SQL over named views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from reelrank.functions.sql import sql_over_views
from reelrank.plans.profile.facts import FACTS_VIEW, to_facts
from reelrank.plans.recall.hot import HOT_SIZE, REPORT_HOUR
from reelrank.plans.recall.quality import apply_quality_filter
from reelrank.plans.recall.settings import RuleSettings
from reelrank.plans.recall.weekly import weekly_top
from reelrank.sources.tables import read_ratings_and_movies

WEEKLY_VIEW = "weekly_top"
QUALITY_VIEW = "quality_candidates"

# Pre-aggregate by the full genre list so that only a few aggregated rows are exploded.
WEEKDAY_PROFILE_SQL = """
WITH per_list AS (
    SELECT weekday, genres, count(*) AS row_count, count(rating) AS rated, sum(rating) AS stars
    FROM (SELECT weekday_name(ts) AS weekday, * FROM rated_movies WHERE ts IS NOT NULL)
    GROUP BY weekday, genres
)
SELECT weekday, genre, sum(row_count) AS row_count,
       try_divide(sum(stars), sum(rated)) AS mean_rating
FROM per_list LATERAL VIEW explode(split(genres, '[|]')) AS genre
GROUP BY weekday, genre
"""

GRAVITY_SWEEP_SQL = """
WITH in_hour AS (
    SELECT movie_id, sum(rating) AS votes, (max(ts) - min(ts)) / 3600 AS age_hours
    FROM rated_movies
    WHERE ts >= :hour_start AND ts < bigint(:hour_start) + 3600
    GROUP BY movie_id
),
scored AS (
    SELECT gravity, movie_id, gravity_score(votes, age_hours, gravity) AS hot_score
    FROM in_hour LATERAL VIEW explode(:gravities) AS gravity
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY gravity ORDER BY hot_score DESC NULLS LAST, movie_id
    ) AS place
    FROM scored
)
SELECT gravity, movie_id, place, hot_score FROM ranked WHERE place <= :k
"""


def run_sql(
    ratings: DataFrame,
    movies: DataFrame,
    query: str,
    parameters: Mapping[str, Any] | None = None,
    rules: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Run SQL over ``rated_movies``, ``rating_facts``, ``weekly_top`` and ``quality_candidates``.

    ``rated_movies`` is the ratings joined to the catalogue. It is a plain join, so predicates are
    pushed down to the scan and Spark handles skew from popular movies at runtime. The query may
    call ``weekday_name`` and ``gravity_score`` and use ``:name`` parameters.
    """
    joined = ratings.join(movies, "movie_id").select(
        *ratings.columns, "title", "genres"
    )
    views = {"rated_movies": joined, FACTS_VIEW: to_facts(joined)}
    # Defining these views computes the week's dates, so skip them unless the query references them.
    if WEEKLY_VIEW in query.lower() or QUALITY_VIEW in query.lower():
        views[WEEKLY_VIEW] = top = weekly_top(
            ratings, movies, k=rules.weekly_size, days=rules.days
        )
        views[QUALITY_VIEW] = apply_quality_filter(
            top, ratings, rules.bad_max, rules.max_pct
        )
    return sql_over_views(ratings.sparkSession, views, query, parameters)


def weekday_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate ratings by UTC weekday and genre: ``weekday, genre, row_count, mean_rating``."""
    return run_sql(ratings, movies, WEEKDAY_PROFILE_SQL)


def gravity_sweep(
    ratings: DataFrame,
    movies: DataFrame,
    hour_start: int,
    gravities: Sequence[float],
    *,
    k: int = HOT_SIZE,
) -> DataFrame:
    """Build one hour's hot list for each gravity value: ``gravity, movie_id, place, hot_score``."""
    gravity_array = array(*[lit(float(gravity)) for gravity in gravities])
    parameters = {"hour_start": hour_start, "gravities": gravity_array, "k": k}
    return run_sql(ratings, movies, GRAVITY_SWEEP_SQL, parameters)


def weekday_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's volume and mean rating by weekday, using Spark SQL."""
    return weekday_profile(*read_ratings_and_movies(spark, data_dir))


def gravity_sweep_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report hour's hot list for three gravity values, using Spark SQL."""
    return gravity_sweep(
        *read_ratings_and_movies(spark, data_dir), REPORT_HOUR, (1.2, 1.8, 2.4)
    )
