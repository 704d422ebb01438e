"""Batch job that applies the three recall rules to CSV inputs and saves the candidate lists."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.functions.calendar import UTC
from reelrank.operators.aggregates import rating_sums
from reelrank.operators.periods import filter_days
from reelrank.operators.ranking import ranking_order, top_k
from reelrank.plans.profile.analyst_sql import QUALITY_VIEW, WEEKLY_VIEW
from reelrank.plans.profile.facts import publish_facts
from reelrank.plans.recall.hot import hourly_hot
from reelrank.plans.recall.quality import apply_quality_filter
from reelrank.plans.recall.settings import RuleSettings
from reelrank.plans.recall.weekly import latest_week
from reelrank.sources.csv_files import read_csv
from reelrank.sources.layouts import MOVIES, RATINGS
from reelrank.storage.saved_table import VersionedTable
from reelrank.storage.scratch import materialize, materialize_local

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecallReport:
    """Results of a run. ``lists`` holds the saved ``list_name, movie_id, place, score`` rows."""

    week: list[date]
    quality_count: int
    lists: DataFrame


def run_recall_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    hour_start: int,
    *,
    rules: RuleSettings = RuleSettings(),
    zone: str = UTC,
    multi_line: bool = False,
) -> RecallReport:
    """Build the weekly, quality and hot lists from ``ratings.csv`` and ``movies.csv``.

    Saves ``<output_dir>/facts`` and ``<output_dir>/lists``; a rerun overwrites all three lists
    atomically. Also registers the views ``rating_facts``, ``weekly_top`` and ``quality_candidates``.
    """
    # Materialize the inputs to parse each file once and validate every field before writing output.
    ratings = materialize(read_csv(spark, input_dir, RATINGS))
    movies = materialize(read_csv(spark, input_dir, MOVIES, multi_line))
    facts = publish_facts(ratings, movies, f"{output_dir}/facts", zone=zone).read()

    # The facts are sorted by time, so finding and aggregating the week scans only the latest rows.
    week = latest_week(facts, None, rules.days, zone)
    weekly_sums = rating_sums(filter_days(facts, week, zone)).toDF(
        "movie_id", "week_rating"
    )
    top_movies = top_k(weekly_sums, ranking_order("week_rating"), rules.weekly_size)
    weekly = materialize_local(
        top_movies.select("movie_id", "place", "week_rating"), rules.weekly_size
    )
    weekly.createOrReplaceTempView(WEEKLY_VIEW)

    # The rating log gives the same bad-rating share as the fact table and is several times smaller.
    filtered = apply_quality_filter(weekly, ratings, rules.bad_max, rules.max_pct)
    quality = materialize_local(filtered, rules.weekly_size)
    quality.createOrReplaceTempView(QUALITY_VIEW)
    quality_count = quality.count()
    log.info("%d candidates pass the quality filter", quality_count)

    hot = hourly_hot(
        ratings, movies, hour_start, k=rules.hot_size, gravity=rules.gravity
    )
    lists = _union_lists(weekly=weekly, quality=quality, hot=hot)
    lists_table = VersionedTable(spark, f"{output_dir}/lists").replace(
        lists.coalesce(1)
    )
    return RecallReport(week, quality_count, lists_table.read())


def _union_lists(**lists: DataFrame) -> DataFrame:
    labelled_dfs = [
        df.toDF("movie_id", "place", "score").select(lit(name).alias("list_name"), "*")
        for name, df in lists.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
