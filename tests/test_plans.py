"""Test the physical plan properties that keep rule-based queries fast on large inputs."""

import re

import pytest

from reelrank.queries import find_queries
from tests.support import sample_dir

QUERIES = find_queries()


def explain_query(spark, name: str, capsys) -> str:
    QUERIES[name](spark, sample_dir("sf0.001")).explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["weekly_top", "hourly_hot", "period_top"])
def test_rules_prune_ratings_scan_and_avoid_explode_and_full_sort(spark, capsys, name):
    plan = explain_query(spark, name, capsys)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts,\d+\), LessThan\(ts,\d+\)", plan
    )
    assert "ReadSchema: struct<movie_id:bigint,rating:double,ts:bigint>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "Generate" not in plan and "title" not in plan


def test_genre_distribution_reads_only_movie_id_from_ratings(spark, capsys):
    assert "ReadSchema: struct<movie_id:bigint>" in explain_query(
        spark, "genre_distribution", capsys
    )


@pytest.mark.parametrize("name", ["hourly_hot_backfill", "quality_candidates_backfill"])
def test_backfills_apply_partial_top_k_before_shuffle(spark, capsys, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain_query(spark, name, capsys)
    )


@pytest.mark.parametrize(
    "name",
    ["weekday_profile", "gravity_sweep", "damped_mean_top", "user_unseen_candidates"],
)
def test_plans_avoid_python_udfs_and_cross_joins(spark, capsys, name):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", explain_query(spark, name, capsys)
    )


def test_gravity_sweep_pushes_hour_filter_down_to_ratings_scan(
    spark, no_broadcast, capsys
):
    spark.sparkContext.setJobGroup("sweep", "building the plan")
    plan = explain_query(spark, "gravity_sweep", capsys)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("sweep")
    [scan] = [section for section in plan.split("\n\n") if "ratings.parquet" in section]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts,\d+\), LessThan\(ts,\d+\)", scan
    )
