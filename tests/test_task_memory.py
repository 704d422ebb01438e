"""Test that task size stays bounded for aggregations with about as many groups as rows."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from reelrank.learning import pool_ranking, taste_segments
from reelrank.learning.bad_rating_risk import fit_risk_model
from reelrank.operators import sizes
from reelrank.operators.joins import join_movies_by_user
from reelrank.plans.profile import activity
from tests.support import collect_multiset, make_dense_ratings


@pytest.fixture
def log(spark, monkeypatch):
    """Create 4,000 ratings in one partition and set the target task size to 200 rows."""
    monkeypatch.setattr(sizes, "_ROWS_PER_TASK", 200, raising=False)
    return make_dense_ratings(spark, users=400, each=10)


@pytest.fixture
def grouped(spark, monkeypatch):
    """Spy on groupBy and record the first input DataFrame for each tuple of grouping keys."""
    dataframe_cls = type(spark.range(0))
    inputs_by_keys = {}
    original_group_by = dataframe_cls.groupBy

    def group_by_spy(df, *keys):
        inputs_by_keys.setdefault(tuple(map(str, keys)), df)
        return original_group_by(df, *keys)

    monkeypatch.setattr(dataframe_cls, "groupBy", group_by_spy)
    return inputs_by_keys


def max_rows_per_task(df) -> int:
    return max(collect_multiset(df.select(spark_partition_id().alias("task"))).values())


def test_shuffle_join_output_is_partitioned_by_user(log, no_broadcast):
    joined_df = join_movies_by_user(*log).withColumn("task", spark_partition_id())
    user_partition_counts = collect_multiset(joined_df, "user_id", "task")
    assert user_partition_counts.total() == 4000 and len(user_partition_counts) == 400
    assert max_rows_per_task(joined_df) < 400


def test_genre_mix_partition_count_scales_with_input_size(log, monkeypatch):
    max_task_sizes = []

    def assign_single_segment(users_df, *_):
        max_task_sizes.append(max_rows_per_task(users_df))
        return users_df.withColumn("segment", lit(0))

    monkeypatch.setattr(taste_segments, "_assign", assign_single_segment)
    assert taste_segments.fit_taste_segments(*log).members.count() == 400
    assert max_task_sizes[0] < 40


def test_risk_model_aggregates_rating_history_in_bounded_tasks(log, grouped):
    model = fit_risk_model(log[0].withColumn("rating", lit(4.0)))
    assert collect_multiset(model.records.users, "user_rating_count") == {(10,): 400}
    assert max_rows_per_task(grouped["user_id", "movie_id"]) < 400


def test_snapshots_aggregate_users_and_genres_in_bounded_tasks(
    log, grouped, monkeypatch
):
    pool = pool_ranking.CandidatePool([1], [1.0], [1.0], [0.0], ["Saga1"], [[1.0]])
    monkeypatch.setattr(pool_ranking, "_build_pool", lambda *_: pool)
    [snapshot] = pool_ranking.snapshots(*log, 1)
    assert snapshot.users.count() == 400
    assert max_rows_per_task(grouped["user_id", "age"]) < 400
    rows_per_task = collect_multiset(
        grouped["user_id", "genre"].select(spark_partition_id().alias("task"))
    )
    assert len(rows_per_task) >= rows_per_task.total() / 200 > 8


def test_daily_distinct_counts_avoid_expand_operator(log, monkeypatch, capsys):
    monkeypatch.setattr(
        activity, "checkpoint", lambda df: df.explain() or df.checkpoint()
    )
    actual_df = activity.daily_activity(*log)
    assert sum(row.row_count for row in actual_df.collect()) == 4000
    plan = capsys.readouterr().out
    assert "Expand" not in plan and plan.count(", 21), REPARTITION_BY_NUM") == 2
