"""Test the skew-resistant operators against naive implementations."""

from collections import Counter
from datetime import date
from itertools import accumulate
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from reelrank.functions.calendar import DAY
from reelrank.operators.aggregates import repartition_cold_keys
from reelrank.operators.frequency import hot_values
from reelrank.operators.joins import join_lookup, filter_known_movies
from reelrank.operators.periods import filter_days, latest_days
from reelrank.operators.ranking import ranking_order, number_rows
from reelrank.operators.shuffling import shuffle_rows
from reelrank.operators.sizes import fits_broadcast
from reelrank.session import overriding
from reelrank.sources.tables import read_table
from tests.support import collect_multiset, epoch, sample_dir, table, collect_tuples


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Prevent AQE from coalescing the small test tables into one partition."""
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def largest_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


def make_skewed_df(spark):
    """Return 8,000 rows, half with key 0 and a few with a null key."""
    key = expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 499 END")
    return spark.range(8000, numPartitions=8).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(spark, no_broadcast, how):
    df = make_skewed_df(spark)
    lookup = spark.range(300).selectExpr("id AS key", "-id AS value")
    assert collect_multiset(join_lookup(df, lookup, "key", how)) == collect_multiset(
        df.join(lookup, "key", how)
    )


def test_join_lookup_avoids_hot_key_skew(spark, no_broadcast):
    df = make_skewed_df(spark)
    lookup = spark.range(500).toDF("key")
    assert largest_partition_share(df.join(lookup, "key")) > 0.5
    assert largest_partition_share(join_lookup(df, lookup, "key")) < 0.15


def test_filter_known_movies_avoids_shuffle_with_large_catalogue(spark, capsys):
    ratings = spark.range(3000).selectExpr("id % 1000 - 3 AS movie_id")
    movies = spark.range(100_000).toDF("movie_id")
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert not fits_broadcast(movies)
        filtered = filter_known_movies(ratings, movies)
        filtered.explain()
        assert collect_multiset(filtered) == collect_multiset(
            ratings.where("movie_id >= 0")
        )
    assert "hashpartitioning" not in capsys.readouterr().out


def test_repartition_cold_keys_keeps_hot_key_distributed(spark):
    repartitioned = repartition_cold_keys(make_skewed_df(spark), "key")
    key_partitions = repartitioned.select(
        "key", spark_partition_id().alias("partition")
    )
    partitions_per_key = Counter(key for key, _ in collect_multiset(key_partitions))
    assert partitions_per_key.pop(0) == 8 and set(partitions_per_key.values()) == {1}
    assert collect_multiset(repartitioned) == collect_multiset(make_skewed_df(spark))


def test_hot_values_handles_empty_partitions_and_empty_input(spark):
    assert hot_values(make_skewed_df(spark), "key", one_in=8) == [0]
    assert hot_values(make_skewed_df(spark).where("id < 0"), "key", one_in=8) == []


def test_row_numbers_and_running_sums_continue_across_partitions(spark):
    df = spark.range(3000).selectExpr("id AS movie_id", "id * id % 7 AS score")
    numbered = number_rows(df, ranking_order("score"), running_sums={"total": "score"})
    ordered = sorted(collect_tuples(df), key=lambda row: (-row[1], row[0]))
    totals = accumulate(score for _, score in ordered)
    expected = [
        (*row, rank, total) for rank, (row, total) in enumerate(zip(ordered, totals), 1)
    ]
    assert collect_tuples(numbered.orderBy("place")) == expected


def test_latest_days_skips_long_run_of_unknown_movies(spark, no_broadcast):
    ratings = table(
        spark, "ratings", [(1, day // 3, 4.0, day * DAY) for day in range(200)]
    )
    movies = table(spark, "movies", [(0, "", ""), (66, "", "")])
    epoch_days = [(day - date(1970, 1, 1)).days for day in latest_days(ratings, movies)]
    assert epoch_days == [199, 198, 2, 1, 0]


@pytest.mark.parametrize("statistics", [True, False])
@pytest.mark.parametrize("ages", [range(40), [0, 3, *range(500, 520)], [5, 9000]])
def test_latest_days_extends_lookback_to_find_seven_dates(
    spark, tmp_path, ages, statistics
):
    timestamps = pa.table({"ts": [None, *[(10_000 - age) * DAY for age in ages]]})
    pq.write_table(timestamps, tmp_path / "log.parquet", write_statistics=statistics)
    result = latest_days(spark.read.parquet(str(tmp_path)))
    assert [10_000 - (day - date(1970, 1, 1)).days for day in result] == list(ages)[:7]


def test_latest_days_prunes_old_files(spark, tmp_path):
    for year in range(2005, 2016):
        timestamps = [epoch(f"{year}-01-01") + day * DAY for day in range(90)]
        path = tmp_path / f"{year}.parquet"
        pq.write_table(
            pa.table({"movie_id": [1] * 88 + [2] * 2, "ts": timestamps}), path
        )
        if year < 2015:
            # Deliberately corrupt the data pages but keep the footer, so reading any row fails.
            data = path.read_bytes()
            footer_size = 8 + int.from_bytes(data[-8:-4], "little")
            path.write_bytes(
                data[:4].ljust(len(data) - footer_size, b"\xff") + data[-footer_size:]
            )
    ratings = spark.read.parquet(str(tmp_path))
    week = latest_days(ratings, table(spark, "movies", [(1, "", "")]))
    assert week == [date(2015, 3, day) for day in range(29, 22, -1)]
    assert filter_days(ratings, week).count() == 7
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ratings.collect()


def test_filter_days_accepts_non_consecutive_dates(spark):
    df = table(
        spark, "ts BIGINT", [(0,), (DAY - 1,), (DAY,), (2 * DAY,), (3 * DAY,), (None,)]
    )
    filtered = filter_days(df, [date(1970, 1, 3), date(1970, 1, 1)])
    assert collect_tuples(filtered) == [(0,), (DAY - 1,), (2 * DAY,)]


@pytest.fixture(scope="module")
def groups():
    """Return 40 random groups, where the first has every member and all include member 0."""
    rng = Random(2)
    return [set(range(60))] + [{0, *rng.sample(range(60), 5)} for _ in range(39)]


def make_memberships(spark, groups):
    rows = [(index, member) for index, group in enumerate(groups) for member in group]
    return table(spark, "club BIGINT, member BIGINT", rows)


def test_shuffle_rows_is_permutation_determined_by_rows_and_seed(spark):
    ratings = read_table(spark, sample_dir("sf0.001"), "ratings")
    shuffled = sorted(collect_tuples(shuffle_rows(ratings, 42)))
    assert [row[0] for row in shuffled] == list(range(ratings.count()))
    assert Counter(row[1:] for row in shuffled) == collect_multiset(ratings)
    with overriding(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            sorted(collect_tuples(shuffle_rows(ratings.repartition(5, "rating"), 42)))
            == shuffled
        )
    assert sorted(collect_tuples(shuffle_rows(ratings, 43))) != shuffled


def test_shuffle_rows_order_is_uncorrelated_with_input_columns(spark):
    shuffled = shuffle_rows(
        read_table(spark, sample_dir("sf0.001"), "ratings"), 42
    ).toPandas()
    assert shuffled.rank().corr()["slot"].drop("slot").abs().max() < 0.05


def test_shuffle_rows_distributes_duplicates_evenly(spark):
    df = spark.range(3000).selectExpr("if(id < 1000, NULL, id) AS value")
    shuffled = collect_tuples(shuffle_rows(df, 42, copies_per_task=64))
    assert sorted(shuffled) == sorted(collect_tuples(shuffle_rows(df, 42)))
    nulls_per_bucket = Counter(
        position // 1000 for position, value in shuffled if value is None
    )
    assert nulls_per_bucket.total() == 1000 and min(nulls_per_bucket.values()) > 280
