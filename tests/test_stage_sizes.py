"""Test that stage tables are compact and that each task sorts a bounded amount of data."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from reelrank.jobs import exploration
from reelrank.session import overriding
from reelrank.sources.csv_files import read_csv, write_csv
from reelrank.sources.layouts import RATINGS
from reelrank.sources.tables import read_ratings_and_movies, write_table
from reelrank.storage import dated_table
from tests.support import (
    collect_multiset,
    make_dense_ratings,
    measure_leftover_shuffle_bytes,
)


@pytest.fixture
def small_splits(spark, monkeypatch):
    """Use small splits and 1,000-row row groups.

    The session settings would otherwise read a whole stage table in one task.
    """
    monkeypatch.setattr(dated_table, "_SPLIT_BYTES", 16 << 10, raising=False)
    options = dated_table.YearPartitionedTable._parquet_options
    monkeypatch.setitem(options, "parquet.block.row.count.limit", "1000")
    with overriding(spark, {"spark.sql.files.openCostInBytes": "64m"}):
        yield


def max_rows_per_file(df) -> int:
    return max(
        count for _, count in df.groupBy("_metadata.file_path").count().collect()
    )


def test_gzip_csv_is_staged_as_zstd_parquet(spark, tmp_path):
    ratings, movies = make_dense_ratings(spark, users=50, each=20)
    write_csv(ratings, tmp_path, RATINGS, compression="gzip")
    csv_ratings = read_csv(spark, tmp_path, RATINGS)
    stage_table = exploration.save_dated_ratings(
        csv_ratings, movies, tmp_path / "dated"
    )
    assert collect_multiset(stage_table.read(), *ratings.columns) == collect_multiset(
        ratings
    )
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_resumed_stage_is_sorted_in_bounded_splits(spark, tmp_path, small_splits):
    for name, df in zip(
        ("ratings", "movies"), make_dense_ratings(spark, users=200, each=100)
    ):
        write_table(df, tmp_path, name)
    inputs = read_ratings_and_movies(spark, tmp_path)
    exploration.build_stages(*inputs, tmp_path, through="dated")
    df = exploration.build_stages(*inputs, tmp_path, resume=True)["by_genre"].rows
    assert df.count() == 40_000 and max_rows_per_file(df) <= 10_000


def test_genre_rows_overwrite_table_in_bounded_splits(spark, tmp_path, small_splits):
    stage_table = exploration.save_dated_ratings(
        *make_dense_ratings(spark, users=200, each=100), tmp_path
    )
    df = exploration.replace_with_genre_rows(stage_table).read()
    assert df.count() == 40_000 and max_rows_per_file(df) <= 10_000


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_titles_are_not_shuffled_with_ratings(spark, tmp_path, broadcast_limit):
    ratings, _ = make_dense_ratings(spark, users=200, each=100)
    ratings = ratings.withColumn(
        "movie_id", expr("if(user_id % 5 = 0, 7, xxhash64(ts) % 5000)")
    )
    # Use hashes as synthetic titles so they compress poorly.
    columns = (
        "id AS movie_id",
        "sha2(string(id), 512) AS title",
        "'Saga|Farce' AS genres",
    )
    movies = spark.range(-5000, 5000).selectExpr(*columns)
    ratings = ratings.union(ratings.withColumn("ts", col("ts") - 40_000_000))
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        shuffle_bytes = measure_leftover_shuffle_bytes(
            spark, lambda: exploration.save_dated_ratings(ratings, movies, tmp_path)
        )
    assert shuffle_bytes < 40_000 * 80
    result = dated_table.YearPartitionedTable(spark, tmp_path).read()
    expected = exploration.add_dates(ratings.join(movies, "movie_id"))
    assert collect_multiset(result) == collect_multiset(expected, *result.columns)
    for path in tmp_path.rglob("*.parquet"):
        timestamps = pq.ParquetFile(path).read(["ts"])["ts"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_rows_per_sort_are_bounded_regardless_of_compression_ratio(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dated_table, "_ROWS_PER_SORT", 500, raising=False)
    options = dated_table.YearPartitionedTable._parquet_options
    monkeypatch.setitem(options, "parquet.block.row.count.limit", "250")
    stage_table = exploration.save_dated_ratings(
        *make_dense_ratings(spark, users=200, each=100), tmp_path
    )
    df = exploration.replace_with_genre_rows(stage_table).read()
    assert df.count() == 40_000 and max_rows_per_file(df) <= 2_000
