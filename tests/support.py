"""Helpers for building small tables and for comparing Spark results with DuckDB."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import suppress
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.sources.tables import SCHEMAS


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def epoch(iso_timestamp: str) -> int:
    """Convert an ISO timestamp, interpreted as UTC, to epoch seconds."""
    return int(datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp())


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows``; ``schema`` is a DDL string or a library table name."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``rows``; ``schema`` is a DDL string or a library table name."""
    return spark.createDataFrame(arrow_table(schema, rows))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in df.select(*(columns or df.columns)).collect()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(collect_tuples(df, *columns))


def measure_leftover_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Return the total size of the shuffle files that ``action`` leaves on disk in local mode."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(map(Path, block_manager.localDirsString()))

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return total_bytes


def make_dense_ratings(
    spark: SparkSession, users: int, each: int
) -> tuple[DataFrame, DataFrame]:
    """Return synthetic ratings (``each`` per user) and the 500-movie catalogue they reference."""
    ratings = spark.range(users * each, numPartitions=1).selectExpr(
        f"id % {users} AS user_id",
        "pmod(xxhash64(id), 500) AS movie_id",
        "double(1 + pmod(xxhash64(id, 1), 5)) AS rating",
        "1400000000 + 60 * id + id % 7 AS ts",
    )
    genres_expr = "concat('Saga', id % 3, '|Farce', id % 2) AS genres"
    return ratings, spark.range(500).selectExpr(
        "id AS movie_id", "string(id) AS title", genres_expr
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        parquet_path = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(parquet_path)).create_view(path.stem)
    return connection


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match ``sql`` run in DuckDB, within floating-point tolerance."""
    assert_same_rows(result.toArrow(), pa.table(connect_duckdb(data_dir).sql(sql)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same schema and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-15, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name
