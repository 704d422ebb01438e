"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, xxhash64

from reelrank.session import overriding, shuffle_partitions
from reelrank.storage.scratch import materialize

# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
# Placeholder for a null id. Sorts after all other ids.
NULL_ID_SENTINEL = (1 << 63) - 1

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> list[Column]:
    """Return the expressions that compute ``DOCUMENT_KEY_COLUMNS`` for a document."""
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def given_id(id_col: str) -> Column:
    """Restore the input id from a key column by mapping the sentinel back to null."""
    return nullif(col(id_col), lit(NULL_ID_SENTINEL))


def pack_rows(documents: DataFrame) -> DataFrame:
    """Select the document key and nest all columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*document_key(), struct("*").alias("row"))


def unpack_rows(packed_df: DataFrame, /, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing or appending the columns in ``result_cols``."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    columns |= {name: value.alias(name) for name, value in result_cols.items()}
    return packed_df.select(*columns.values())


def materialize_step(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files.

    A step's shuffle files can be larger than the corpus, and Spark would keep them until the next
    garbage collection. Once the table is written, they are not needed even after executor loss.
    """
    with overriding(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Group by an INT column of consecutive ids, assigning groups to partitions round-robin.

    Hash partitioning a few large groups would give some tasks several times the work of others.
    """
    return df.repartitionById(shuffle_partitions(df.sparkSession), group_col).groupBy(
        group_col
    )


def skew_join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping key, letting Spark split skewed keys over tasks.

    Spark only splits a skewed join when both sides come directly from a shuffle. The rebalance hint
    stops the join from reusing the aggregate's shuffle.
    """
    return df.join(aggregate_df.hint("rebalance"), on, how)
