"""Exact top-k search by inner product, with a ball tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each
task searches one shard for one block. Shards are searched in rounds of increasing size. After each
round the top matches so far are materialized, and each query's current ``k``-th score becomes its
threshold for the next round, which prunes whole subtrees and returns few rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from reelrank.llm.arrays import expand_ranges
from reelrank.llm.ball_tree import TreeSearch
from reelrank.llm.frames import materialize_step
from reelrank.operators.batches import register_pickle_by_value

# Target number of vector components per shard or query block: 4 MB of doubles.
COMPONENTS_PER_PARTITION = 1 << 19
_WAVE_GROWTH = 16
_QUERY_KEYS = ["query_id", "query_hash"]


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    components_per_partition: int = COMPONENTS_PER_PARTITION,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id, embedding``. Ranks start at 1 and ties go to the smaller id. Scores
    are exact integers if both embeddings are integral, and doubles otherwise. With ``skip_own_id``,
    a query does not match vectors with the same id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate vectors are ranked individually, while duplicate queries are
    deduplicated; distinct queries that share an id get separate results. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    register_pickle_by_value()
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    vectors, num_shards = _hash_partition(
        _usable(vectors, numeric_type), "shard", components_per_partition
    )
    queries, num_blocks = _hash_partition(
        _usable(queries, numeric_type).distinct(), "block", components_per_partition
    )
    queries = queries.withColumnRenamed("vec_id", "query_id").withColumn(
        "query_hash", xxhash64("embedding")
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(
            shard,
            block,
            k,
            skip_own_id,
            np.int64 if numeric_type == "long" else np.float64,
        )

    schema = f"query_id LONG, query_hash LONG, vec_id LONG, score {numeric_type}"
    rank_window = Window.partitionBy(*_QUERY_KEYS).orderBy(desc("score"), "vec_id")
    top_matches = queries.sparkSession.createDataFrame([], f"{schema}, rank INT").limit(
        0
    )
    next_shard = 0
    while next_shard < num_shards:
        last_shard = min(max(next_shard * _WAVE_GROWTH, 1), num_shards) - 1
        thresholds = top_matches.filter(col("rank") == k).select(
            *_QUERY_KEYS, col("score").alias("floor")
        )
        round_queries = queries.join(thresholds, _QUERY_KEYS, "left").withColumn(
            "shard", _explode_range(next_shard, last_shard)
        )
        round_vectors = vectors.filter(col("shard").between(next_shard, last_shard))
        round_vectors = round_vectors.withColumn(
            "block", _explode_range(0, num_blocks - 1)
        ).groupBy("shard", "block")
        matches = round_vectors.cogroup(
            round_queries.groupBy("shard", "block")
        ).applyInArrow(search, schema)
        ranked = matches.unionByName(top_matches.drop("rank")).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_matches = materialize_step(ranked.filter(col("rank") <= k))
        next_shard = last_shard + 1
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _usable(df: DataFrame, numeric_type: str) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{numeric_type}>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return typed.filter(col("vec_id").isNotNull() & is_finite)


def _hash_partition(
    df: DataFrame, partition_col: str, components_per_partition: int
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and assign partition ids by a hash that also spreads identical vectors."""
    df = materialize_step(df)
    row_count, max_dim = df.agg(count("*"), F.max(size("embedding"))).first()
    num_partitions = max(
        math.ceil(row_count * max(max_dim or 0, 1) / components_per_partition), 1
    )
    return (
        df.withColumn(
            partition_col, pmod(xxhash64("vec_id", "embedding"), lit(num_partitions))
        ),
        num_partitions,
    )


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first).cast("long"), lit(last).cast("long")))


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, skip_own_id: bool, dtype: type
) -> pa.Table:
    if not shard.num_rows or not block.num_rows:
        empty_columns = {
            name: np.zeros(0, np.int64) for name in (*_QUERY_KEYS, "vec_id")
        }
        return pa.table(empty_columns | {"score": np.zeros(0, dtype)})
    shard = shard.sort_by("vec_id")
    embeddings = [table["embedding"].combine_chunks() for table in (shard, block)]
    max_dim = max(vectors.value_lengths().to_numpy().max() for vectors in embeddings)
    points, queries = (
        _padded_matrix(vectors, max_dim, dtype) for vectors in embeddings
    )
    thresholds = (
        block["floor"].cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy()
    )
    vec_ids = shard["vec_id"].to_numpy()
    excluded_ids = block["query_id"].to_numpy() if skip_own_id else None
    query_indices, match_indices, scores = TreeSearch(
        points, queries, thresholds, k
    ).run(vec_ids, excluded_ids)
    query_columns = {name: block[name].take(query_indices) for name in _QUERY_KEYS}
    return pa.table(query_columns | {"vec_id": vec_ids[match_indices], "score": scores})


def _padded_matrix(vectors: pa.ListArray, dim: int, dtype: type) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[expand_ranges(np.zeros_like(lengths), lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
