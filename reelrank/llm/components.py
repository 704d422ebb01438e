"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    when,
)

from reelrank.llm.frames import skew_join_aggregate, materialize_step


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node, where a component's root is its smallest node.

    ``input_edges`` has two non-null columns of the same orderable type. Each step is an aggregation
    and a join, so adjacency lists are never collected. A chain takes a logarithmic number of steps.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = materialize_step(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize_step(_small_star(_large_star(edges)).distinct())
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            count_if(col("other") < col("node")).alias("smaller"),
        )
    )
    return degrees.filter((col("smaller") > 0) & (col("degree") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _symmetrize_edges(edges)
    min_neighbours = neighbours.groupBy("node").agg(
        F.min(least("node", "other")).alias("root")
    )
    larger_neighbours = neighbours.filter(col("other") > col("node"))
    return skew_join_aggregate(larger_neighbours, min_neighbours, "node").select(
        col("other").alias("node"), "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return skew_join_aggregate(edges, min_neighbours, "node").select(
        relinked_node.alias("node"), col("smallest").alias("root")
    )
