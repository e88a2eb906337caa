"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from nearstock.operators.joins import join_dimension
from nearstock.session import written


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``pairs_df`` is a two-column edge list. No iteration increases the edge count or collects a node's
    neighbours, and the number of iterations grows logarithmically with the longest path.
    """
    edges_df = written(_orient_edges(pairs_df), "edges")
    while not _is_star_forest(edges_df):
        edges_df = written(
            _orient_edges(_small_star(written(_large_star(edges_df), "edges"))), "edges"
        )
    return edges_df


def _orient_edges(pairs_df: DataFrame) -> DataFrame:
    endpoint_columns = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    )
    return edges_df.filter(col("node") != col("root")).distinct()


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("root", "node"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    node_stats_df = (
        _symmetrise_edges(edges_df)
        .groupBy("node")
        .agg(F.min("root").alias("least"), count("*").alias("degree"))
    )
    return node_stats_df.filter(
        (col("least") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def _with_min_neighbour(edges_df: DataFrame, neighbours_df: DataFrame) -> DataFrame:
    return join_dimension(
        edges_df,
        neighbours_df.groupBy("node").agg(F.min("root").alias("least")),
        "node",
        "inner",
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours_df = _with_min_neighbour(
        edges_df.select("root", "node").toDF("node", "larger"),
        _symmetrise_edges(edges_df),
    )
    return larger_neighbours_df.select("larger", least("node", "least")).toDF(
        "node", "root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return _with_min_neighbour(edges_df, edges_df).select(
        relinked_node.alias("moved"), "least"
    )
