"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). A chain of n nodes
takes about log n iterations, the edge count never grows, and the neighbours of a high-degree node
are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.operators.joins import null_safe_join
from deskwatch.workspace import stage


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined_df = null_safe_join(edges, min_neighbours_df, ["neighbour"], "left")
    return joined_df.select("node", F.coalesce("least", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    source_node = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    joined_df = null_safe_join(edges, _min_neighbours(edges), ["node"])
    return joined_df.select(
        source_node.alias("node"), F.col("least").alias("neighbour")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("neighbour") < F.col("node")).alias("has_lesser"),
        )
    )
    return degrees_df.where(F.col("has_lesser") & (F.col("degree") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with ``component``, the smallest node in its component."""
    endpoint_columns = edge_list.columns
    # Orient every edge from its larger endpoint to its smaller one.
    edges_df = edge_list.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("neighbour"),
    )
    edges_df = edges_df.where(F.col("node") != F.col("neighbour"))
    while True:
        edges_df = stage(_small_star(_large_star(edges_df)), "components")
        if _is_star_forest(edges_df):
            roots_df = edges_df.select("neighbour", "neighbour").distinct()
            return edges_df.union(roots_df).withColumnRenamed("neighbour", "component")
