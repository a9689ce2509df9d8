"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from paytide.llm.staging import settle


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node id in its component.

    ``edge_list`` has two columns of node ids. The edge count never grows, and the number of iterations
    is logarithmic in practice. Each iteration is materialized, so losing an executor costs at most one.
    Adjacency lists are never collected: only the minimum neighbour is needed, which is combined map-side.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = settle(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = settle(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points_down").alias("points_down"), count("*").alias("degree")
    )
    return not degrees.filter("points_down = 1 AND degree > 1").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("centre")).agg(
        F.min("root").alias("least")
    )
    joined = edges.join(min_neighbours, col("root") == col("centre"), "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = settle(edges.groupBy("node").agg(F.min("root").alias("least")))
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(relinked_node.alias("node"), col("least").alias("root"))
        .distinct()
    )
