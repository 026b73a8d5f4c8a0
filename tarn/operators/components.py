"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows,
and a chain of any length converges in a polylogarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, greatest, least, when

from tarn.operators.joins import is_small, with_group_summary
from tarn.scratch import checkpoint


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots themselves get no row.

    ``input_edges`` must have two non-null columns of the same orderable type. Edges are treated as undirected.
    """
    endpoints = input_edges.toDF("one", "other").filter(col("one") != col("other"))
    edges = endpoints.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        can_broadcast = is_small(edges)
        edges = checkpoint(
            _small_star(_large_star(edges, can_broadcast), can_broadcast)
        )
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").union(edges.select("root", "node"))


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges), can_broadcast)
        .filter(col("neighbour") > col("node"))
        .select(col("neighbour").alias("node"), least("node", "smallest").alias("root"))
    )


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("neighbour") == col("smallest"), col("node")).otherwise(
        col("neighbour")
    )
    return (
        _with_min_neighbour(edges.toDF("node", "neighbour"), can_broadcast)
        .select(source_node.alias("node"), col("smallest").alias("root"))
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Add each node's ``smallest`` neighbour. A small edge set has few nodes, so it needs no second size check."""
    min_neighbour = F.min("neighbour").alias("smallest")
    if can_broadcast:
        return edges.join(broadcast(edges.groupBy("node").agg(min_neighbour)), "node")
    return with_group_summary(checkpoint(edges), ["node"], [min_neighbour])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    has_smaller_neighbour = bool_or(col("neighbour") < col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_smaller_neighbour & (count("*") > 1)).alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()
