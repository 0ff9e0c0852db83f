"""Connected components of a graph of ids.

This follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): large-star and small-star
operations alternate until every component is a star centred on its minimum id. The number of iterations is
polylogarithmic in the size of a component, and no node's adjacency list is ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.operators.frames import union_by_name
from scorelake.operators.joins import lookup
from scorelake.session import write_scratch_table


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` linked to another, with its component's minimum id as ``component``."""
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    edges = write_scratch_table(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = write_scratch_table(_small_star(_large_star(edges)))
    return edges.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood, including the node itself."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(edges, _get_min_neighbours(edges), "high")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    endpoints = union_by_name(
        edges.select(F.col(name).alias("node"), F.lit(name == "high").alias("is_high"))
        for name in edges.columns
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("is_high") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
