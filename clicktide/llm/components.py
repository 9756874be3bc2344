"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges are stored as (``high``, ``low``) node pairs. Each step is one aggregation and one join, so adjacency lists are
never collected. Neither step increases the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.runtime import skew_join_totals, materialize_step
from clicktide.storage import Folder


def _min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = skew_join_totals(
        edges_df, _min_neighbours(edges_df, "low"), "low", "left"
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = skew_join_totals(edges_df, _min_neighbours(edges_df, "high"), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees_df.filter("is_high = 1 AND degree > 1").count() == 0


def connected_components(pairs_df: DataFrame, scratch: Folder) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by the minimum reachable node.

    Component roots are omitted from the result. Edges with a null endpoint and self-loops are ignored. Each iteration
    is materialized in ``scratch``, which must outlive the returned DataFrame.
    """
    edges_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("high"),
        F.least(*pairs_df.columns).alias("low"),
    )
    edges_df = materialize_step(edges_df.filter("high > low"), "links", scratch)
    while not _is_star_forest(edges_df):
        edges_df = materialize_step(small_star(large_star(edges_df)), "stars", scratch)
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("component"))
