"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations is logarithmic in path length, and the edge count never grows. Adjacency lists are never
collected: each step is an aggregation and a join, so node degree is not limited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.operators.joins import skew_safe_join
from touchmark.scratch import pin


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes themselves are omitted.

    ``input_edges`` must have two columns of non-null node ids, in either order.
    """
    node_columns = input_edges.columns
    edges = input_edges.select(
        F.greatest(*node_columns).alias("high"), F.least(*node_columns).alias("low")
    )
    edges = pin(edges.filter("high != low").distinct())
    while True:
        edges = pin(_small_star(_large_star(edges.select("high", "low"))))
        if edges.filter("moved").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = skew_safe_join(
        edges, _lowest_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        skew_safe_join(edges, _lowest_neighbours(edges), ["high"])
        .selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
