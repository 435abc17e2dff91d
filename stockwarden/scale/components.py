"""Connected components by alternating star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, the
number of edges never grows, and no step collects a node's neighbours into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.scale.joins import lookup_join
from stockwarden.session import materialize, materialize_iteration


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node of its connected component.

    `edges` must have the columns `low` and `high`, with `low < high`.
    """
    edges = materialize(edges.select("low", "high"))
    while not _is_star_forest(edges):
        edges = materialize_iteration(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined.select(F.coalesce("lowest", "low").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _find_min_neighbours(edges), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        F.col("lowest").alias("low"), new_high.alias("high")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
