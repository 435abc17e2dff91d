"""Parallel linked-list traversal by pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.scale.joins import lookup_join
from stockwarden.session import materialize, materialize_iteration


def find_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return every `node` reachable from the chain heads, which are the rows with a null `origin`.

    `edges` must be acyclic and map each `origin` to at most one `node`. With pointer jumping
    (Wyllie, 1979), each iteration doubles both the distance an edge spans and the visited prefix
    of every chain, so a chain of n nodes takes about log2(n) joins.
    """
    has_origin = F.col("origin").isNotNull()
    edges = materialize(edges.select("origin", "node"))
    while not edges.filter(has_origin).isEmpty():
        successors = edges.filter(has_origin).toDF("node", "further")
        # Advance each edge to its target's successor, and retain the nodes already visited.
        nodes = F.array_compact(F.array(F.when(~has_origin, F.col("node")), "further"))
        next_edges = lookup_join(edges, successors, "node").select(
            "origin", F.explode(nodes).alias("node")
        )
        edges = materialize_iteration(next_edges)
    return edges.select("node")
