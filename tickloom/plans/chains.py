"""Traverse chains of edges by pointer doubling, using O(log n) joins for chains of length n."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.plans.scratch import materialize, replace_materialized


def find_reachable_nodes(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``target`` reachable from a root, given acyclic edges with one per ``source``.

    An edge with a null source marks a root. Each iteration advances the reached nodes by one edge
    and doubles the distance that every edge spans, until no path of that length remains.
    """
    is_reached = col("source").isNull()
    edges = materialize(edges)
    while not edges.filter(~is_reached).isEmpty():
        next_hops = edges.select(
            *keys, col("source").alias("target"), col("target").alias("next")
        )
        extended_edges = edges.join(next_hops, [*keys, "target"]).select(
            *keys, "source", col("next").alias("target")
        )
        edges = replace_materialized(
            edges, extended_edges.unionByName(edges.filter(is_reached))
        )
    return edges.select(*keys, "target")
