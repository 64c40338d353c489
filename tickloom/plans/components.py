"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
)

from tickloom.plans.scratch import materialize, replace_materialized


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` is a two-column undirected edge list. Roots have no row of their own in the result.
    The number of iterations grows logarithmically with path length.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    directed_edges = materialize(_drop_self_loops_and_duplicates(directed_edges))
    while not _is_star_forest(directed_edges):
        directed_edges = replace_materialized(
            directed_edges,
            _drop_self_loops_and_duplicates(_small_star(_large_star(directed_edges))),
        )
    return directed_edges


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "name")
    has_smaller_neighbour = bool_or(col("end") == "node")
    node_flags = endpoints.groupBy("name").agg(
        (has_smaller_neighbour & (count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    root = coalesce("least", "root").alias("root")
    return edges.join(min_neighbours, "root", "left").select("node", root)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return edges.join(_min_neighbours(edges), "node").select(
        explode(array("node", "root")).alias("node"), col("least").alias("root")
    )
