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

from shelfcast.operators.frames import join_lookup
from shelfcast.sources.staging import stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_roots = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return join_lookup(edges, min_roots, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    leaf = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        join_lookup(edges, min_roots, ["node"])
        .select(leaf.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return degrees.filter("is_leaf = 1 AND degree > 1").count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    The edge count never grows, and neighbours are reduced by partial aggregation rather than collected into lists.
    """
    left, right = (col(name) for name in pairs.columns)
    edges = pairs.filter(left != right).select(
        greatest(left, right).alias("node"), least(left, right).alias("root")
    )
    edges = stage(edges.distinct(), "components")
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)), "components")
    return edges
