"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.plans.lineage import Store


def connected_components(edge_list: DataFrame, store: Store) -> DataFrame:
    """Map each `doc_id` to its component's minimum id, as `component_id`. The minimum node itself gets no row.

    `edge_list` has two id columns. The edge count never grows and every step is an aggregation and a join, so
    components can be of any size. Each iteration is materialized, so losing an executor recomputes at most one.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = store(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(edges):
        # Link each node's larger neighbours (large-star), then smaller ones (small-star), to its neighbourhood minimum.
        large_star = lookup_join(
            edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
        )
        edges = large_star.selectExpr("high", "coalesce(least, low) AS low").distinct()
        small_star = lookup_join(edges, _min_neighbours(edges), ["high"], how="inner")
        edges = store(
            small_star.selectExpr(
                "if(low = least, high, low) AS high", "least AS low"
            ).distinct()
        )
    return edges.toDF("doc_id", "component_id")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(points) = 1 AND count(*) > 1 AS inner"))
        .filter("`inner`")
        .isEmpty()
    )
