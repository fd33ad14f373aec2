"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step needs only the minimum neighbour of each node. This is aggregated and joined back, so no
task collects all neighbours of a high-degree node. The edge count never increases, and the number
of iterations grows logarithmically with component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.toolkit.joins import attach
from gustline.toolkit.scratch import materialize


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) as (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each edge's ``high`` node to the minimum neighbour of its ``low`` node."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return attach(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) as low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined_df = attach(edges, min_neighbours, ["high"])
    return joined_df.selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    edges_by_node = _symmetrise_edges(edges).groupBy("node")
    violates_star = F.expr("count(*) > 1 and bool_or(other < node)")
    return edges_by_node.agg(violates_star.alias("tangled")).filter("tangled").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node of its component as ``root``.

    Input edges have the columns ``(node, other)``. Self-loops are ignored.
    """
    edges = materialize(
        input_edges.filter("node != other")
        .selectExpr("greatest(node, other) as high", "least(node, other) as low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select("low").distinct().selectExpr("low as node", "low as root")
    return edges.selectExpr("high as node", "low as root").unionByName(roots)
