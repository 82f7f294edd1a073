"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
steps is logarithmic in path length. Each step is a per-node minimum followed by a join, so a
node's neighbours are never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ordermart.operators.joins import lookup
from ordermart.sources.storage import materialize, release


def lowest_connected(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, omitting the minimum node itself.

    The edges and the result both have the columns `node` and `lower`, with `lower` < `node`.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)).distinct())
        release(previous_edges)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    return lookup(edges, min_neighbours, "lower").selectExpr(
        "node", "coalesce(lowest, lower) AS lower"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return lookup(edges, _min_neighbours(edges), "node", "inner").selectExpr(
        "if(lower = lowest, node, lower) AS node", "lowest AS lower"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, lower, false) AS (id, looks_down)"
    )
    nodes = endpoints.groupBy("id").agg(
        expr("any(looks_down) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
