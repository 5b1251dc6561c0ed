"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The iteration count
is logarithmic in path length, and no step increases the edge count or collects a node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.runtime import checkpoint


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column undirected edge list to `root`, its component's minimum node.

    Root nodes have no row of their own.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = checkpoint(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour, checkpointed so Spark can split skewed partitions when joining on it."""
    return checkpoint(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = edges.join(_min_neighbours(edges), "node")
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (name, points)")
    degrees = endpoints.groupBy("name").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter("points AND links > 1").isEmpty()
