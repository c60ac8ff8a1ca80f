"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of iterations
grows with the logarithm of a component's size, not its diameter, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.operators.frames import materialize
from logwarden.operators.skew import skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the two-column ``edges``, ignoring self-loops.

    Each component is identified by its minimum node.
    """
    endpoint_cols = edges.columns
    parent_edges = materialize(
        edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("parent"),
        )
        .filter(F.col("node") != F.col("parent"))
        .distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(materialize(_large_star(parent_edges))))
    roots = parent_edges.select(F.col("parent").alias("node"), "parent").distinct()
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = skew_join(edges, grandparents, ["parent"], "left", spread_by=["node"])
    return joined_df.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    joined_df = skew_join(
        edges, _find_min_parents(edges), ["node"], spread_by=["parent"]
    )
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == 0).alias("parents"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("parents") > 0) & (F.col("links") > 1)).isEmpty()
