"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): its component's smallest node.

    Each round points every node at its smallest neighbour, or at that one's choice, and contracts
    the edges accordingly, until none is left. Minima are taken before the shuffle, so a node with
    many edges is no burden to one task.
    """
    edges = materialize(edges.select("a", "b").filter("a <> b").distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    found = nodes.select("node", F.col("node").alias("component"))
    while not edges.isEmpty():
        near = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min("b").alias("near"))
        near = near.select(F.col("a").alias("node"), F.least("a", "near").alias("to"))
        after = near.select(F.col("node").alias("to"), F.col("to").alias("next"))
        step = materialize(near.join(after, "to").select("node", F.least("to", "next").alias("to")))
        found = materialize(
            found.join(step.withColumnRenamed("node", "component"), "component", "left")
            .select("node", F.coalesce("to", "component").alias("component"))
        )
        edges = materialize(
            edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("new_a")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("new_b")), "b")
            .filter("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct()
        )
    return found
