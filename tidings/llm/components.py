"""Connected components of an edge list, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``, both long).

    In each round every node joins its smallest neighbour and the edges are
    rewritten between the joined groups. Ids that are hashes halve the number of
    groups or better each time, whatever the shape of the graph. ``root`` is one
    of the component's nodes. Edges of a node with itself keep single nodes."""
    edges = materialize(edges.select("a", "b").distinct())
    found = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")))
        if found is None:
            found = joined.toDF("node", "root")
        else:
            step = joined.toDF("root", "to")
            found = found.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        found = materialize(found)
        left = edges.join(joined, "a").select("b", F.col("to").alias("x"))
        left = left.join(joined.toDF("b", "to"), "b").select(F.col("x").alias("a"), F.col("to").alias("b"))
        edges = materialize(left.filter("a != b").distinct())
        if edges.isEmpty():
            break
    # A group can have joined one that joined another in the same round.
    while True:
        step = found.toDF("root", "to")
        shorter = materialize(found.join(step, "root").select("node", F.col("to").alias("root"), (F.col("root") != F.col("to")).alias("moved")))
        found = shorter.select("node", "root")
        if shorter.filter("moved").isEmpty():
            return found
