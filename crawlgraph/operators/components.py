"""Connected components of a graph given as an edge table.

Each pass hangs every node's larger neighbours on the least node around it, and
then its smaller neighbours on the least of them. Groups of any shape, long
chains included, become stars within a number of passes that grows with the
logarithm of their size. The least neighbour is a partially aggregated minimum
and is joined back to the edges, so a hub's edges are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.session import stored


def _stars(edges: DataFrame) -> DataFrame:
    """One pass over distinct edges ``(u, v)`` with ``u > v``."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    # Stored, so that both sides of the join are shuffled and a hub's partition can be split.
    least = stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
    large = stored(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    least = stored(large.groupBy("u").agg(F.min("v").alias("m")))
    small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
    return stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)``: the least node that each node is connected with, in either direction.

    Edges with a null end are left out; a node linked only with itself is a
    component of its own.
    """
    known = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()).distinct())
    stars, before = known.where("u != v"), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        stars, before = _stars(stars), state
    nodes = known.select(F.col("u").alias("node")).union(known.select("v")).distinct()
    return nodes.join(stars.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
