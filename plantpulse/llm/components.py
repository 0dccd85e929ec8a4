"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.config import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, from rows (``a``, ``b``) with 64-bit ids.

    Returns ``node`` and ``component``; nodes without an edge to another one are left out. Every
    round ties neighbours to the smallest node near them, first the larger ones, then the smaller
    ones, until only stars are left. That takes few rounds even for long chains. Edges are written
    to the checkpoint folder after each round.
    """
    work_root(edges.sparkSession)
    edges = directed(edges.select("a", "b"))
    state = None
    while True:
        edges = smaller_to_smallest(larger_to_smallest(edges)).checkpoint()
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = new


def directed(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest one of the node and its neighbours."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    # A node that is only ever the smaller end is itself the smallest of its neighbours.
    tied = edges.join(smallest.withColumnRenamed("a", "b"), "b", "left")
    return directed(tied.select("a", F.coalesce("least", "b").alias("b")).union(
        smallest.select("a", F.col("least").alias("b"))))


def smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Tie a node and all its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    tied = edges.join(smallest, "a")
    return directed(tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        smallest.select("a", F.col("least").alias("b"))))
