"""Connected components of a graph too large for one machine.

Every round points each node at the smallest neighbour it knows, first among
larger neighbours, then among smaller ones, until the edges form stars around
the smallest node of each component. Rounds are written to the checkpoint
folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.operators.ordering import materialize


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Join all larger neighbours of a node, and the node itself, to its smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return (
        both.where("b > a").join(least, "a").where("b != least")
        .select(F.col("least").alias("a"), "b").distinct()
    )


def _among_smaller(edges: DataFrame) -> DataFrame:
    """Join every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b != least").select(F.col("least").alias("a"), "b")
    return moved.union(least.select(F.col("least").alias("a"), F.col("a").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b: long); component is the smallest node reachable.

    Loops, repeats and either direction are allowed; edges with a null are left out.
    """
    current = materialize(edges.toDF("a", "b").where("a != b").distinct())
    last = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last or not state[0]:
            break
        last = state
        current = materialize(_among_smaller(_towards_smallest(current)))
    # Every edge now leads from a component's smallest node to one of the others.
    return current.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        current.select("a", F.col("a").alias("component")).distinct()
    )
