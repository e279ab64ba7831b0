"""Connected components of a graph given as a table of edges.

Every round replaces the edges by shorter ones that keep the components:

- large star: each node points its greater neighbours at its least neighbour;
- small star: each node points itself and its lesser neighbours at the least.

Alternating the two turns any graph into stars around each component's least
node in a number of rounds that grows with the logarithm of its size, so a
chain of a thousand links needs about ten rounds and not a thousand.  There is
no limit on rounds: the loop ends when a round changes nothing.

A round is a minimum per node (aggregated on the map side) and an equi-join
whose skewed keys adaptive execution can split, so a node with very many
neighbours does not bind one task.  Each round's edges are written to the
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.session import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _least_neighbour(both).select("node", F.least("node", "least").alias("least"))
    return (
        both.where("b > a")
        .join(least, F.col("a") == F.col("node"))
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = _least_neighbour(edges)
    moved = edges.join(least, F.col("a") == F.col("node")).where("b != least").select(
        F.col("b").alias("a"), F.col("least").alias("b")
    )
    return least.select(F.col("node").alias("a"), F.col("least").alias("b")).unionByName(moved).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` that is not the least
    of its component; ``component`` is the least node reachable.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-loops do not matter, and rows with a NULL end are ignored.
    """
    current = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    before, after = None, _digest(current)
    while before != after:
        before = after
        current = stored(_small_star(_large_star(current)), "edges")
        after = _digest(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
