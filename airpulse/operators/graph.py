"""Connected components of large edge lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse.sinks.staged import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected edges ``(a, b)`` with the smallest id it can reach.

    The graph is contracted round by round: each node moves to the first node among itself and
    its neighbours, edges follow, and those that became loops go. "First" means the smallest id
    in odd rounds, which folds a star around its smallest node at once, and a new random order
    in even rounds, which shortens any chain by a constant factor. So the number of rounds grows
    with the logarithm of the graph, and it runs until no edge is left. Each round works on
    staged tables, so a node with very many edges can be split over tasks.

    Returns ``(id, label)`` for every node with an edge, also one whose only edge is a loop.
    Edges with a null end are ignored; repeated edges count once.
    """
    edges = stage(edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL"), "edges")
    moves: list[DataFrame] = []
    rest = edges
    while not moves or not rest.isEmpty():
        order = F.lit(0) if len(moves) % 2 == 0 else F.xxhash64(F.col("b"), F.lit(len(moves)))
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b"))).unionByName(
            rest.select("a", F.col("a").alias("b"))).unionByName(rest.select(F.col("b").alias("a"), "b"))
        first = both.groupBy("a").agg(F.min(F.struct(order.alias("place"), F.col("b").alias("to"))).alias("first"))
        move = stage(first.select(F.col("a").alias("id"), F.col("first.to").alias("to")), "moves")
        moves.append(move)
        rest = stage(rest.join(move.select(F.col("id").alias("a"), F.col("to").alias("a2")), "a")
                     .join(move.select(F.col("id").alias("b"), F.col("to").alias("b2")), "b")
                     .where("a2 <> b2").select(F.col("a2").alias("a"), F.col("b2").alias("b")).distinct(), "edges")

    def follow(later: DataFrame, move: DataFrame) -> DataFrame:
        onward = later.select(F.col("id").alias("to"), F.col("to").alias("end"))
        return stage(move.join(onward, "to", "left").select("id", F.coalesce("end", "to").alias("to")), "moves")

    ends = reduce(follow, reversed(moves[:-1]), moves[-1])
    smallest = stage(ends.groupBy("to").agg(F.min("id").alias("label")), "labels")
    return ends.join(smallest, "to").select("id", "label")
