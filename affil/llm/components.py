"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affil.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in
    ``edges`` (``a``, ``b``).

    In each round every node moves to its smallest neighbour and the edges move
    with it; edges within one node vanish.  A component shrinks at least by half,
    so rounds are few, and all tables stay distributed.
    """
    edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.where("a != b").isEmpty():
        moves = stored(edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
                                              ).alias("e")).groupBy(F.col("e.a").alias("old"))
                       .agg(F.min("e.b").alias("low")).select("old", F.least("old", "low").alias("new")), "moves")
        to_a = moves.select(F.col("old").alias("a"), F.col("new").alias("new_a"))
        to_b = moves.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        labels = stored(labels.join(moves, labels["component"] == moves["old"], "left").select(
            "node", F.coalesce("new", "component").alias("component")), "labels")
        edges = stored(edges.join(to_a, "a").join(to_b, "b").where("new_a != new_b").select(
            F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "edges")
    return labels
