"""Connected components of a graph that no single task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stage


def components(links: DataFrame) -> DataFrame:
    """Group linked nodes: ``(a, b)`` links in, ``(id, component)`` out.

    ``component`` is the smallest id of the group; only linked nodes appear.
    In each round every node moves to the neighbour (or itself) of least random
    priority, and the links are redrawn between the places that remain.  Their
    number falls by a constant factor a round, chains included.
    """
    links = stage(links.filter("a != b").select("a", "b").distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("at", F.col("id"))
    rounds = 0
    while not links.isEmpty():
        rounds += 1
        ends = links.select(F.explode(F.array(
            F.struct(F.col("a").alias("at"), F.col("b").alias("other")),
            F.struct(F.col("b").alias("at"), F.col("a").alias("other")),
        )).alias("end")).select("end.*")
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(rounds)).alias("priority"), node.alias("node"))
        moves = stage(
            ends.groupBy("at").agg(F.min(rank(F.col("other"))).alias("best"))
            .select("at", F.least("best", rank(F.col("at")))["node"].alias("to")),
            "moves",
        )
        for end in ("a", "b"):
            moved = moves.select(F.col("at").alias(end), F.col("to").alias(f"to_{end}"))
            links = links.join(moved, end)
        links = stage(
            links.filter("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links"
        )
        labels = labels.join(moves, "at", "left").select("id", F.coalesce("to", "at").alias("at"))
    labels = stage(labels, "labels")
    names = stage(labels.groupBy("at").agg(F.min("id").alias("component")), "component-names")
    return labels.join(names, "at").select("id", "component")
