"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """The least id that each linked id can reach: (id, component), for links (a, b).

    In each round every id moves to its least neighbour, which leaves one id
    of a star at once and at most half the ids of any shape. Links are only
    aggregated by minimum, so an id with very many links is no burden.
    """
    moves = []
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("to")), "moves")
        moves.append(move)
        left = move.select(F.col("id").alias("a"), F.col("to").alias("new_a"))
        right = move.select(F.col("id").alias("b"), F.col("to").alias("new_b"))
        moved = links.join(left, "a").join(right, "b").where("new_a <> new_b")
        links = stored(moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = moves[0].withColumnRenamed("to", "component")
    for move in moves[1:]:
        step = move.select(F.col("id").alias("component"), "to")
        found = found.join(step, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
    return found
