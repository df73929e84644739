"""Connected components of large graphs, one pair of joins at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges(id, to)``; the component is its smallest id.

    Each round points the neighbours of every node at the smallest node near
    it, first the larger neighbours, then the smaller ones, until nothing
    changes.  Components become stars in a number of rounds that grows with the
    logarithm of their size.  Rounds are checkpointed.  Loops and repeated edges
    are harmless; null ids are dropped; no edges give no rows.
    """
    links = (edges.dropna().filter("id <> to").select(F.greatest("id", "to").alias("id"), F.least("id", "to").alias("to"))
             .distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("id", "to") % 1_000_003)).first()
        if state == before or not state[0]:
            return links.select("id", F.col("to").alias("component")).union(
                links.select(F.col("to").alias("id"), F.col("to").alias("component"))).distinct()
        before = state
        both = links.union(links.select(F.col("to").alias("id"), F.col("id").alias("to")))
        lowest = both.groupBy("id").agg(F.min("to").alias("low"))
        larger = (both.join(lowest, "id").filter("to > id")
                  .select(F.col("to").alias("id"), F.least("id", "low").alias("to")).distinct())
        lowest = larger.groupBy("id").agg(F.min("to").alias("low"))
        links = (larger.join(lowest, "id").select(F.when(F.col("to") == F.col("low"), F.col("id"))
                                                  .otherwise(F.col("to")).alias("id"), F.col("low").alias("to"))
                 .distinct().checkpoint())
