"""Connected components of links between nodes of any kind that can be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playsync.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links(a, b)``; the root is the smallest node of its component.

    Every node first joins its smallest neighbour.  That settles most small
    components; only links between nodes that joined different ones go on to the
    rounds of :func:`_merged`.  Links with a null are ignored; no links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.dropna().filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    joined = (links.select(F.col("a").alias("node"), F.col("a").alias("parent")).union(links.select("b", "a"))
              .groupBy("node").agg(F.min("parent").alias("parent")).checkpoint())
    ends = (links.join(joined.select(F.col("node").alias("a"), F.col("parent").alias("from")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("parent").alias("to")), "b"))
    open_links = ends.filter("from <> to").select(F.col("from").alias("a"), F.col("to").alias("b"))
    roots = _merged(open_links).withColumnRenamed("node", "parent")
    return joined.join(roots, "parent", "left").select("node", F.coalesce("root", "parent").alias("root"))


def _merged(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links(a, b)``.

    Every node points to a parent, at first its smallest neighbour.  In each round
    a node and its parent move on to the smallest grandparent among the node's
    neighbours and its own, so a chain shortens by half or more.  Rounds are
    checkpointed.
    """
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    parents = near.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("parent")).checkpoint()
    while True:
        above = parents.join(parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand")), "parent")
        beside = (near.join(above.select(F.col("node").alias("b"), "grand"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("grand").alias("beside")))
        moves = above.join(beside, "node").select("node", "parent", F.least("grand", "beside").alias("to"))
        after = (moves.select("node", "to").union(moves.select("parent", "to"))
                 .groupBy("node").agg(F.min("to").alias("parent")).checkpoint())
        if after.join(parents, ["node", "parent"], "left_anti").isEmpty():
            return after.withColumnRenamed("parent", "root")
        parents = after
