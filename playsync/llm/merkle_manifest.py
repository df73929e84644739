"""A Merkle manifest of a data set: one root digest, and for every row the siblings that prove it.

Rows are leaves.  Each group of rows has a tree of its own; the roots of these
trees, the subroots, are the leaves of one last tree.  Every node is labelled with
the interval of leaf positions that it covers.  The labels nest, so a node's parent
is the one node of the next level whose interval contains its own, and its siblings
are what is left of the parent's interval without its own.

The tree is built level by level from the leaves, ``FANOUT`` nodes at a time, and
read back from the top: each level joins the one above it by the stretch of
positions its parents cover.  No task sees more than ``FANOUT`` nodes of a parent,
and each join has about an eighth of the rows of the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playsync.llm.ranking import with_positions
from playsync.plans.output import write_version

FANOUT = 8
NO_PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts put together, as lowercase hex text."""
    return F.sha2(F.concat(*[p.cast("string") for p in parts]) if parts else F.lit(""), 256)


def field(value: Column) -> Column:
    """A value as it enters a leaf: its length in bytes and its text; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """The leaf of a row: no two different rows give the same text to hash."""
    return digest(*map(field, values))


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """All parents, level by level: ``tree, leaves, lo, hi, node`` and their ``children``.

    ``nodes`` are leaves ``tree, leaves, lo, hi, node, row``.  A tree ends at the
    level where one node is left; a tree of one leaf has no parents.
    """
    most, out, width = nodes.agg(F.max("leaves")).first()[0] or 0, [], 1
    while most > width:
        child = F.struct("lo", "hi", "node", *(["row"] if "row" in nodes.columns else []))
        parents = (nodes.filter(F.col("leaves") > width)
                   .groupBy("tree", "leaves", F.floor(F.col("lo") / (width * fanout)).alias("stretch"))
                   .agg(F.array_sort(F.collect_list(child), lambda a, b: (a["lo"] - b["lo"]).cast("int")).alias("children")))
        parents = parents.select(
            "tree", "leaves", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
            digest(F.array_join(F.transform("children", lambda c: c["node"]), "")).alias("node"), "children")
        out.append(write_version(parents, "merkle"))
        nodes, width = out[-1].drop("children"), width * fanout
    return out


def _step(children: Column, lo: Column, hi: Column) -> Column:
    """The siblings of the node that covers ``lo`` to ``hi``: what lies before it and after it in its parent."""
    names = lambda side: F.array_join(F.transform(F.filter(children, side), lambda c: c["node"]), "")
    return F.struct(names(lambda c: c["hi"] <= lo).alias("left"), names(lambda c: c["lo"] >= hi).alias("right"))


def _paths(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``row`` and ``node`` of every leaf with its ``path`` to the root.

    ``tops(tree, subroot, path)`` holds each tree's root and its path from there.
    """
    above = None
    for level in range(len(levels), 0, -1):
        width = fanout ** level
        here = levels[level - 1]
        found = here.filter(F.col("leaves") <= width).join(tops, "tree")
        if above is not None:
            stretch = width * fanout
            parents = above.select("tree", F.floor(F.col("lo") / stretch).alias("stretch"), F.col("lo").alias("from"),
                                   F.col("hi").alias("to"), F.col("children").alias("family"), "subroot",
                                   F.col("path").alias("rest"))
            inner = (here.filter(F.col("leaves") > width).withColumn("stretch", F.floor(F.col("lo") / stretch))
                     .join(parents, ["tree", "stretch"]).filter("from <= lo and hi <= to"))
            found = found.unionByName(inner.select(*here.columns, "subroot", F.concat(
                F.array(_step(F.col("family"), F.col("lo"), F.col("hi"))), F.col("rest")).alias("path")))
        above = found
    single = nodes.filter("leaves = 1").join(tops, "tree").select("row", "node", "subroot", "path")
    if above is None:
        return single
    one = above.select("children", "subroot", "path", F.explode("children").alias("c"))
    return single.unionByName(one.select("c.row", "c.node", "subroot", F.concat(
        F.array(_step(F.col("children"), F.col("c.lo"), F.col("c.hi"))), F.col("path")).alias("path")))


def build_manifest(leaves: DataFrame, group_col: str, order_col: str, leaf_col: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``: the siblings from each leaf up to the root.

    ``leaf_col`` holds each row's digest (see :func:`row_digest`).  Rows with equal
    ``group_col`` form a tree in the order of ``order_col``, nulls first; equal ones
    come in the order of their digests, so repeated rows are leaves of their own
    and give the same root in any input order.  Groups are ordered by the bytes of
    their name, a null group first.  No rows give no manifest.  Columns named like
    the added ones are replaced; all others are kept.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    # A name that is never null and keeps the order, so that plain joins and groups do.
    name = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")).alias("tree")
    rows = leaves.select(name, F.struct(*kept).alias("row"))
    placed = with_positions(rows, [f"row.{order_col}", f"row.{leaf_col}"], ["tree"])

    def as_nodes(positions: DataFrame, node: str) -> DataFrame:
        return positions.select("tree", F.col("group_size").alias("leaves"), F.col("position").alias("lo"),
                                (F.col("position") + 1).alias("hi"), F.col(node).alias("node"), "row")

    nodes = as_nodes(placed, f"row.{leaf_col}")
    levels = _levels(nodes, fanout)
    subroots = nodes.filter("leaves = 1").select("tree", "node")
    for level, parents in enumerate(levels, 1):
        subroots = subroots.unionByName(parents.filter(F.col("leaves") <= fanout ** level).select("tree", "node"))
    # The last tree, over the subroots.
    named = subroots.select(F.lit("").alias("tree"), F.struct("tree", "node").alias("row"))
    top = as_nodes(with_positions(named, ["row.tree"], ["tree"]), "row.node")
    top_levels = _levels(top, fanout)
    root = (top_levels[-1] if top_levels else top).select("tree", F.col("node").alias("subroot"))
    tops = _paths(top, top_levels, root.withColumn("path", F.array().cast(NO_PATH)), fanout)
    tops = tops.select("row.tree", F.col("node").alias("subroot"), F.struct(F.col("subroot").alias("root"), "path").alias("path"))
    tops = write_version(tops.select("tree", F.struct("subroot", "path.root").alias("subroot"), "path.path"), "merkle")
    found = _paths(nodes, levels, tops, fanout)
    return found.select("row.*", "subroot.subroot", "subroot.root", "path")
