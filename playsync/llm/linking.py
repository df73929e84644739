"""Exact links among the rows of candidate groups of any size.

Groups are cut into blocks of bounded weight.  A block is searched breadth
first: a row reached once is never compared again, so a group of near copies
costs little more than one pass over it.

A group of several blocks gets one pivot row, copied into each block.  Rows
connected to the pivot form one component across all blocks.  Only the others,
the outsiders, are then compared with the rest of their group, block by block.
A link that this misses would join two rows that are both connected to the
pivot, and so in one component already.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_WEIGHT = 8_000_000
KEY = "group long, block long, part long"


def lookup(ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """A checkpointed list of ids, marked for broadcast when it has at most ``most`` rows.

    Joined that way, the other side is not shuffled; a longer list is joined by a shuffle.
    """
    return F.broadcast(ids) if ids.limit(most + 1).count() <= most else ids


def spread(count: int, neighbours: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Component numbers of ``count`` rows.

    ``neighbours(i, others)`` returns those of ``others`` that link with row ``i``.
    """
    labels = np.full(count, -1)
    waiting = np.arange(count)
    while len(waiting):
        first, waiting = waiting[0], waiting[1:]
        labels[first], reached = first, [first]
        while reached and len(waiting):
            found = neighbours(reached.pop(), waiting)
            if len(found):
                labels[found] = first
                reached.extend(found.tolist())
                waiting = waiting[labels[waiting] < 0]
    return labels


def _search(keyed: DataFrame, label: Callable[[pa.Array], np.ndarray], weight: int) -> DataFrame:
    """``(group, id, to, attached)``: each row's smallest linked id in its block, and whether it reaches the pivot."""
    total = keyed.agg(F.sum("weight")).first()[0] or 0
    # Groups fall into bins by chance; with an average of half a block, few bins hold several.
    bins = max(1, -(-2 * total // weight))

    def one_bin(table: pa.Table) -> pa.Table:
        keys = [table.column(c).to_numpy() for c in ("group", "block", "part")]
        order = np.lexsort(keys)
        table = table.take(pa.array(order))
        keys = [k[order] for k in keys]
        ids, pivot = table.column("id").to_numpy(), table.column("pivot").to_numpy()
        payload = table.column("payload").combine_chunks()
        edges = np.flatnonzero(np.any([np.diff(k) != 0 for k in keys], axis=0)) + 1
        to, attached = ids.copy(), np.zeros(len(ids), bool)
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(ids)]):
            if end - start > 1:
                labels = label(payload.slice(start, end - start))
                lowest = np.full(end - start, np.iinfo(np.int64).max)
                np.minimum.at(lowest, labels, ids[start:end])
                to[start:end] = lowest[labels]
                reached = np.zeros(end - start, bool)
                reached[labels[pivot[start:end]]] = True
                attached[start:end] = reached[labels]
        del table, payload
        pa.default_memory_pool().release_unused()
        return pa.table({"group": keys[0], "id": ids, "to": to, "attached": attached})

    return (keyed.withColumn("bin", F.pmod(F.xxhash64("group", "block", "part"), F.lit(bins)))
            .groupBy("bin").applyInArrow(one_bin, "group long, id long, to long, attached boolean"))


def link_in_groups(members: DataFrame, payload: DataFrame, label: Callable[[pa.Array], np.ndarray],
                   block_weight: int = BLOCK_WEIGHT) -> DataFrame:
    """Edges ``(id, to)`` that connect exactly the rows that links connect within a group.

    ``members(group, id, weight)`` lists each group's rows and their size in
    bytes, ``payload(id, payload)`` what ``label`` compares; it returns component
    numbers for the payloads of one block.  Groups of one row are skipped.
    """
    members = members.checkpoint()
    sizes = (members.groupBy("group").agg(F.count("*").alias("rows"), F.sum("weight").alias("total"),
                                          F.min(F.struct(F.xxhash64("id").alias("h"), "id", "weight")).alias("pivot"))
             .filter("rows > 1").withColumn("blocks", F.ceil(F.col("total") / block_weight).cast("long")))
    dealt = (members.join(sizes.select("group", "blocks"), "group")
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).checkpoint())
    keyed = dealt.select("group", "block", F.lit(0).cast("long").alias("part"), "id", "weight", F.lit(False).alias("pivot"))
    large = sizes.filter("blocks > 1").checkpoint()
    split = not large.isEmpty()
    if split:
        pivots = large.select("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                              F.lit(0).cast("long").alias("part"), "pivot.id", "pivot.weight", F.lit(True).alias("pivot"))
        keyed = keyed.unionByName(pivots)
    found = _search(keyed.join(payload, "id"), label, block_weight)
    if not split:
        return found.filter("id <> to").select("id", "to")
    found = found.checkpoint()
    edges = found.filter("id <> to").select("id", "to")
    outside = (found.join(large.select("group", "blocks"), "group").filter("not attached").select("group", "id").distinct()
               .join(dealt, ["group", "id"]).checkpoint())
    parts = (outside.groupBy("group").agg(F.ceil(F.sum("weight") / block_weight).cast("long").alias("parts")))
    if parts.isEmpty():
        return edges
    first = F.lit(0).cast("long")
    rest = (dealt.join(parts, "group").withColumn("part", F.explode(F.sequence(first, F.col("parts") - 1)))
            .select("group", "block", "part", "id", "weight", F.lit(False).alias("pivot")))
    guests = (outside.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")))
              .withColumn("block", F.explode(F.sequence(first, F.col("blocks") - 1)))
              .select("group", "block", "part", "id", "weight", F.lit(False).alias("pivot")))
    met = _search(rest.unionByName(guests).join(payload, "id"), label, block_weight)
    return edges.union(met.filter("id <> to").select("id", "to"))
