"""Cross-polytope hashing of vectors, for near-duplicates and nearest neighbours.

A pseudo-random rotation, made of random signs and fast Hadamard transforms,
turns a unit vector; its hash is the signed axis it then lies nearest to.
Vectors at a small angle often share that axis.  Multiprobe also looks at the
next nearest axes.

Vectors that are null, zero, or hold null or non-finite components are left out.
Vectors of different lengths never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playsync.llm.components import connected_components
from playsync.llm.linking import link_in_groups, spread


def usable(vector: str) -> str:
    """SQL test for a vector that can be compared."""
    return (f"{vector} is not null and size({vector}) > 0 and not exists({vector}, x -> x is null or isnan(x) "
            f"or abs(x) = double('inf')) and exists({vector}, x -> x <> 0)")


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a double-precision matrix."""
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def rotate(rows: np.ndarray, seed: int) -> np.ndarray:
    """The rows under the pseudo-random rotation number ``seed``."""
    width = 1 << (rows.shape[1] - 1).bit_length()
    out = np.zeros((len(rows), width))
    out[:, :rows.shape[1]] = rows
    signs = np.random.default_rng(seed).choice((-1.0, 1.0), (3, width))
    for flip in signs:
        out *= flip
        half = 1
        while half < width:
            pairs = out.reshape(len(rows), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), width)
            half *= 2
        out /= np.sqrt(width)
    return out


def nearest_axes(rows: np.ndarray, seed: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each rotated row, nearest first."""
    turned = rotate(rows, seed)
    axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :probes]
    return 2 * axes + (np.take_along_axis(turned, axes, axis=1) < 0)


def linked_vectors(cosine: float):
    """Labels the components of a block of vectors."""

    def label(vectors: pa.Array) -> np.ndarray:
        rows = unit(matrix(vectors))
        if len(rows) <= 256:
            near = rows @ rows.T >= cosine
            if near.sum() == len(rows):
                return np.arange(len(rows))
        return spread(len(rows), lambda i, others: others[rows[others] @ rows[i] >= cosine])

    return label


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, tables: int = 6, hashes: int = 2, probes: int = 2,
                    block_rows: int = 8192, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Vectors link when their cosine, in double precision, is at least ``cosine``.
    Each table joins ``hashes`` axes into a bucket; a vector enters the bucket of
    every combination of its ``probes`` nearest axes.  Pairs in a bucket are
    verified.  Links are then counted exactly within each component.

    Equal vectors are one until the end, so copies cost nothing.  Rows that share
    an id are one vector (the smallest).  Unusable vectors, and rows without an
    id, link with nothing.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    named = rows.filter("id is not null").groupBy("id").agg(F.min("vector").alias("vector")).filter(usable("vector"))
    named = named.checkpoint()
    distinct = named.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths = batch.column(0).to_numpy(), pc.list_value_length(batch.column(1)).to_numpy()
            for length in np.unique(lengths).tolist():
                chosen = np.flatnonzero(lengths == length)
                units = unit(matrix(batch.column(1).take(pa.array(chosen))))
                groups = []
                for table in range(tables):
                    codes = np.full((len(chosen), 1), length * tables + table, np.int64)
                    for number in range(hashes):
                        axes = nearest_axes(units, table * hashes + number, probes)
                        codes = (codes[:, :, None] * (4 * length) + axes[:, None, :]).reshape(len(chosen), -1)
                    groups.append(codes)
                groups = np.concatenate(groups, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(groups.ravel()), pa.array(np.repeat(ids[chosen], groups.shape[1])),
                     pa.array(np.full(groups.size, 8 * length))], ["group", "id", "weight"])

    members = distinct.select("id", "vector").mapInArrow(buckets, "group long, id long, weight long")
    edges = link_in_groups(members, distinct.select("id", F.col("vector").alias("payload")), linked_vectors(cosine))
    components = connected_components(edges).checkpoint()

    # Count links inside each component, block against block.
    sizes = (components.groupBy("component").count()
             .select("component", F.ceil(F.col("count") / block_rows).cast("long").alias("blocks")))
    dealt = (components.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("component", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "id"))
    bins = max(1, -(-components.count() // block_rows))

    def count_links(table: pa.Table) -> pa.Table:
        keys = [table.column(c).to_numpy() for c in ("component", "a", "b")]
        order = np.lexsort(keys)
        table = table.take(pa.array(order))
        edges = np.flatnonzero(np.any([np.diff(k[order]) != 0 for k in keys], axis=0)) + 1
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        side = table.column("block").to_numpy() == table.column("a").to_numpy()
        payload, within = table.column("vector").combine_chunks(), (keys[1] == keys[2])[order]
        links = np.zeros(len(ids), np.int64)
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(ids)]):
            units, own, mass = unit(matrix(payload.slice(start, end - start))), side[start:end], copies[start:end]
            halves = [(own, own)] if within[start] else [(own, ~own), (~own, own)]
            for left, right in halves:
                against, weight, places = units[right].T, mass[right], np.flatnonzero(left)
                for first in range(0, len(places), 1024):
                    some = places[first:first + 1024]
                    links[start + some] = (units[some] @ against >= cosine) @ weight
                if within[start]:  # a vector is no link of its own
                    links[start:end][left] -= mass[left]
        return pa.table({"id": ids, "links": links})

    keyed = dealt.join(distinct, "id").withColumn("bin", F.pmod(F.xxhash64("component", "a", "b"), F.lit(bins)))
    links = (keyed.groupBy("bin").applyInArrow(count_links, "id long, links long")
             .groupBy("id").agg(F.sum("links").alias("links")))
    judged = (distinct.join(links, "id", "left").join(components, "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    judged = named.join(judged, "vector").select("id", "n_links", "component_id")
    component = F.coalesce("component_id", "id")
    return rows.select("id").join(judged, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def top_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, count: int,
                 tables: int, probes: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest ``count`` candidates of each query among ``rows``: query ids, row ids, scores.

    Every table files the rows under their nearest axis; a query meets the rows
    filed under its ``probes`` nearest axes, and only those are scored.  A query
    that meets fewer than ``least`` rows is scored against all of them.
    """
    found = []
    unit_queries, unit_rows = unit(queries), unit(rows)
    filed, asked = [], []
    for table in range(tables):
        axes = nearest_axes(unit_rows, table, 1)[:, 0]
        order = np.argsort(axes, kind="stable")
        filed.append((order, np.searchsorted(axes[order], np.arange(4 * rows.shape[1] + 1))))
        asked.append(nearest_axes(unit_queries, table, probes))
    for first in range(0, len(queries), 512):
        some = queries[first:first + 512]
        scores = np.full((len(some), len(rows)), -np.inf)
        for (order, starts), axes in zip(filed, asked):
            axes = axes[first:first + 512]
            for axis in np.unique(axes).tolist():
                members = order[starts[axis]:starts[axis + 1]]
                if len(members):
                    asking = np.flatnonzero((axes == axis).any(axis=1))
                    scores[np.ix_(asking, members)] = some[asking] @ rows[members].T
        short = np.flatnonzero((scores > -np.inf).sum(axis=1) < least)
        scores[short] = some[short] @ rows.T
        scores[query_ids[first:first + 512, None] == ids[None, :]] = -np.inf
        if len(rows) > count:
            limit = np.partition(scores, len(rows) - count, axis=1)[:, len(rows) - count]
        else:
            limit = np.full(len(some), -np.inf)
        # Sums in another order differ in the last digits: keep what may tie.
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(limit), limit, 0)))
        query, row = np.nonzero((scores >= (limit - slack)[:, None]) & np.isfinite(scores))
        exact = np.zeros(len(query))
        for axis in range(rows.shape[1]):
            exact += some[query, axis] * rows[row, axis]
        order = np.lexsort((ids[row], -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < count
        found.append((query_ids[first + query[best]], ids[row[best]], exact[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, tables: int = 16, probes: int = 5,
                       least: int = 600, block_rows: int = 8192, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``id_col`` and ``score`` of each query's nearest rows by inner product.

    Rows and queries are dealt into blocks; every block of queries meets every
    block of rows, and hash tables inside a block pick the candidates, which are
    scored in double precision on the original vectors.  A query with fewer than
    ``least`` candidates in a block meets the whole block, so small tables are
    searched in full and no neighbour is missing.  Ties go to the smaller id.  A query is never its own neighbour; rows that share an id are one vector
    (the smallest).  Unusable vectors and rows without an id take no part.
    """

    def clean(frame: DataFrame) -> DataFrame:
        frame = frame.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return (frame.filter("id is not null").groupBy("id").agg(F.min("vector").alias("vector")).filter(usable("vector"))
                .checkpoint())

    rows, asked = clean(vectors), clean(queries)
    row_blocks, query_blocks = (max(1, -(-frame.count() // block_rows)) for frame in (rows, asked))

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int, asks: bool) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
                .select("a", "b", F.size("vector").alias("width"), F.lit(asks).alias("asks"), "id", "vector"))

    met = dealt(rows, "a", row_blocks, "b", query_blocks, False).union(
        dealt(asked, "b", query_blocks, "a", row_blocks, True))

    def search(table: pa.Table) -> pa.Table:
        asks, ids = table.column("asks").to_numpy(), table.column("id").to_numpy()
        if not asks.any() or asks.all():
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        units = matrix(table.column("vector").combine_chunks())
        query, row, score = top_of_block(units[asks], ids[asks], units[~asks], ids[~asks], count, tables, probes, least)
        return pa.table({"query_id": query, "id": row, "score": score})

    found = met.groupBy("a", "b", "width").applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
