"""Vector operators against brute force."""

from __future__ import annotations

import inspect

import numpy as np
import pyarrow.parquet as pq
import pytest

from playsync.llm import cross_polytope
from playsync.llm.components import connected_components
from tests.conftest import data_root

SCHEMA = "vec_id long, embedding array<float>, component long"


def made_up_vectors(seed=1):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(700, 64))
    for k in range(100, 300):  # one large group of near copies
        rows[k] = rows[100] + rng.normal(size=64) * 0.12
    for k in range(300, 340):  # looser groups, near the threshold
        rows[k] = rows[300 + k % 8] + rng.normal(size=64) * 0.2
    rows[400:450] = rows[400]
    rows[460] = rows[461] * 3
    return rows.astype(np.float32)


def frame(spark, rows):
    data = [(k, [float(x) for x in r], 1) for k, r in enumerate(rows)]
    data += [(5000, None, 1), (5001, [0.0] * 64, 1), (5002, [float("nan")] * 64, 1), (5003, [None] + [1.0] * 63, 1),
             (5004, [float("inf")] * 64, 1), (5005, [], 1), (5006, [1.0, 2.0], 1), (None, [1.0] * 64, 1)]
    return spark.createDataFrame(data, SCHEMA)


def test_near_duplicates_equal_brute_force(spark):
    rows = made_up_vectors()
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    linked = units @ units.T >= 0.95
    component = np.arange(len(rows))
    while True:
        lower = np.where(linked, component[None, :], len(rows)).min(axis=1)
        if (lower == component).all():
            break
        component = lower
    for block_rows in (8192, 64):
        got = {r.vec_id: r for r in cross_polytope.near_duplicates(frame(spark, rows), block_rows=block_rows).collect()}
        assert [got[k].n_links for k in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
        assert [got[k].component_id for k in range(len(rows))] == component.tolist()
        assert all(got[k].n_links == 0 and got[k].component_id == k and got[k].kept for k in range(5000, 5007))
        assert got[None].component_id is None


def test_nearest_neighbours_recall_and_ties(spark):
    rows = made_up_vectors(2)
    vectors = frame(spark, rows)
    got = {}
    for r in cross_polytope.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), block_rows=300).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    exact = rows.astype(float)
    hits = wanted = 0
    for query in range(0, len(rows), 20):
        scores = exact @ exact[query]
        order = sorted((k for k in range(len(rows)) if k != query), key=lambda k: (-round(scores[k], 9), k))[:20]
        found = sorted(got[query])
        assert [r for r, _, _ in found] == list(range(1, 21))
        assert all(abs(s - scores[v]) < 1e-9 for _, v, s in found)
        hits += len({v for _, v, _ in found} & set(order))
        wanted += 20
    assert hits / wanted >= 0.9
    assert [v for _, v, _ in sorted(got[400])] == list(range(401, 421))
    assert not set(got) & set(range(5000, 5007))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_recall_on_stored_vectors(size):
    table = pq.read_table(data_root() / size / "embeddings.parquet")
    ids, rows = table["vec_id"].to_numpy(), np.array(table["embedding"].to_pylist(), float)
    asks = ids % 20 == 0
    settings = {k: p.default for k, p in inspect.signature(cross_polytope.nearest_neighbours).parameters.items()}
    for some in (slice(None), slice(21)):
        queries, query_ids = rows[some][asks[some]], ids[some][asks[some]]
        query, row, _ = cross_polytope.top_of_block(queries, query_ids, rows[some], ids[some],
                                                    *(settings[k] for k in ("count", "tables", "probes", "least")))
        scores = np.where(query_ids[:, None] == ids[some], -np.inf, queries @ rows[some].T)
        best = {(q, v) for q, order in zip(query_ids, np.argsort(-scores, axis=1)[:, :20]) for v in ids[some][order]}
        assert len(query) == len(best)
        assert len(best & set(zip(query, row))) >= (0.9 if len(rows[some]) > 21 else 1) * len(best)


def test_no_vectors(spark):
    none = frame(spark, made_up_vectors()[:1]).limit(0)
    assert cross_polytope.near_duplicates(none).count() == 0
    assert cross_polytope.nearest_neighbours(none, none).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(40).selectExpr("id", "id + 1 as to").union(spark.sql("select 900L, 901L union all select null, 3L"))
    got = {r.id: r.component for r in connected_components(chain).collect()}
    assert got == {k: 0 for k in range(41)} | {900: 900, 901: 900}
