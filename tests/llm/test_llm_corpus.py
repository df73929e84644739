"""Manifest, importance sampling and repeated lines against plain re-computations.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playsync.llm import importance, merkle_manifest, queries, repeated_lines
from playsync.llm.ranking import with_positions
from tests.conftest import data_root

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", "\n", " \t\n\n x", "Share this page\nOne", "share THIS page \r\nTwo", "\x0b share this page\nÄ\nä",
             "word " * 30_000, "x" * 100_000, "É日本 語, don't 12x", "Share this page\nOne", "a\x85b c\nshare this page"]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``hashes`` and each leaf's siblings (left, right), level by level."""
    paths, held = [[] for _ in hashes], [[k] for k in range(len(hashes))]
    while len(hashes) > 1:
        parents, below = [], []
        for first in range(0, len(hashes), 8):
            run = hashes[first:first + 8]
            for k, leaves in enumerate(held[first:first + 8]):
                for leaf in leaves:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            parents.append(sha(*run))
            below.append([leaf for leaves in held[first:first + 8] for leaf in leaves])
        hashes, held = parents, below
    return hashes[0], paths


def test_manifest_equals_a_plain_tree(spark):
    sizes = {None: 1, "": 3, "de": 8, "en": 700, "fr": 65, "é": 1}
    rows = [(lang, k, "other") for lang, size in sizes.items() for k in range(size)] + [("de", 3, "other"), ("de", None, "other")]
    docs = spark.createDataFrame(rows, "lang string, doc_id long, root string")
    leaves = docs.withColumn("leaf", merkle_manifest.row_digest(F.col("doc_id"), F.col("lang")))
    got = merkle_manifest.build_manifest(leaves, "lang", "doc_id")
    got = got.withColumn("folded", merkle_manifest.fold(F.col("leaf"), F.col("path"))).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    subroots, expected = [], Counter()
    for lang in sizes:
        ids = sorted((r[1] for r in rows if r[0] == lang), key=lambda i: (i is not None, i))
        hashes = [sha(field(i), field(lang)) for i in ids]
        subroot, paths = plain_tree(hashes)
        subroots.append((lang, subroot, list(zip(ids, hashes, paths))))
    root, tops = plain_tree([s for _, s, _ in subroots])
    for (lang, subroot, members), top in zip(subroots, tops):
        for doc_id, leaf, path in members:
            expected[lang, doc_id, leaf, subroot, root, tuple(path + top)] += 1
    assert Counter((r.lang, r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in got) == expected
    assert all(r.folded == root for r in got)
    assert merkle_manifest.build_manifest(leaves.limit(0), "lang", "doc_id").count() == 0


def test_manifest_of_one_row_and_of_one_group(spark):
    for size in (1, 9):
        leaves = spark.range(size).select(F.lit("en").alias("lang"), "id", F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
        got = merkle_manifest.build_manifest(leaves, "lang", "id").collect()
        root, paths = plain_tree([sha(str(k)) for k in range(size)])
        assert {(r.id, r.subroot, r.root, tuple(map(tuple, r.path))) for r in got} == {
            (k, root, root, tuple(paths[k])) for k in range(size)}


def test_tampering_shows_in_the_stored_documents(spark):
    rows = queries.document_manifest(spark, str(data_root() / "sf0.001")).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(str(data_root() / "sf0.001" / "documents.parquet")).collect()}
    assert len({r.root for r in rows}) == 1 and len(rows) == len(texts)
    for r in rows:
        changed = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and texts[r.doc_id] != (texts[r.doc_id] or "").translate(LOWER)
        assert r.verified == (not changed) == (r.folded_root == r.root)


def test_positions_within_groups(spark):
    rows = spark.range(5000).select((F.col("id") % 7 * (F.col("id") % 3)).alias("g"), F.xxhash64("id").alias("v"))
    by_group = {}
    for r in rows.collect():
        by_group.setdefault(r.g, []).append(r.v)
    for r in with_positions(rows.repartition(5), ["v"], ["g"]).collect():
        assert sorted(by_group[r.g])[r.position] == r.v and r.group_size == len(by_group[r.g])


def runs_of(text: str | None) -> tuple[int, list[int]]:
    words = WORDS.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[k:k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_importance_equals_a_plain_computation(spark):
    texts = ODD_TEXTS + [" ".join(f"w{k * j % 97}" for j in range(k)) for k in range(150)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, weight string")
    wanted = ["w1 w2 w3 w4", "W5 w10 w15", None]
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    found, aims = [runs_of(t) for t in texts], Counter(b for t in wanted for b in runs_of(t)[1])
    corpus = Counter(b for _, runs in found for b in runs)
    gain = {b: math.floor(1000 * math.log((aims[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (aims.total() + 10_000))))
            for b in corpus}
    expected = {}
    for k, (_, runs) in enumerate(found):
        drawn, weight = int(sha(f"42:{k}")[:8], 16), sum(gain[b] for b in runs)
        expected[k] = len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
    able = sorted((k for k in expected if found[k][0] >= 20), key=lambda k: (-expected[k][2], k))
    ranks = {k: n + 1 for n, k in enumerate(able[:5 * len(able) // 100])}
    got = importance.draw_like_target(docs, target).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == {
        k: (*values, ranks.get(k)) for k, values in expected.items()}
    assert len(ranks) == 6


def test_importance_without_rows_ids_or_targets(spark):
    schema = "doc_id long, text string"
    none = spark.createDataFrame([], schema)
    assert importance.draw_like_target(none, none).count() == 0
    docs = spark.createDataFrame([(None, "a b " * 20), (1, "a b " * 20), (1, "a b " * 20), (2, None)], schema)
    got = sorted(importance.draw_like_target(docs, none, percent=50).collect(), key=str)
    assert [(r.doc_id, r["rank"]) for r in got if r["rank"]] == [(1, 1)]
    assert [r.score for r in got if r.doc_id is None] == [None]


@pytest.mark.parametrize("shared_keys", [1000, 0])
def test_repeated_lines_equal_a_plain_count(spark, shared_keys):
    texts = ODD_TEXTS * 2 + [f"line {k % 40}\n  \nline {k % 11}\nown {k}" for k in range(200)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_lines string")
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    held = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    got = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(docs.repartition(9), 6, shared_keys=shared_keys).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if held[key(line)] < 6]
        assert (got[k].text, got[k].n_lines, got[k].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert repeated_lines.drop_repeated_lines(docs.limit(0), 6, shared_keys=shared_keys).count() == 0


def test_line_index_counts_over_batches(spark):
    index = repeated_lines.LineIndex(least=5)
    for batch in range(7):  # one line in every batch, one in every second, the others once
        names = ["every", f"own {batch}"] + ["second"] * (batch % 2)
        index.add(spark.createDataFrame([(n.encode(), 1) for n in names], "key binary, documents long"))
    assert {bytes(r.key) for r in index.repeated().collect()} == {b"every"}
    index.add(spark.createDataFrame([(b"second", 2), (b"every", 1)], "key binary, documents long"))
    assert {bytes(r.key) for r in index.repeated().collect()} == {b"every", b"second"}
    assert sum(map(len, index.levels)) < 8
