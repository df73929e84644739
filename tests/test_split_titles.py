"""Split titles and components against plain searches, with long chains and one very large title."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from playsync.operators.components import connected_components
from playsync.operators.split_titles import split_titles
from playsync.tables import ITEM_SCHEMA


def plain_components(links):
    near, root = {}, {}
    for a, b in links:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    for first in sorted(near):
        waiting = [first] if first not in root else []
        while waiting:
            node = waiting.pop()
            if node not in root:
                root[node] = first
                waiting += near[node]
    return root


def test_components_of_chains_and_random_links(spark):
    rng = random.Random(3)
    order = rng.sample(range(1000, 1300), 300)
    links = [*zip(order, order[1:]), (5, 6), (6, 5), *((rng.randrange(900), rng.randrange(900)) for _ in range(500))]
    got = connected_components(spark.createDataFrame([*links, (1, None)], "a int, b int")).collect()
    assert {r.node: r.root for r in got} == plain_components((a, b) for a, b in links if a != b)
    assert len(got) == len({r.node for r in got})
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


def copy(number, server, date, imdb=None, tmdb=None, tvdb=None, kind="Episode", account=1):
    return (server, account, kind, f"id{number}", f"name {number}", "series", "season", imdb, tmdb, tvdb, 10, date, 0.0, 0, False, 1)


def test_split_titles_equal_a_search_of_all_pairs(spark):
    rng = random.Random(5)
    rows = [copy(0, "a", 5), copy(1, "b", 7)]
    for step in range(40):  # one title: each copy shares one ID with the next
        rows += [copy(len(rows), f"s{step % 7}", rng.randrange(9), imdb=step, tmdb=step),
                 copy(len(rows) + 1, f"s{step % 5}", rng.randrange(9), tmdb=step, tvdb=step),
                 copy(len(rows) + 2, f"s{step % 3}", rng.randrange(9), imdb=step + 1, tvdb=step)]
    rows += [copy(len(rows) + k, f"t{k % 11}", rng.randrange(50), imdb=900 if k % 3 else None, tmdb=900 if k % 3 != 1 else None, kind="Movie")
             for k in range(3000)]  # one title with very many copies
    rows += [copy(len(rows) + k, f"u{rng.randrange(4)}", rng.randrange(4), *(rng.choice([None, None, *range(k // 9 * 3, k // 9 * 3 + 3)])
             for _ in range(3)), kind=rng.choice(["Movie", "Episode"]), account=2) for k in range(300)]
    items = spark.createDataFrame(rows + rows[:50], ITEM_SCHEMA)
    got = split_titles(items.repartition(7)).collect()

    links = []
    for n, r in enumerate(rows):
        links += [(("n", n), (r[1], r[2], kind, r[at])) for kind, at in (("imdb", 7), ("tmdb", 8), ("tvdb", 9))
                  if r[at] is not None and (kind != "tvdb" or r[2] == "Episode")]
    name = lambda node: tuple(map(str, node))
    titles = {}
    root = plain_components((name(a), name(b)) for a, b in links)
    for n, r in enumerate(rows):
        if name(("n", n)) in root:
            key = next(f"{kind}_{r[at]}" for kind, at in (("imdb", 7), ("tmdb", 8), ("tvdb", 9)) if r[at] is not None)
            titles.setdefault(root[name(("n", n))], []).append((r[1], r[2], key, r[0], r[11]))
        # Copies without IDs have one key each and are never split.
    expected = []
    for copies in titles.values():
        keys = sorted({c[2] for c in copies})
        if len(keys) > 1:
            held = sum(any(o[2] != c[2] and o[3] != c[3] and o[4] > c[4] for o in copies) for c in copies)
            expected.append((*copies[0][:2], keys[0], keys, len(copies), len({c[3] for c in copies}), held))
    assert sorted(map(tuple, got)) == sorted(expected)
    assert max(r.copies for r in got) == 3000 and max(len(r.match_keys) for r in got) > 40
    assert split_titles(items.filter(F.lit(False))).count() == 0


def test_components_that_touch_only_through_larger_nodes(spark):
    """Nodes that first join different neighbours still end in one component."""
    links = [(1, 9), (2, 9), (2, 8), (3, 8), (3, 7), (20, 21), (30, 31), (30, 32)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 1, 8: 1, 9: 1, 20: 20, 21: 20, 30: 30, 31: 30, 32: 30}


def test_only_ids_and_dates_are_shuffled(spark, monkeypatch):
    """Names stay out of the stored copies, which every later step reads."""
    from playsync.operators import split_titles as module
    seen, distinct_items = [], module.distinct_items
    monkeypatch.setattr(module, "distinct_items", lambda rows: seen.append(rows.columns) or distinct_items(rows))
    module.split_titles(spark.createDataFrame([], ITEM_SCHEMA))
    assert len(seen) == 1 and "name" not in seen[0] and "last_seen" not in seen[0]
