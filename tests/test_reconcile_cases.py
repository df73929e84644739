"""The reconciliation rules on small catalogues built by the tests.

Rows are invented for the tests: three servers loft, barn and quay hold one copy
of a title each, and the target is loft.
"""

from __future__ import annotations

import json

import pytest

from playsync.operators import reconcile
from playsync.tables import ITEM_SCHEMA

EARLY = 1704186000  # 2024-01-02T09:00:00Z
LATE = 1711962000  # 2024-04-01T09:00:00Z
PROGRESS, TICKS = 37.5, 4200000000


def item(server, local_id, date, plus=False, fav=False, item_type="Movie", name="Harbour Lights",
         series="", season="", imdb=9100417, tmdb=88123, tvdb=None, runtime=5000, account=1):
    return (server, account, item_type, local_id, name, series, season, imdb, tmdb, tvdb, runtime,
            date, PROGRESS if plus else 0.0, TICKS if plus else 0, fav, 1760000000)


def episode(server, local_id, date, plus=False, fav=False):
    return item(server, local_id, date, plus, fav, item_type="Episode", name="The Tide Table",
                series="Lock Keepers", season="Season 2")


def plan_for(spark, rows, target="loft"):
    df = spark.createDataFrame(rows, ITEM_SCHEMA)
    return [r.asDict() for r in reconcile.plan_updates(df).filter(f"server = '{target}'").collect()]


CASES = [
    # (loft, barn, quay) as (date, plus, fav); expected donor or None
    ("nothing played", [(0, False, False), (0, False, False), (0, False, False)], None),
    ("played on one other server", [(0, False, False), (EARLY, True, True), (0, False, False)], "barn"),
    ("played only on the target", [(EARLY, True, False), (0, False, False), (0, False, False)], None),
    ("another server is newest", [(EARLY, False, False), (LATE, True, True), (EARLY, False, False)], "barn"),
    ("the target is newest", [(LATE, False, False), (EARLY, True, False), (EARLY, False, False)], None),
    ("same date, other progress", [(EARLY, False, False), (EARLY, True, False), (EARLY, False, False)], None),
]


@pytest.mark.parametrize("make", [item, episode], ids=["movie", "episode"])
@pytest.mark.parametrize("label,states,donor", CASES, ids=[c[0] for c in CASES])
def test_three_server_cases(spark, make, label, states, donor):
    rows = [make(s, f"copy{i}", *state) for i, (s, state) in enumerate(zip(["loft", "barn", "quay"], states))]
    got = plan_for(spark, rows)
    if donor is None:
        assert got == []
        return
    (row,) = got
    src = dict(zip(["loft", "barn", "quay"], states))[donor]
    assert row["local_id"] == "copy0" and row["source_server"] == donor
    assert (row["watched_date"], row["watched_progress"], row["watched_position_ticks"], row["is_favorite"]) == (
        src[0], PROGRESS if src[1] else 0.0, TICKS if src[1] else 0, src[2])


def test_only_the_best_id_counts(spark):
    rows = [item("a", "1", 0, imdb=1, tmdb=2), item("b", "2", 50, imdb=None, tmdb=2)]
    assert plan_for(spark, rows, "a") == []


def test_fallback_needs_exact_runtime(spark):
    rows = [item("a", "1", 0, imdb=None, tmdb=None, runtime=5000),
            item("b", "2", 50, imdb=None, tmdb=None, runtime=5001)]
    assert plan_for(spark, rows, "a") == []


def test_fallback_does_not_escape_underscores(spark):
    base = dict(item_type="Episode", imdb=None, tmdb=None, season="S1", runtime=7)
    rows = [item("a", "1", 0, name="x_y", series="z", **base),
            item("b", "2", 50, name="x", series="y_z", **base)]
    assert [r["source_server"] for r in plan_for(spark, rows, "a")] == ["b"]


def test_movie_never_matches_episode(spark):
    rows = [item("a", "1", 0, imdb=1), item("b", "2", 50, imdb=1, item_type="Episode")]
    assert plan_for(spark, rows, "a") == []


def test_each_local_copy_is_compared_with_the_best_remote_row(spark):
    rows = [item("a", "1", 100), item("a", "2", 0), item("b", "3", 50)]
    df = spark.createDataFrame(rows, ITEM_SCHEMA)
    got = {(r.server, r.local_id): r.watched_date for r in reconcile.plan_updates(df).collect()}
    assert got == {("a", "2"): 50, ("b", "3"): 100}


def test_tied_donors_go_to_the_lowest_server_whole_record(spark):
    rows = [item("a", "1", 0), item("c", "3", 50, plus=True), item("b", "2", 50, fav=True)]
    (row,) = plan_for(spark, rows, "a")
    assert (row["source_server"], row["is_favorite"], row["watched_progress"]) == ("b", True, 0.0)


def test_repeated_rows_count_once(spark):
    rows = [item("a", "1", 0), item("a", "1", 0), item("b", "2", 50), item("b", "2", 50)]
    assert len(plan_for(spark, rows, "a")) == 1


def test_accounts_never_mix(spark):
    rows = [item("a", "1", 0, account=1), item("b", "2", 50, account=2)]
    assert plan_for(spark, rows, "a") == []


def test_applying_the_plan_twice_settles(spark):
    rows = [item("a", "1", 100), item("a", "2", 0), item("b", "3", 50), item("c", "4", 70, plus=True)]
    cache = spark.createDataFrame(rows, ITEM_SCHEMA)
    for _ in range(3):
        plan = reconcile.plan_updates(cache)
        if plan.isEmpty():
            break
        before = {(r.server, r.local_id): r.watched_date for r in cache.collect()}
        cache = reconcile.apply_plan(cache, plan)
        after = {(r.server, r.local_id): r.watched_date for r in cache.collect()}
        assert all(after[k] >= before[k] for k in before)
    assert reconcile.plan_updates(cache).isEmpty()
    assert {r.watched_date for r in cache.collect()} == {100}


def test_plan_and_apply_on_keys_and_dates_alone(spark):
    """Who needs an update depends on keys and dates, so a cache without names and progress will do."""
    from playsync.operators.reconcile import apply_plan, plan_updates
    items = spark.createDataFrame([("a", 1, "Movie", "1", "imdb_5", 100), ("b", 1, "Movie", "2", "imdb_5", 0)],
                                  "server string, account_id long, item_type string, local_id string, match_key string, watched_date long")
    plan = plan_updates(items, unique=True)
    assert [(r.server, r.source_server, r.watched_date) for r in plan.collect()] == [("b", "a", 100)]
    after = apply_plan(items, plan)
    assert set(after.columns) == set(items.columns) and {r.watched_date for r in after.collect()} == {100}
