"""Cycles that carry their tables on: against a plain loop, across stops, and after a run that died."""

from __future__ import annotations

import json
import tempfile
from collections import defaultdict

import pytest
from playsync.plans import catch_up, jobs
from playsync.plans.store import TableStore
from playsync.sources.pages import landed
from tests.conftest import data_root

NOW = 1_796_688_000
STATE = ("watched_date", "watched_progress", "watched_position_ticks", "is_favorite")


@pytest.fixture(scope="module")
def inputs(spark):
    return jobs._cycle_inputs(spark, str(data_root() / "sf0.001"))


def new_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")


@pytest.fixture(scope="module")
def finished(spark, inputs):
    store = new_store(spark)
    return store, sorted(catch_up.catch_up_cycles(store, inputs, NOW).collect())


def test_first_cycle_has_the_requests_of_a_single_cycle(spark, finished):
    single = jobs.sync_cycle(spark, str(data_root() / "sf0.001")).collect()
    assert sorted(r[1:] for r in map(tuple, finished[1]) if r[0] == 1) == sorted(map(tuple, single))


def test_stopping_and_resuming_changes_nothing(spark, inputs, finished):
    store = new_store(spark)
    first = catch_up.catch_up_cycles(store, inputs, NOW, most_cycles=1)
    assert {r.cycle_no for r in first.collect()} == {1}
    again = TableStore(spark, store.folder)
    assert sorted(catch_up.catch_up_cycles(again, inputs, NOW).collect()) == finished[1]
    version = again.current()
    assert sorted(catch_up.catch_up_cycles(again, inputs, NOW).collect()) == finished[1]
    assert again.current() == version


def test_a_run_that_dies_before_its_commit_leaves_no_trace(spark, inputs, finished, monkeypatch):
    store = new_store(spark)
    catch_up.take_in_scans(store, inputs)

    def die(*args, **parts):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(store, "commit", die)
        with pytest.raises(RuntimeError):
            catch_up.next_cycle(store, store.current(), NOW)
    assert store.current().number == 1
    assert sorted(catch_up.catch_up_cycles(store, inputs, NOW).collect()) == finished[1]


def test_cursors_follow_the_writes(spark, inputs):
    store = new_store(spark)
    catch_up.catch_up_cycles(store, inputs, NOW, most_cycles=1)
    version = store.current()
    first = defaultdict(lambda: NOW + 1)
    for r in store.read(version, "changelog").collect():
        first[r.server, r.item_type] = min(first[r.server, r.item_type], r.watched_date)
    before = {(r.server, r.item_type): r.last_sync for r in inputs.sync_cursors.collect()}
    lanes = {(r.server, r.item_type) for r in catch_up.writable_lanes(inputs).collect()}
    cached = {r.server for r in store.read(version, "item_cache").select("server").distinct().collect()}
    got = {(r.server, r.item_type): r.last_sync for r in store.read(version, "sync_cursors").collect()}
    for lane, cursor in got.items():
        if lane in first or (lane in lanes and lane[0] in cached):
            assert cursor == first[lane] - 1
        elif lane not in lanes:
            assert cursor == before[lane]


def test_scans_that_land_later_are_taken_in_once(spark, inputs, finished):
    """Half of the accounts' scans land first; the whole log afterwards adds the other half."""
    store, half = new_store(spark), inputs.scan_log.filter("account_id % 2 = 0")
    early = type(inputs)(**{**inputs.__dict__, "scan_log": half, "catalog_pages": landed(
        inputs.catalog_pages.pages.join(half.select("scan_id"), "scan_id", "left_semi"))})
    catch_up.catch_up_cycles(store, early, NOW)
    rows = catch_up.catch_up_cycles(store, inputs, NOW).collect()
    assert sorted(tuple(r)[1:4] for r in rows) == sorted(tuple(r)[1:4] for r in finished[1])
    assert store.read(store.current(), "scans").count() == inputs.scan_log.count()


def test_a_cycle_rewrites_only_rows_that_may_be_written_to(spark, inputs):
    store = new_store(spark)
    before = catch_up.take_in_scans(store, inputs)
    after = catch_up.next_cycle(store, before, NOW)
    kept = [part for part in after.parts["item_cache"] if part in before.parts["item_cache"]]
    lanes = {(r.server, r.item_type) for r in store.read(before, "lanes").collect()}
    donors = {(r.server, r.item_type) for r in spark.read.parquet(*kept).collect()}
    assert donors and not donors & lanes
    title = ["account_id", "item_type", "match_key"]
    written = store.read(after, "changelog").select(*title).distinct()
    assert sorted(store.read(after, "moving").select(*title).distinct().collect()) == sorted(written.collect())
