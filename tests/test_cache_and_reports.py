"""Cache refresh, gating, reports and sketches against brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from playsync.plans import jobs
from tests import pages_reference as ref
from tests.conftest import data_root, rows_of

FOLDERS = ["sf0.01", "odd"]
ITEM_COLS = ["server", "account_id", "item_type", "local_id", "name", "series_name", "season_name", "imdb_id",
             "tmdb_id", "tvdb_id", "runtime", "watched_date", "watched_progress", "watched_position_ticks",
             "is_favorite", "last_seen"]


def root_of(folder):
    root = data_root() / folder
    if not root.exists():
        pytest.skip(f"{root} is absent")
    return str(root)


def load(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet").collect()


def scan_state(spark, root):
    pages = ref.distinct_pages(load(spark, root, "catalog_pages"))
    scans = {r.scan_id: r for r in load(spark, root, "scan_log")}
    bad = {k[0] for k, p in pages.items() if ref.reason(p.status, p.body) is not None}
    good = {s for s, r in scans.items() if r.ok and s in {k[0] for k in pages} and s not in bad}
    return pages, scans, bad, good


def upserted(spark, root):
    _, scans, _, _ = scan_state(spark, root)
    cache = {(r.server, r.item_type, r.local_id): r.asDict() for r in load(spark, root, "item_cache")}
    best = {}
    for r in jobs.ingest_catalog_pages(spark, root).collect():
        scan = scans[r.scan_id]
        key = (r.server, r.item_type, r.local_id)
        rank = (scan.started_at, scan.scan_id)
        if key not in best or rank > best[key][0]:
            row = r.asDict()
            row.update(account_id=scan.account_id, last_seen=math.floor(scan.started_at.timestamp()))
            best[key] = (rank, row)
    for key, (_, row) in best.items():
        cache[key] = row
    return cache


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_and_refresh(spark, folder):
    root = root_of(folder)
    _, scans, _, good = scan_state(spark, root)
    cache = upserted(spark, root)
    assert rows_of(jobs.upsert_items(spark, root).select(*ITEM_COLS).collect()) == rows_of(
        [tuple(r[c] for c in ITEM_COLS) for r in cache.values()])
    evicted = {}
    for s in good:
        scan = scans[s]
        if not scan.is_full:
            continue
        start = math.floor(scan.started_at.timestamp())
        for key, row in cache.items():
            if key[:2] == (scan.server, scan.item_type) and row["last_seen"] < start:
                if key not in evicted or (start, s) < evicted[key][0]:
                    evicted[key] = ((start, s), row)
    expected = [(*k, v[0][1], v[1]["name"], v[1]["watched_date"], v[1]["last_seen"]) for k, v in evicted.items()]
    assert rows_of(jobs.evicted_items(spark, root).collect()) == rows_of(expected)
    kept = [tuple(r[c] for c in ITEM_COLS) for k, r in cache.items() if k not in evicted]
    assert rows_of(jobs.refresh_item_cache(spark, root).select(*ITEM_COLS).collect()) == rows_of(kept)


@pytest.mark.parametrize("folder", FOLDERS)
def test_gate_and_pending_follow_failed_types(spark, folder):
    root = root_of(folder)
    _, scans, bad, _ = scan_state(spark, root)
    latest = defaultdict(int)
    for r in scans.values():
        latest[r.account_id] = max(latest[r.account_id], r.cycle)
    last = [r for r in scans.values() if r.cycle == latest[r.account_id]]
    failed = {(r.account_id, r.item_type) for r in last if not r.ok or r.scan_id in bad}
    plan = jobs.plan_updates(spark, root).collect()
    gated = [r for r in plan if (r.account_id, r.item_type) not in failed]
    assert rows_of(jobs.gate_failed_scans(spark, root).collect()) == rows_of(gated)
    per_target = defaultdict(int)
    for r in plan:
        per_target[(r.server, r.item_type)] += 1
    scanned = {(r.server, r.item_type) for r in last if (r.account_id, r.item_type) not in failed}
    expected = [(s, t.lower(), per_target[(s, t)]) for s, t in scanned]
    assert rows_of(jobs.pending_counts(spark, root).collect()) == rows_of(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_inventory_counts(spark, folder):
    root = root_of(folder)
    pages, scans, _, good = scan_state(spark, root)
    latest = {}
    for s in good:
        r = scans[s]
        if r.is_full and ((r.server, r.item_type) not in latest
                          or (r.started_at, s) > (latest[(r.server, r.item_type)].started_at,
                                                  latest[(r.server, r.item_type)].scan_id)):
            latest[(r.server, r.item_type)] = r
    expected = [(srv, t.lower(), sum(len(ref.items_of(p)[0]) for k, p in pages.items() if k[0] == r.scan_id),
                 r.started_at) for (srv, t), r in latest.items()]
    assert rows_of(jobs.inventory_counts(spark, root).collect()) == rows_of(expected)


def test_approximate_titles_within_bounds(spark):
    root = root_of("sf0.01")
    exact = defaultdict(set)
    for r in jobs.match_keys(spark, root).collect():
        exact[r.account_id].add((r.item_type, r.match_key))
    got = {r.account_id: r.titles for r in jobs.distinct_titles_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for account, titles in exact.items():
        n = len(titles)
        assert math.floor(n * 0.95) <= got[account] <= math.ceil(n * 1.05)


def test_approximate_quantiles_within_rank_bounds(spark):
    root = root_of("sf0.01")
    calls = {r.call_id: r for r in load(spark, root, "call_log")}
    groups = defaultdict(list)
    import re
    for r in calls.values():
        route = (f"{r.method} " + re.sub(r"(?<=/)[0-9a-fA-F]{32}(?=/|$)", "{id}", r.path)
                 if r.kind == "request" else r.path)
        groups[(r.kind, route)].append(r.seconds)
    got = {(r.kind, r.route): r for r in jobs.latency_quantiles_approx(spark, root).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].calls == n
        for q, v in ((0.5, got[key].p50), (0.95, got[key].p95), (0.99, got[key].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(math.floor(q * n - 0.01 * n) <= k <= math.ceil(q * n + 0.01 * n) for k in ranks)


def test_converge_plans_matches_repeated_plans(spark):
    root = root_of("sf0.01")
    from playsync.operators import reconcile
    from playsync.tables import distinct_items, read_table
    items = distinct_items(read_table(spark, root, "item_cache"))
    rounds, updates, changed = defaultdict(int), defaultdict(int), defaultdict(set)
    rows = items.collect()
    schema = items.schema
    while True:
        current = spark.createDataFrame(rows, schema)
        plan = reconcile.plan_updates(current, unique=True).collect()
        if not plan:
            break
        seen = set()
        for p in plan:
            updates[p.account_id] += 1
            seen.add(p.account_id)
            changed[p.account_id].add((p.server, p.item_type, p.local_id))
        for a in seen:
            rounds[a] += 1
        new = {(p.server, p.item_type, p.local_id): p for p in plan}
        rows = [r if (r.server, r.item_type, r.local_id) not in new else r.__class__(**{
            **r.asDict(), **{c: getattr(new[(r.server, r.item_type, r.local_id)], c)
                             for c in ("watched_date", "watched_progress", "watched_position_ticks", "is_favorite")}})
                for r in rows]
    accounts = {r.account_id for r in rows}
    expected = [(a, rounds[a], updates[a], len(changed[a])) for a in accounts]
    assert rows_of(jobs.converge_plans(spark, root).collect()) == rows_of(expected)


def test_metrics_snapshot_agrees_with_its_parts(spark):
    root = root_of("sf0.01")
    rows = jobs.metrics_snapshot(spark, root).collect()
    by_metric = defaultdict(float)
    for r in rows:
        by_metric[r.metric] += r.value
    inventory = jobs.inventory_counts(spark, root).collect()
    assert by_metric["items_total"] == sum(r["items"] for r in inventory)
    triggers = jobs.trigger_stats(spark, root).collect()
    assert by_metric["triggers_received"] == sum(r.received for r in triggers)
    calls = {(r.metric, r.error, r.path): r.calls for r in jobs.call_stats(spark, root).collect()}
    assert by_metric["requests_total"] == calls[("requests_total", None, None)]


def test_mark_played_requests_target_finished_donors(spark):
    root = root_of("sf0.01")
    got = jobs.mark_played_requests(spark, root).collect()
    assert got and all(r.path == f"/Users/{r.user_id}/PlayedItems/{r.local_id}" and r.body is None for r in got)
    finished = {(r.server, r.item_type, r.local_id) for r in jobs.plan_updates(spark, root).collect()
                if r.watched_date > 0 and r.watched_progress == 0 and r.watched_position_ticks == 0}
    assert {(r.server, r.item_type, r.local_id) for r in got} <= finished


@pytest.mark.parametrize("folder", FOLDERS)
def test_cycle_report(spark, folder):
    root = root_of(folder)
    pages, scans, _, _ = scan_state(spark, root)
    reasons = defaultdict(set)
    for (scan_id, _), p in pages.items():
        why = ref.reason(p.status, p.body)
        if why is not None:
            reasons[scan_id].add(why)
    report = defaultdict(lambda: [0, 0, set()])
    for r in scans.values():
        entry = report[(r.account_id, r.cycle)]
        if not r.ok or r.scan_id in reasons:
            entry[0] += 1
            if r.error is not None:
                entry[2].add(r.error)
            entry[2] |= reasons[r.scan_id]
    calls = {r.call_id: r for r in load(spark, root, "call_log")}
    for c in calls.values():
        key = (c.account_id, c.cycle)
        if key not in report or not (c.kind == "request" and c.method == "POST" and c.path.endswith("/UserData")):
            continue
        if c.code is None or not 200 <= c.code <= 299 or c.error is not None:
            report[key][1] += 1
            if c.error is not None:
                report[key][2].add(c.error)
    expected = [(a, cy, fs, fw, sorted(errs), fs == 0 and fw == 0) for (a, cy), (fs, fw, errs) in report.items()]
    assert rows_of(jobs.cycle_report(spark, root).collect()) == rows_of(expected)


def test_table_with_a_folder_per_key_keeps_every_key(spark, tmp_path):
    """A folder name cannot tell an empty key from a missing one; the returned rows can."""
    from playsync.plans.output import write_version
    rows = [("atlas", 1), ("", 2), (None, 3)]
    got = write_version(spark.createDataFrame(rows, "server string, n int"), "outbox", "server", f"{tmp_path}/outbox", fmt="json")
    assert sorted(got.collect(), key=lambda r: r.n) == rows
    assert (tmp_path / "outbox" / "server=atlas").is_dir()
