"""Edge cases on inputs built by the tests: pages, triggers, sends and skew.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

import pytest

from playsync.operators import reconcile
from playsync.operators.matching import distinct_titles_approx
from playsync.operators.throttle import throttle_decisions
from playsync.sources.pages import page_rejects, read_item_pages
from playsync.streaming.common import path_exists
from playsync.tables import ITEM_SCHEMA

PAGE_COLS = "scan_id bigint, account_id bigint, server string, item_type string, start_index bigint, " \
            "page_size int, fetched_at timestamp, status int, body string"


def page(spark, bodies):
    now = dt.datetime(2026, 1, 1)
    rows = [(1, 1, "a", "Movie", i * 2, 2, now, status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGE_COLS)


def item_json(date=None, **extra):
    it = {"Name": "x", "Id": "i1", "UserData": {"PlaybackPositionTicks": 1, "PlayedPercentage": 2.5,
                                               "IsFavorite": False, "Played": True}}
    if date is not None:
        it["UserData"]["LastPlayedDate"] = date
    it.update(extra)
    return it


def test_page_reasons(spark):
    good = json.dumps({"Items": [item_json("2025-06-15T17:00:00+02:00")], "TotalRecordCount": 1})
    bodies = [
        (None, None),
        (500, None),
        (200, good[:-5]),                                                      # truncated
        (200, json.dumps({"Items": [item_json(RunTimeTicks=1.5)]})),          # not a whole number
        (200, json.dumps({"Items": [item_json(ProviderIds="tt1")]})),         # not an object
        (200, json.dumps([{"Items": []}])),                                   # not an object at the top
        (200, good + " trailing"),
        (200, json.dumps({"Items": [item_json("2025-06-15")]})),              # bare date
        (200, json.dumps({"Items": [item_json("junk")]})),
        (200, good),
        (200, json.dumps({"Items": [item_json("0001-01-01T00:00:00Z", ProviderIds={"IMDB": "tt1"})]})),
    ]
    got = {r.start_index // 2: r.reason for r in page_rejects(page(spark, bodies)).collect()}
    assert got == {0: "no_answer", 1: "status", 2: "malformed", 3: "malformed", 4: "malformed",
                   5: "malformed", 6: "malformed", 7: "bad_date", 8: "bad_date"}
    items = {r.start_index // 2: r for r in read_item_pages(page(spark, bodies)).collect()}
    assert set(items) == {9, 10}
    assert items[10].imdb is None  # keys are case-sensitive


def test_repeated_pages_count_once(spark):
    good = json.dumps({"Items": [item_json(), item_json(Id="i2")], "TotalRecordCount": 2})
    df = page(spark, [(200, good)]).unionByName(page(spark, [(200, good)]))
    assert read_item_pages(df).count() == 2


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2026, 1, 1, 0, 59, 50) + dt.timedelta(seconds=seconds)


def test_cooldown_is_leading_edge_and_crosses_hour_buckets(spark):
    offsets = [0, 10, 29, 30, 31, 59, 61]
    rows = [(i, 7, at(s)) for i, s in enumerate(offsets)]
    # A second account with equal timestamps: ties go by event_id.
    rows += [(100, 8, at(0)), (101, 8, at(0)), (102, 8, at(30))]
    triggers = spark.createDataFrame(rows, "event_id bigint, account_id bigint, ts timestamp")
    got = {r.event_id: r.accepted for r in throttle_decisions(triggers).collect()}
    assert {offsets[i] for i in range(7) if got[i]} == {0, 30, 61}
    assert (got[100], got[101], got[102]) == (True, False, True)


def test_hot_title_matches_brute_force(spark):
    # One title held by thousands of copies on a few servers, plus ordinary rows.
    rows = []
    for i in range(3000):
        server = f"s{i % 4}"
        date = (i * 7919) % 1000
        rows.append((server, 1, "Movie", f"{i:05d}", "", "", "", None, None, None, 0, date, float(i), i, False, 1))
    for i in range(200):
        rows.append((f"s{i % 3}", 1, "Movie", f"m{i}", "t", "", "", i % 50 + 1, None, None, 9, i, 0.0, 0, True, 1))
    df = spark.createDataFrame(rows, ITEM_SCHEMA)
    plan = reconcile.plan_updates(df)
    got = {(r.server, r.local_id): (r.source_server, r.source_local_id) for r in plan.collect()}
    expected = {}
    by_key = {}
    for r in rows:
        key = f"imdb_{r[7]}" if r[7] is not None else f"name_{r[4]}_{r[10]}"
        by_key.setdefault(key, []).append(r)
    for group in by_key.values():
        for mine in group:
            donors = [d for d in group if d[0] != mine[0] and d[11] > 0]
            if not donors:
                continue
            best = min(donors, key=lambda d: (-d[11], d[0], d[3]))
            if best[11] > mine[11]:
                expected[(mine[0], mine[3])] = (best[0], best[3])
    assert got == expected


def test_plan_keeps_python_out_and_combines_before_shuffle(spark):
    df = spark.createDataFrame([("a", 1, "Movie", "1", "n", "", "", 1, None, None, 1, 5, 0.0, 0, False, 1)],
                               ITEM_SCHEMA)
    text = reconcile.plan_updates(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "ArrowEvalPython" not in text
    assert "partial_min" in text  # each server's best copy is combined on the map side


def test_cooldowns_longer_than_an_hour(spark):
    minutes = [0, 70, 119, 121, 240, 241, 600]
    rows = [(k, 1, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=m)) for k, m in enumerate(minutes)]
    triggers = spark.createDataFrame(rows, "event_id bigint, account_id bigint, ts timestamp")
    got = {minutes[r.event_id] for r in throttle_decisions(triggers, cooldown_seconds=7200).collect() if r.accepted}
    assert got == {0, 121, 241, 600}


def test_a_burst_over_many_batches_equals_the_plain_loop(spark):
    """Triggers never 30 seconds apart for hours, read seven rows at a time."""
    draw = random.Random(5)
    times = {account: list(itertools.accumulate(draw.choice([0, 0.25, 3, 14, 29, 29.999999]) for _ in range(1500)))
             for account in (1, 2)}
    rows = [(account * 10_000 + k, account, at(s)) for account, seconds in times.items() for k, s in enumerate(seconds)]
    expected, last = set(), {}
    for event, account, ts in rows:
        if account not in last or ts - last[account] >= dt.timedelta(seconds=30):
            expected.add(event)
            last[account] = ts
    draw.shuffle(rows)
    triggers = spark.createDataFrame(rows, "event_id bigint, account_id bigint, ts timestamp")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    try:
        got = throttle_decisions(triggers).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(got) == len(rows)
    assert {r.event_id for r in got if r.accepted} == expected


def test_small_title_counts_are_exact(spark):
    rows = [(f"s{k % 3}", account, "Movie", f"{account}-{k}", "", "", "", 1000 * account + k % account, None, None, 1, 0, 0.0, 0,
             False, 1) for account in range(1, 20) for k in range(2 * account)]
    got = {r.account_id: r.titles for r in distinct_titles_approx(spark.createDataFrame(rows, ITEM_SCHEMA)).collect()}
    assert got == {account: account for account in range(1, 20)}


def test_only_a_missing_folder_is_empty_state(spark, tmp_path):
    assert not path_exists(spark, f"{tmp_path}/none")
    spark.range(1).write.parquet(f"{tmp_path}/state/v=1")
    assert path_exists(spark, f"{tmp_path}/state")
