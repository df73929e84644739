"""Audit reports on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from playsync.operators import audits
from playsync.plans import jobs
from playsync.tables import ITEM_COLUMNS, ITEM_SCHEMA, distinct_items, read_table
from tests.conftest import data_root


def _item(server, local_id, item_type="Movie", name="n", imdb=None, tmdb=None, tvdb=None, watched=0):
    return (server, 1, item_type, local_id, name, "", "", imdb, tmdb, tvdb, 9, watched, 0.0, 0, False, 1)


def test_doubtful_updates_name_other_ids_and_empty_names(spark):
    items = [_item("a", "1", imdb=1, tmdb=5, watched=9), _item("b", "1", imdb=1, tmdb=6),  # other TMDb ID
             _item("c", "1", imdb=1),  # lacks the ID
             _item("a", "2", name="", watched=9), _item("b", "2", name=""),  # no name
             _item("a", "3", imdb=3, tvdb=1, watched=9), _item("b", "3", imdb=3, tvdb=2),  # movies have no TVDb ID
             _item("a", "4", "Episode", imdb=3, tvdb=1, watched=9), _item("b", "4", "Episode", imdb=3, tvdb=2)]
    found = audits.doubtful_updates(spark.createDataFrame(items + items, ITEM_SCHEMA)).collect()
    assert sorted((r.server, r.local_id, r.reason) for r in found) == [
        ("b", "1", "ids"), ("b", "2", "unnamed"), ("b", "4", "ids")]


def test_cache_changes_turn_the_old_cache_into_the_new(spark):
    root = str(data_root() / "sf0.001")
    key = lambda r: (r["server"], r["item_type"], r["local_id"])
    old = {key(r): r for r in distinct_items(read_table(spark, root, "item_cache")).collect()}
    new = {key(r): r for r in jobs.refresh_item_cache(spark, root).collect()}
    expected = {}
    for k in old.keys() | new.keys():
        if k not in old or k not in new:
            expected[k] = ("removed" if k in old else "added", [])
        elif names := sorted(c for c in ITEM_COLUMNS if c != "last_seen" and old[k][c] != new[k][c]):
            expected[k] = ("changed", names)
    assert {key(r): (r.change, r.changed_columns) for r in jobs.cache_changes(spark, root).collect()} == expected


def test_written_dates_are_compared_with_the_next_scan(spark):
    def at(minute):
        return dt.datetime(2026, 1, 1, 12, minute)

    def listed(item_id, played):
        return {"Id": item_id, "UserData": {"LastPlayedDate": f"2026-01-01T{played}:00:00Z"}}

    root = str(data_root() / "sf0.001")
    body = json.dumps({"Items": [listed("1", "10"), listed("2", "11"), listed("3", "09")], "TotalRecordCount": 3})
    pages = spark.createDataFrame([(7, 1, "s", "Movie", 0, 25, at(6), 200, body)],
                                  "scan_id long, account_id long, server string, item_type string, start_index long, "
                                  "page_size int, fetched_at timestamp, status int, body string")
    scans = spark.createDataFrame([{"scan_id": 7, "account_id": 1, "cycle": 1, "server": "s", "item_type": "Movie",
                                    "is_full": True, "ok": True, "page_size": 25, "started_at": at(5)}],
                                  read_table(spark, root, "scan_log").schema)
    payload = json.dumps({"LastPlayedDate": "2026-01-01T10:00:00Z", "PlayedPercentage": 0, "PlaybackPositionTicks": 0,
                          "IsFavorite": False})
    template = next(r for r in read_table(spark, root, "call_log").collect()
                    if r.code and 200 <= r.code < 300 and r.body and "/UserData" in r.path)
    calls = [{**template.asDict(), "call_id": i, "server": "s", "item_type": "Movie", "body": payload, "error": None,
              "path": f"/Users/u/Items/{i}/UserData", "at": at(9 if i == 5 else 1)} for i in range(1, 6)]
    if "local_id" in template:
        calls = [{**c, "local_id": str(c["call_id"])} for c in calls]
    found = audits.verify_writes(spark.createDataFrame(calls, read_table(spark, root, "call_log").schema), pages, scans)
    assert {r.local_id: r.outcome for r in found.collect()} == {
        "1": "confirmed", "2": "replayed", "3": "lost", "4": "missing", "5": "unread"}
