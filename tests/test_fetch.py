"""Fetching pages through a caller-supplied function, over a made-up catalogue."""

from __future__ import annotations

import json

import pytest

from playsync.operators.ingest import ingest_catalog_pages
from playsync.sources.fetch import fetch_pages

# A made-up catalogue of 60 movies on server 'a', played one a day; newest first when asked.
CATALOGUE = [{"Name": f"m{i:02d}", "Id": f"id{i:02d}", "Type": "Movie", "RunTimeTicks": 10,
              "UserData": {"LastPlayedDate": f"2026-{1 + i // 28:02d}-{1 + i % 28:02d}T00:00:00Z",
                           "PlayedPercentage": 1.0}}
             for i in range(60)]
CURSOR = 1772150400  # 2026-02-27T00:00:00Z: item 54 was played on 2026-02-27


def fake_fetch(server, item_type, start, limit, newest_first):
    if server == "down":
        raise ConnectionError("no route")
    items = sorted(CATALOGUE, key=lambda it: it["UserData"]["LastPlayedDate"], reverse=newest_first)
    page = items[start:start + limit]
    return 200, json.dumps({"Items": page, "TotalRecordCount": len(items), "StartIndex": start})


def test_full_and_delta_scans(spark):
    scans = spark.createDataFrame(
        [(1, 9, "a", "Movie", True, None, 25), (2, 9, "a", "Movie", False, CURSOR, 25),
         (3, 9, "down", "Movie", True, None, 25)],
        "scan_id bigint, account_id bigint, server string, item_type string, is_full boolean, "
        "since bigint, page_size int")
    pages = fetch_pages(scans, fake_fetch)
    got = {(r.scan_id, r.start_index): r.status for r in pages.collect()}
    assert got == {(1, 0): 200, (1, 25): 200, (1, 50): 200, (2, 0): 200, (3, 0): None}
    log = spark.createDataFrame(
        [(1, 9, 0, "a", "Movie", True, None, 25, True), (2, 9, 0, "a", "Movie", False, CURSOR, 25, True)],
        "scan_id bigint, account_id bigint, cycle bigint, server string, item_type string, is_full boolean, "
        "since bigint, page_size int, ok boolean").selectExpr("*", "timestamp'2026-02-01 00:00:00' as started_at")
    items = ingest_catalog_pages(pages, log).collect()
    assert len([r for r in items if r.scan_id == 1]) == 60
    # Newest first: the first page (items 59..35) ends before the cursor, so it is the
    # stop page; only plays strictly after the cursor are kept (item 54 sits on it).
    assert sorted(r.local_id for r in items if r.scan_id == 2) == [f"id{i}" for i in range(55, 60)]
    assert (2, 25) not in got



@pytest.mark.parametrize("size", [10, 2000, None])
def test_page_sizes_no_server_serves_are_refused(spark, size):
    scans = spark.createDataFrame([(1, 9, "a", "Movie", True, None, size)],
                                  "scan_id bigint, account_id bigint, server string, item_type string, "
                                  "is_full boolean, since bigint, page_size int")
    with pytest.raises(ValueError):
        fetch_pages(scans, fake_fetch)
