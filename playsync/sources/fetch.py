"""Fetching catalogue pages from servers through a caller-supplied function.

``fetch(server, item_type, start_index, limit, newest_first)`` returns the
HTTP status and the page body text (or raises).  Full scans read the first
page to learn the total, then every other offset in parallel (one row per
page, spread over tasks by ``mapInPandas``).  Delta scans read newest-first
pages until a page ends before the cursor; each step depends on the page
before, so a delta scan runs in one task, page after page, and is short by
design (it stops at the cursor).
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playsync.session import ship_code_by_value

Fetch = Callable[[str, str, int, int, bool], tuple[int | None, str | None]]

PAGE_SCHEMA = T.StructType([
    T.StructField("scan_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("server", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("start_index", T.LongType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

MIN_PAGE_SIZE, MAX_PAGE_SIZE = 25, 1000


def _call(fetch: Fetch, server, item_type, start, limit, newest_first):
    try:
        status, body = fetch(server, item_type, int(start), int(limit), bool(newest_first))
    except Exception:
        status, body = None, None
    return status, (body if status == 200 else None)


def _page_info(body: str | None):
    """(item count, total, last play date text) of a page body, or None when unreadable."""
    try:
        page = json.loads(body)
        items = page.get("Items") or []
        last = ((items[-1].get("UserData") or {}).get("LastPlayedDate")) if items else None
        return len(items), page.get("TotalRecordCount"), last
    except (TypeError, ValueError, AttributeError):
        return None


def _row(scan, start, status, body):
    return {"scan_id": scan.scan_id, "account_id": scan.account_id, "server": scan.server,
            "item_type": scan.item_type, "start_index": int(start), "page_size": int(scan.page_size),
            "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), "status": status, "body": body}


_RFC3339 = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def _before(text: str | None, since: int) -> bool:
    """Whether a last-played text lies before the cursor (absent or unreadable: yes)."""
    m = _RFC3339.match(text or "")
    if not m:
        return True
    offset = "+00:00" if m.group(3) == "Z" else m.group(3)
    try:
        return dt.datetime.fromisoformat(m.group(1) + offset).timestamp() < since
    except ValueError:
        return True


def fetch_first_pages(scans: DataFrame, fetch: Fetch) -> DataFrame:
    """Full scans: the page at offset 0 of each.  Delta scans: the whole newest-first walk."""
    ship_code_by_value()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for scan in batch.itertuples(index=False):
                size = int(scan.page_size)
                start = 0
                while True:
                    status, body = _call(fetch, scan.server, scan.item_type, start, size, not scan.is_full)
                    rows.append(_row(scan, start, status, body))
                    info = _page_info(body) if status == 200 else None
                    if info is None or scan.is_full:
                        break
                    n, total, last = info
                    if n < size or (total is not None and start + n >= total):
                        break
                    if scan.since is not None and _before(last, int(scan.since)):
                        break
                    start += size
            yield pd.DataFrame(rows, columns=[f.name for f in PAGE_SCHEMA.fields])

    cols = ["scan_id", "account_id", "server", "item_type", "is_full", "since", "page_size"]
    return scans.select(*cols).mapInPandas(run, PAGE_SCHEMA)


def fetch_pages(scans: DataFrame, fetch: Fetch) -> DataFrame:
    """Landed pages of every scan (the shape of ``catalog_pages``).

    ``scans`` has scan_id, account_id, server, item_type, is_full, since and
    page_size (as chosen by ``choose_scan_mode`` plus an id).  The remaining
    offsets of a full scan come from its first page's TotalRecordCount and
    are fetched as independent rows; a failed first page ends its scan.
    Servers serve 25 to 1000 items a page; another page size raises ValueError.
    """
    ship_code_by_value()
    served = F.coalesce(F.col("page_size").between(MIN_PAGE_SIZE, MAX_PAGE_SIZE), F.lit(False))
    if not scans.filter(~served).isEmpty():
        raise ValueError(f"page_size must be from {MIN_PAGE_SIZE} to {MAX_PAGE_SIZE}")
    first = fetch_first_pages(scans, fetch).persist()
    totals = (first.join(scans.filter("is_full").select("scan_id"), "scan_id", "left_semi")
              .filter(F.col("status") == 200)
              .withColumn("_total", F.get_json_object("body", "$.TotalRecordCount").cast("bigint"))
              .select("scan_id", "account_id", "server", "item_type", "page_size", "_total"))
    rest = totals.select("scan_id", "account_id", "server", "item_type", "page_size", "_total",
                         F.explode(F.sequence(F.col("page_size").cast("bigint"),
                                              F.greatest(F.col("_total") - 1, F.col("page_size").cast("bigint")),
                                              F.col("page_size").cast("bigint"))).alias("start_index"))
    rest = rest.filter(F.col("start_index") < F.col("_total"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                status, body = _call(fetch, r.server, r.item_type, r.start_index, r.page_size, False)
                rows.append(_row(r, r.start_index, status, body))
            yield pd.DataFrame(rows, columns=[f.name for f in PAGE_SCHEMA.fields])

    more = rest.select("scan_id", "account_id", "server", "item_type", "start_index", "page_size").mapInPandas(
        run, PAGE_SCHEMA)
    return first.unionByName(more)
