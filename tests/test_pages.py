"""Page jobs against a plain-Python reading of the same landed pages."""

from __future__ import annotations

import pytest

from playsync.plans import jobs
from playsync.sources.pages import page_rejects
from tests import pages_reference as ref
from tests.conftest import data_root, rows_of

FOLDERS = ["sf0.01", "odd"]


def tables(spark, folder):
    root = data_root() / folder
    if not root.exists():
        pytest.skip(f"{root} is absent")
    pages = spark.read.parquet(str(root / "catalog_pages.parquet")).collect()
    scans = {r.scan_id: r for r in spark.read.parquet(str(root / "scan_log.parquet")).collect()}
    return str(root), ref.distinct_pages(pages), scans


def good_scans(pages, scans):
    bad = {k[0] for k, p in pages.items() if ref.reason(p.status, p.body) is not None}
    landed = {k[0] for k in pages}
    return {s for s, r in scans.items() if r.ok and s in landed and s not in bad}


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_rejects(spark, folder):
    root, pages, _ = tables(spark, folder)
    expected = [(p.scan_id, p.server, p.item_type, p.start_index, p.status, ref.reason(p.status, p.body))
                for p in pages.values() if ref.reason(p.status, p.body) is not None]
    assert rows_of(jobs.page_rejects(spark, root).collect()) == rows_of(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_read_item_pages(spark, folder):
    root, pages, _ = tables(spark, folder)
    expected = []
    for p in pages.values():
        if ref.reason(p.status, p.body) is not None:
            continue
        items, total = ref.items_of(p)
        for pos, it in enumerate(items):
            ud, pids = it.get("UserData") or {}, it.get("ProviderIds") or {}
            expected.append((p.scan_id, p.server, p.item_type, p.start_index, pos, it.get("Id"), it.get("Name"),
                             it.get("Type"), it.get("SeriesName"), it.get("SeasonName"), it.get("RunTimeTicks"),
                             pids.get("Imdb"), pids.get("Tmdb"), pids.get("Tvdb"), ud.get("LastPlayedDate"),
                             ud.get("PlaybackPositionTicks"), ud.get("PlayedPercentage"), ud.get("PlayCount"),
                             ud.get("IsFavorite"), ud.get("Played"), total))
    assert rows_of(jobs.read_item_pages(spark, root).collect()) == rows_of(expected)


def delta_kept(pages, scans, scan_id):
    """(start_index, pos, item) kept by the early stop of one delta scan."""
    # A delta scan without a cursor has nothing to stop at: every page is kept.
    since = None if scans[scan_id].since is None else scans[scan_id].since * 1_000_000
    kept = []
    for start in sorted(k[1] for k in pages if k[0] == scan_id):
        items, _ = ref.items_of(pages[(scan_id, start)])
        instants = [ref.instant_micros(d) if (d := (it.get("UserData") or {}).get("LastPlayedDate")) else None
                    for it in items]
        zero = -62135596800 * 1_000_000
        instants = [zero if v is None else v for v in instants]
        if items and since is not None and instants[-1] < since:
            kept += [(start, pos, it, d) for pos, (it, d) in enumerate(zip(items, instants)) if d > since]
            break
        kept += [(start, pos, it, d) for pos, (it, d) in enumerate(zip(items, instants))]
    return kept


@pytest.mark.parametrize("folder", FOLDERS)
def test_delta_scan_items(spark, folder):
    root, pages, scans = tables(spark, folder)
    expected = []
    for s in good_scans(pages, scans):
        if scans[s].is_full:
            continue
        for start, pos, it, d in delta_kept(pages, scans, s):
            expected.append((s, scans[s].server, scans[s].item_type, start, pos, it.get("Id"),
                             None if d == -62135596800 * 1_000_000 else d))
    got = [tuple(r[:6]) + (None if r[6] is None else round(r[6].timestamp() * 1e6),)
           for r in jobs.delta_scan_items(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_catalog_pages(spark, folder):
    root, pages, scans = tables(spark, folder)
    expected = {}
    for s in good_scans(pages, scans):
        scan = scans[s]
        if scan.is_full:
            occurrences = [(k[1], pos, it) for k in sorted(k for k in pages if k[0] == s)
                           for pos, it in enumerate(ref.items_of(pages[k])[0])]
        else:
            occurrences = [(start, pos, it) for start, pos, it, _ in delta_kept(pages, scans, s)]
        for _, _, it in sorted(occurrences, key=lambda o: (o[0], o[1])):
            ud, pids = it.get("UserData") or {}, it.get("ProviderIds") or {}
            movie = scan.item_type == "Movie"

            def pid(k):
                return ref.parse_id(pids[k]) if pids.get(k) is not None else None
            expected[(s, it.get("Id") or "")] = (
                s, scan.server, scan.item_type, it.get("Id") or "", it.get("Name") or "",
                "" if movie else (it.get("SeriesName") or ""), "" if movie else (it.get("SeasonName") or ""),
                pid("Imdb"), pid("Tmdb"), None if movie else pid("Tvdb"), it.get("RunTimeTicks") or 0,
                ref.epoch_seconds(ud.get("LastPlayedDate")), float(ud.get("PlayedPercentage") or 0.0),
                ud.get("PlaybackPositionTicks") or 0, bool(ud.get("IsFavorite") or False))
    got = jobs.ingest_catalog_pages(spark, root).collect()
    assert rows_of(got) == rows_of(expected.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_completeness(spark, folder):
    root, pages, scans = tables(spark, folder)
    expected = []
    for s, scan in scans.items():
        if not scan.is_full:
            continue
        mine = {k[1]: p for k, p in pages.items() if k[0] == s}
        good = {st: p for st, p in mine.items() if ref.reason(p.status, p.body) is None}
        counts = {st: len(ref.items_of(p)[0]) for st, p in good.items()}
        total = ref.items_of(good[0])[1] if 0 in good else None
        ps = scan.page_size
        complete, start = False, 0
        while start in good and len(good) == len(mine):
            n, t = counts[start], ref.items_of(good[start])[1]
            if n < ps or (t is not None and start + n >= t):
                complete = max(mine) == start
                break
            start += ps
        expected.append((s, scan.server, scan.item_type, len(mine), sum(counts.values()), total, complete))
    assert rows_of(jobs.scan_completeness(spark, root).collect()) == rows_of(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_provider_ids_and_play_dates(spark, folder):
    root, pages, _ = tables(spark, folder)
    ids, dates = {}, {}
    for p in pages.values():
        if ref.reason(p.status, p.body) is not None:
            continue
        for it in ref.items_of(p)[0]:
            for k in ("Imdb", "Tmdb", "Tvdb"):
                raw = (it.get("ProviderIds") or {}).get(k)
                if raw is not None:
                    ids[(k.lower(), raw)] = ref.parse_id(raw)
            d = (it.get("UserData") or {}).get("LastPlayedDate")
            if d is not None:
                dates[d] = ref.epoch_seconds(d)
    assert rows_of(jobs.parse_provider_ids(spark, root).collect()) == rows_of([(*k, v) for k, v in ids.items()])
    assert rows_of(jobs.played_epochs(spark, root).collect()) == rows_of(dates.items())


def _page(item: str) -> str:
    return f'{{"Items":[{item}],"TotalRecordCount":1}}'


# Made-up bodies for the test.
WELL_FORMED = [_page('{"Name":"a","Id":"1"}'), _page('{"Name":null,"UserData":null}'), '{"Items":null}', "{}",
               _page('{"Other":{"Name":3},"UserData":{"PlayedPercentage":5.5}}'), ' {"Items":[]} \n']
MALFORMED = [_page('{"Name":5}'), _page('{"Name":{}}'), _page('{"Name":"a"},{"Name":1}'), _page('{"ProviderIds":{"Imdb":412}}'),
             _page("null"), _page("3"), _page('{"UserData":{"PlayedPercentage":"NaN"}}'), _page('{"UserData":{"Played":"true"}}'),
             _page('{"RunTimeTicks":1.5}'), "{}{}", "{},{}", "{}],[{}", "[{}]", '{"Items":{}}', '{"Items":[]} x', "", "5"]


def test_page_bodies_need_the_documented_types(spark):
    rows = [(i, 1, "s", "Movie", 0, 25, None, 200, body) for i, body in enumerate(WELL_FORMED + MALFORMED)]
    pages = spark.createDataFrame(rows, "scan_id long, account_id long, server string, item_type string, start_index long, "
                                        "page_size int, fetched_at timestamp, status int, body string")
    rejected = {r.scan_id: r.reason for r in page_rejects(pages).collect()}
    assert rejected == dict.fromkeys(range(len(WELL_FORMED), len(rows)), "malformed")
