"""A plain-Python reading of landed pages, used to check the Spark jobs.

It follows the page rules literally, one page and one item at a time, with
the standard json module; it is slow and only meant for small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

RFC3339 = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")
STRINGS = ["Name", "ServerId", "Id", "Type", "SeriesName", "SeriesId", "SeasonId", "SeasonName"]
USER_STRINGS = ["LastPlayedDate", "Key", "ItemId"]
USER_INTS = ["PlaybackPositionTicks", "PlayCount"]
USER_BOOLS = ["IsFavorite", "Played"]


def instant_micros(text):
    """Epoch microseconds of an RFC 3339 text (fraction truncated), else None."""
    m = RFC3339.match(text)
    if not m:
        return None
    try:
        base = dt.datetime.fromisoformat(m.group(1) + ("+00:00" if m.group(3) == "Z" else m.group(3)))
    except ValueError:
        return None
    frac = (m.group(2) or ".")[1:7].ljust(6, "0")
    seconds = (base - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(seconds=1)
    return seconds * 1_000_000 + int(frac)


def _is_int(v):
    return v is None or (isinstance(v, int) and not isinstance(v, bool))


def _is_num(v):
    return v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))


def _ok_item(it):
    if not isinstance(it, dict):
        return False
    if not all(it.get(k) is None or isinstance(it.get(k), str) for k in STRINGS):
        return False
    if not _is_int(it.get("RunTimeTicks")):
        return False
    ud, pids = it.get("UserData"), it.get("ProviderIds")
    if ud is not None:
        if not isinstance(ud, dict):
            return False
        if not all(ud.get(k) is None or isinstance(ud.get(k), str) for k in USER_STRINGS):
            return False
        if not all(_is_int(ud.get(k)) for k in USER_INTS) or not _is_num(ud.get("PlayedPercentage")):
            return False
        if not all(ud.get(k) is None or isinstance(ud.get(k), bool) for k in USER_BOOLS):
            return False
    if pids is not None:
        if not isinstance(pids, dict) or not all(pids.get(k) is None or isinstance(pids.get(k), str)
                                                 for k in ("Imdb", "Tmdb", "Tvdb")):
            return False
    return True


def reason(status, body):
    if status is None:
        return "no_answer"
    if status != 200:
        return "status"
    try:
        page = json.loads(body) if body is not None else None
    except ValueError:
        return "malformed"
    if not isinstance(page, dict):
        return "malformed"
    items = page.get("Items")
    if items is not None and not isinstance(items, list):
        return "malformed"
    if not _is_int(page.get("TotalRecordCount")) or not _is_int(page.get("StartIndex")):
        return "malformed"
    if not all(_ok_item(it) for it in items or []):
        return "malformed"
    for it in items or []:
        d = (it.get("UserData") or {}).get("LastPlayedDate")
        if d is not None and instant_micros(d) is None:
            return "bad_date"
    return None


def distinct_pages(rows):
    """Landed pages keyed by (scan_id, start_index), repeats once."""
    return {(r.scan_id, r.start_index): r for r in rows}


def items_of(page_row):
    page = json.loads(page_row.body)
    return page.get("Items") or [], page.get("TotalRecordCount")


def parse_id(raw):
    kept = "".join(ch for ch in raw if ch == "-" or ch.isdecimal())
    if not re.fullmatch(r"-?[0-9]+", kept):
        return None
    value = int(kept)
    if value == 0 or not (-(2 ** 63) <= value < 2 ** 63):
        return None
    return value


def epoch_seconds(text):
    if text is None:
        return 0
    micros = instant_micros(text)
    if micros is None:
        return None
    secs = micros // 1_000_000
    return 0 if secs == -62135596800 else secs
