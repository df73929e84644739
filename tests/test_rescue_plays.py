"""Plays lost with a deleted copy, against a plain search over the evicted and remaining rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from playsync.operators.matching import with_match_keys
from playsync.plans import jobs
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rescued_plays_equal_a_plain_search(spark, folder):
    root = str(data_root() / folder)
    evicted = {(r.server, r.item_type, r.local_id) for r in jobs.evicted_items(spark, root).collect()}
    lost, left = defaultdict(list), defaultdict(list)
    for r in with_match_keys(jobs.upsert_items(spark, root)).collect():
        side = lost if (r.server, r.item_type, r.local_id) in evicted else left
        side[r.account_id, r.item_type, r.match_key].append(r)
    expected = set()
    for title, copies in left.items():
        donors = sorted((r for r in lost[title] if r.watched_date > 0), key=lambda r: (-r.watched_date, r.server, r.local_id))
        if donors and all(donors[0].watched_date > r.watched_date for r in copies):
            d = donors[0]
            expected |= {(r.account_id, r.server, r.item_type, r.local_id, r.match_key, r.watched_date, d.server, d.local_id,
                          d.watched_date, d.watched_progress, d.watched_position_ticks, d.is_favorite) for r in copies}
    got = jobs.rescue_plays(spark, root).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)
