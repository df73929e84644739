"""The viewing history, against a plain search over both caches and the changelog."""

from __future__ import annotations

from collections import defaultdict

import pytest

from playsync.operators.matching import with_match_keys
from playsync.plans import jobs
from playsync.tables import distinct_items, read_table
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_a_plain_search(spark, folder):
    root = str(data_root() / folder)
    copies, dates, sent = {}, defaultdict(set), defaultdict(set)
    for items in (distinct_items(read_table(spark, root, "item_cache")), jobs.refresh_item_cache(spark, root)):
        for r in with_match_keys(items).collect():
            item = r.server, r.item_type, r.local_id
            copies[item] = r.account_id, r.match_key, r.name
            dates[item].add(r.watched_date)
    for r in jobs.changelog_entries(spark, root).collect():
        sent[r.server, r.item_type, r.local_id].add(r.new_watched_date)
    plays = defaultdict(list)
    for item, (account, key, name) in copies.items():
        for date in dates[item] | sent[item]:
            if date and date > 0:
                plays[account, item[1], key, date].append((item[0], item[2], name, date in sent[item]))
    expected = {(*play, min(found)[2], tuple(sorted({f[0] for f in found})), tuple(sorted({f[0] for f in found if not f[3]})))
                for play, found in plays.items()}
    got = jobs.watch_history(spark, root).collect()
    assert {(*r[:5], tuple(r.servers), tuple(r.watched_on)) for r in got} == expected and len(got) == len(expected)
    assert folder == "odd" or any(r.servers != r.watched_on for r in got)
