"""Properties of the plan on random small catalogues (made up by Hypothesis)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from playsync.operators import reconcile
from playsync.tables import ITEM_SCHEMA, read_table

row = st.tuples(
    st.sampled_from(["a", "b", "c"]),                 # server
    st.sampled_from([1, 2]),                          # account
    st.sampled_from(["Movie", "Episode"]),
    st.sampled_from(["1", "2", "3", "4"]),            # local_id
    st.sampled_from(["x", "X", "x "]),                # name
    st.one_of(st.none(), st.sampled_from([10, 11])),  # imdb
    st.one_of(st.none(), st.sampled_from([20])),      # tmdb
    st.sampled_from([0, 0, 5, 7, 9]),                 # watched_date
)


def to_items(rows):
    """Cache rows; a (server, type, local_id) keeps its first drawn content, as copies are identical."""
    first = {}
    for s, acc, t, lid, name, imdb, tmdb, wd in rows:
        first.setdefault((s, t, lid), (s, acc, t, f"{s}{lid}", name, "", "", imdb, tmdb, None, 100, wd,
                                       float(wd), wd * 10, wd == 7, 1))
    return list(first.values())


def brute_plan(items):
    def key(r):
        if r[7] is not None:
            return f"imdb_{r[7]}"
        if r[8] is not None:
            return f"tmdb_{r[8]}"
        return f"name_{r[4]}_{r[10]}" if r[2] == "Movie" else f"name_{r[4]}_{r[5]}_{r[6]}_{r[10]}"
    unique = {(r[0], r[2], r[3]): r for r in items}.values()
    out = {}
    for mine in unique:
        donors = [d for d in unique if d[1] == mine[1] and d[2] == mine[2] and key(d) == key(mine)
                  and d[0] != mine[0] and d[11] > 0]
        if donors:
            best = min(donors, key=lambda d: (-d[11], d[0], d[3]))
            if best[11] > mine[11]:
                out[(mine[0], mine[2], mine[3])] = (best[0], best[3], best[11])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=14), st.randoms())
def test_plan_matches_brute_force_in_any_order(spark, rows, rnd):
    items = to_items(rows)
    shuffled = list(items)
    rnd.shuffle(shuffled)
    expected = brute_plan(items)
    for variant in (items, shuffled + shuffled[:2]):
        plan = reconcile.plan_updates(spark.createDataFrame(variant, ITEM_SCHEMA))
        got = {(r.server, r.item_type, r.local_id): (r.source_server, r.source_local_id, r.watched_date)
               for r in plan.collect()}
        assert got == expected
