"""Sync cycles one after another, each from the tables that the last one stored.

The store (:mod:`playsync.plans.store`) holds:

* ``item_cache``: the cache; ``open`` are its parts with rows that may be written to;
* ``moving``: the copies of all titles that may still need writes;
* ``sync_cursors``: the cursor of every server and type;
* ``changelog``: every accepted write with the cycle that made it, appended to;
* ``lanes``: servers and item types that may be written to;
* ``scans``: the landed scans that were taken into the cache.

Titles never affect each other, so a cycle plans only the titles that the last one
changed, and carries nothing of them but keys and playback state.  Most of the
cache only donates: those rows stand in a part that is not written again until new
scans land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playsync.operators.cache import refresh_item_cache
from playsync.operators.cursors import distinct_cursors, upsert_cursors
from playsync.operators.delivery import failed_scan_types, request_rows
from playsync.operators.joins import lookup_join, release_lookups
from playsync.operators.matching import TITLE_KEY
from playsync.operators.reconcile import apply_plan, plan_from_keyed, playback_copies
from playsync.plans.cycle import CycleInputs, cycle_targets
from playsync.plans.store import TableStore, Version
from playsync.sources.pages import landed, raw_pages
from playsync.sources.users import attach_user_ids, read_user_lists, resolve_users
from playsync.streaming.common import path_exists
from playsync.tables import ITEM_KEY, ITEM_TYPES

LANE = ["server", "item_type"]


def writable_lanes(inputs: CycleInputs) -> DataFrame:
    """``account_id, server, item_type, user_id`` of what the latest cycle may write to.

    Enabled, configured servers with a user, scanned in their account's latest
    cycle; not the types of which the account has a failed scan in that cycle.
    """
    users = resolve_users(inputs.media_servers, read_user_lists(inputs.user_lists))
    servers = attach_user_ids(cycle_targets(inputs.scan_log, inputs.media_servers), users)
    types = servers.join(inputs.media_servers.select("server", "account_id"), "server").withColumn(
        "item_type", F.explode(F.array(*map(F.lit, ITEM_TYPES))))
    return (types.join(failed_scan_types(inputs.scan_log, inputs.catalog_pages), ["account_id", "item_type"], "left_anti")
            .select("account_id", *LANE, "user_id"))


def take_in_scans(store: TableStore, inputs: CycleInputs) -> Version:
    """Refresh the stored cache from the landed scans that no version has taken in yet.

    The first time, the cache and cursors of ``inputs`` are the start.  Without
    new scans nothing changes, so a resumed run goes on where it stopped.
    """
    now = store.current()
    new = inputs.scan_log
    if now.number:
        new = new.join(store.read(now, "scans"), "scan_id", "left_anti")
        if new.isEmpty():
            return now
    cache = store.read(now, "item_cache") if now.number else inputs.item_cache
    pages = landed(raw_pages(inputs.catalog_pages).join(new.select("scan_id"), "scan_id", "left_semi") if now.number
                   else inputs.catalog_pages)
    lanes = store.write("lanes", writable_lanes(inputs))
    writable = store.spark.read.parquet(lanes).select(*LANE, F.lit(True).alias("_lane")).distinct()
    refreshed = lookup_join(refresh_item_cache(cache, pages, new), writable, LANE, "left", salt_cols=ITEM_KEY)
    part = store.write("item_cache", refreshed.withColumn("open", F.coalesce("_lane", F.lit(False))).drop("_lane"), "open")
    opened, closed = ([p] if path_exists(store.spark, p) else [] for p in (f"{part}/open=true", f"{part}/open=false"))
    parts = {"item_cache": opened + closed, "open": opened, "moving": opened and opened + closed, "lanes": [lanes],
             "scans": now.parts.get("scans", []) + [store.write("scans", new.select("scan_id"))]}
    if not now.number:
        parts["sync_cursors"] = [store.write("sync_cursors", distinct_cursors(inputs.sync_cursors))]
    return store.commit(now, **parts)


def cursors_after_writes(lanes: DataFrame, writes: DataFrame, now: int) -> DataFrame:
    """The cursor each lane earns when all its writes were accepted.

    One second before the earliest play date written to it, so that the next
    delta scan reads the writes back; ``now`` for a lane that needed none.
    """
    first = writes.groupBy(*LANE).agg((F.min("watched_date") - 1).alias("first"))
    return lanes.join(first, LANE, "left").select(*LANE, F.coalesce("first", F.lit(now).cast("long")).alias("last_sync"))


def next_cycle(store: TableStore, before: Version, now: int) -> Version:
    """One cycle over the titles that may still need writes; every write counts as accepted.

    The new cache, cursors and changelog rows become current together.
    """
    cycle_no = len(before.parts.get("changelog", [])) + 1
    moving, lanes = store.read(before, "moving"), store.read(before, "lanes")
    written = lanes.select("account_id", "item_type").distinct()
    copies = playback_copies(lookup_join(moving, written, ["account_id", "item_type"], "left_semi", salt_cols=ITEM_KEY))
    targets = lookup_join(copies, lanes.select(*LANE).distinct(), LANE, "left_semi", salt_cols=ITEM_KEY)
    plan = lookup_join(plan_from_keyed(copies, unique=True, targets=targets), lanes.select(*LANE, "user_id"), LANE, "inner",
                       salt_cols=ITEM_KEY)
    log = store.write("changelog", plan.withColumn("cycle_no", F.lit(cycle_no)))
    writes = store.spark.read.parquet(log)
    # Lanes of accounts that this cycle did not look at keep their cursors.
    seen = lanes.join(moving.select("account_id").distinct(), "account_id", "left_semi")
    cursors = store.write("sync_cursors", upsert_cursors(store.read(before, "sync_cursors"), cursors_after_writes(seen, writes, now)))
    parts = {"moving": [], "sync_cursors": [cursors], "changelog": before.parts.get("changelog", []) + [log]}
    if not writes.isEmpty():
        changed = copies.join(writes.select(*TITLE_KEY).distinct(), TITLE_KEY, "left_semi")
        parts["moving"] = [store.write("moving", apply_plan(changed, writes))]
        parts["open"] = [store.write("item_cache", apply_plan(store.read(before, "open"), writes))]
        parts["item_cache"] = parts["open"] + [p for p in before.parts["item_cache"] if p not in before.parts["open"]]
    release_lookups()
    return store.commit(before, **parts)


def catch_up_cycles(store: TableStore, inputs: CycleInputs, now: int, most_cycles: int | None = None) -> DataFrame | None:
    """Run cycles until no server needs a write, and return the requests of all cycles so far.

    ``most_cycles`` stops earlier; calling again with the same store goes on from
    there and gives the same requests.  Dates only rise and are bounded by the
    latest play of each title, so the cycles end.
    """
    at, done = take_in_scans(store, inputs), 0
    while at.parts.get("moving") and (most_cycles is None or done < most_cycles):
        at, done = next_cycle(store, at, now), done + 1
    if "changelog" not in at.parts:
        return None
    return request_rows(store.read(at, "changelog"), "cycle_no")
