"""One job per query: ``job(spark, root)`` reads the tables below ``root``.

``root`` is the folder holding the stored tables (``item_cache.parquet``,
``catalog_pages.parquet``...).  Jobs that produce tables write them as new
versions below the session's checkpoint folder and return them read back.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playsync.operators.joins import release_lookups
from playsync.operators import audits
from playsync.operators import cache as cache_ops
from playsync.operators import cursors as cursor_ops
from playsync.operators import delivery, history, ingest, matching, reconcile, repair, stats, throttle
from playsync.operators import split_titles as split_titles_ops
from playsync.plans import catch_up, converge, cycle
from playsync.plans.output import append_to, write_version
from playsync.plans.store import TableStore
from playsync.session import run_folder
from playsync.sources import pages as page_src
from playsync.sources import users as user_src
from playsync.sources import webhooks
from playsync.streaming import cache as cache_stream_ops
from playsync.streaming import changelog as changelog_stream_ops
from playsync.streaming import cycles as cycle_stream_ops
from playsync.streaming import counters as counter_stream_ops
from playsync.streaming import delivery as delivery_stream_ops
from playsync.streaming import triggers as trigger_stream_ops
from playsync.streaming.common import run_until_drained, table_glob
from playsync.tables import distinct_items, read_table

# The large account's main server, the target of the per-server reports.
DEFAULT_TARGET = "atlas-vault"
# The cursor value for a cycle without writes: 2026-12-07T00:00:00Z.
DEFAULT_NOW = 1796688000
# The week before it, for reports on load.
WEEK_START = DEFAULT_NOW - 7 * 86400


def _t(spark: SparkSession, root: str, name: str):
    """A stored table; landed pages come wrapped so the job parses them once."""
    table = read_table(spark, root, name)
    return page_src.landed(table) if name == "catalog_pages" else table


def _plan(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.plan_updates(_t(spark, root, "item_cache"))


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    return user_src.resolve_users(_t(spark, root, "media_servers"),
                                  user_src.read_user_lists(_t(spark, root, "user_lists")))


# Reconciliation -------------------------------------------------------------

def plan_updates(spark: SparkSession, root: str) -> DataFrame:
    """The updates each server needs: newer state held by another server."""
    return _plan(spark, root)


def movie_updates(spark: SparkSession, root: str, target: str = DEFAULT_TARGET) -> DataFrame:
    return reconcile.movie_updates(_t(spark, root, "item_cache"), target)


def episode_updates(spark: SparkSession, root: str, target: str = DEFAULT_TARGET) -> DataFrame:
    return reconcile.episode_updates(_t(spark, root, "item_cache"), target)


def latest_remote_watch(spark: SparkSession, root: str, target: str = DEFAULT_TARGET) -> DataFrame:
    return reconcile.latest_remote_watch(_t(spark, root, "item_cache"), target)


def winning_records(spark: SparkSession, root: str, target: str = DEFAULT_TARGET) -> DataFrame:
    return reconcile.winning_records(_t(spark, root, "item_cache"), target)


def latest_donors(spark: SparkSession, root: str, target: str = DEFAULT_TARGET) -> DataFrame:
    return reconcile.latest_donors(_t(spark, root, "item_cache"), target)


def apply_plan(spark: SparkSession, root: str) -> DataFrame:
    items = distinct_items(_t(spark, root, "item_cache"))
    return reconcile.apply_plan(items, reconcile.plan_updates(items, unique=True))


def converge_plans(spark: SparkSession, root: str) -> DataFrame:
    return converge.converge_plans(_t(spark, root, "item_cache"))


def donor_flows(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.donor_flows(_plan(spark, root))


def unconfigured_servers(spark: SparkSession, root: str) -> DataFrame:
    items = _t(spark, root, "item_cache")
    return reconcile.unconfigured_servers(items, reconcile.plan_updates(items),
                                          _t(spark, root, "media_servers"))


# Matching -------------------------------------------------------------------

def match_keys(spark: SparkSession, root: str) -> DataFrame:
    return matching.match_keys(_t(spark, root, "item_cache"))


def key_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    return matching.key_tier_counts(_t(spark, root, "item_cache"))


def duplicate_copies(spark: SparkSession, root: str) -> DataFrame:
    return matching.duplicate_copies(_t(spark, root, "item_cache"))


def match_groups(spark: SparkSession, root: str) -> DataFrame:
    return matching.match_groups(_t(spark, root, "item_cache"))


def hot_match_keys(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return matching.hot_match_keys(_t(spark, root, "item_cache"), k)


def split_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles whose copies share provider IDs but never exchange state."""
    return split_titles_ops.split_titles(_t(spark, root, "item_cache"))


def state_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return repair.state_conflicts(_t(spark, root, "item_cache"))


def fill_ids(spark: SparkSession, root: str) -> DataFrame:
    """Copies that gained a provider ID; the whole cache with the filled IDs is written as a table."""
    filled = write_version(repair.with_filled_ids(distinct_items(_t(spark, root, "item_cache"))), "filled_cache")
    return repair.gained_ids(filled)


def rescue_plays(spark: SparkSession, root: str) -> DataFrame:
    return repair.rescue_plays(_t(spark, root, "item_cache"), _t(spark, root, "catalog_pages"), _t(spark, root, "scan_log"))


def watch_history(spark: SparkSession, root: str) -> DataFrame:
    return history.watch_history(*[_t(spark, root, n) for n in ("item_cache", "catalog_pages", "scan_log", "call_log")])


def missing_titles(spark: SparkSession, root: str) -> DataFrame:
    return matching.missing_titles(_t(spark, root, "item_cache"), _t(spark, root, "media_servers"))


def distinct_titles_approx(spark: SparkSession, root: str) -> DataFrame:
    return matching.distinct_titles_approx(_t(spark, root, "item_cache"))


def recently_played(spark: SparkSession, root: str, limit: int = 25, offset: int = 0,
                    descending: bool = True) -> DataFrame:
    return stats.recently_played(distinct_items(_t(spark, root, "item_cache")), limit, offset, descending)


# Pages and ingest -----------------------------------------------------------

def read_item_pages(spark: SparkSession, root: str) -> DataFrame:
    return page_src.read_item_pages(_t(spark, root, "catalog_pages"))


def page_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected pages, written to a quarantine table."""
    return write_version(page_src.page_rejects(_t(spark, root, "catalog_pages")), "quarantine")


def scan_completeness(spark: SparkSession, root: str) -> DataFrame:
    return ingest.scan_completeness(_t(spark, root, "scan_log"), _t(spark, root, "catalog_pages"))


def delta_scan_items(spark: SparkSession, root: str) -> DataFrame:
    return ingest.delta_scan_items(_t(spark, root, "scan_log"), _t(spark, root, "catalog_pages"))


def ingest_catalog_pages(spark: SparkSession, root: str) -> DataFrame:
    pages = _t(spark, root, "catalog_pages")
    write_version(page_src.page_rejects(pages), "quarantine")
    return ingest.ingest_catalog_pages(pages, _t(spark, root, "scan_log"))


def normalize_movies(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_movies(page_src.read_item_pages(_t(spark, root, "catalog_pages")))


def normalize_episodes(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_episodes(page_src.read_item_pages(_t(spark, root, "catalog_pages")))


def parse_provider_ids(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_provider_ids(_t(spark, root, "catalog_pages"))


def played_epochs(spark: SparkSession, root: str) -> DataFrame:
    return ingest.played_epochs(_t(spark, root, "catalog_pages"))


# Cache ------------------------------------------------------------------------

def upsert_items(spark: SparkSession, root: str) -> DataFrame:
    return cache_ops.upsert_items(_t(spark, root, "item_cache"), _t(spark, root, "catalog_pages"),
                                  _t(spark, root, "scan_log"))


def evicted_items(spark: SparkSession, root: str, sweep: str = "full") -> DataFrame:
    return cache_ops.evicted_items(_t(spark, root, "item_cache"), _t(spark, root, "catalog_pages"),
                                   _t(spark, root, "scan_log"), sweep)


def refresh_item_cache(spark: SparkSession, root: str, sweep: str = "full") -> DataFrame:
    """The refreshed cache, written as a new table version."""
    refreshed = cache_ops.refresh_item_cache(_t(spark, root, "item_cache"),
                                             _t(spark, root, "catalog_pages"),
                                             _t(spark, root, "scan_log"), sweep)
    return write_version(refreshed, "item_cache")


# Users, cursors ---------------------------------------------------------------

def read_user_lists(spark: SparkSession, root: str) -> DataFrame:
    return user_src.read_user_lists(_t(spark, root, "user_lists"))


def resolve_users(spark: SparkSession, root: str) -> DataFrame:
    return _resolved(spark, root)


def lookup_cursors(spark: SparkSession, root: str) -> DataFrame:
    return cursor_ops.lookup_cursors(_t(spark, root, "media_servers"), _t(spark, root, "sync_cursors"))


def choose_scan_mode(spark: SparkSession, root: str, full_every: int = 72) -> DataFrame:
    return cursor_ops.choose_scan_mode(_t(spark, root, "media_servers"), _t(spark, root, "sync_cursors"),
                                       _t(spark, root, "scan_log"), full_every)


def next_cursors(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    return cursor_ops.next_cursors(_t(spark, root, "scan_log"), _t(spark, root, "call_log"), now)


def advance_cursors(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """The new cursor table, written as a new table version."""
    new = cursor_ops.advance_cursors(_t(spark, root, "sync_cursors"), _t(spark, root, "scan_log"),
                                     _t(spark, root, "call_log"), now)
    return write_version(new, "sync_cursors")


def cursor_regressions(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    return cursor_ops.cursor_regressions(_t(spark, root, "sync_cursors"), _t(spark, root, "scan_log"),
                                         _t(spark, root, "call_log"), now)


# Delivery -------------------------------------------------------------------

def update_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request outbox: JSON lines, one folder per target server."""
    requests = delivery.update_requests(_plan(spark, root), _resolved(spark, root))
    return write_version(requests, "outbox", partition_by="server", fmt="json")


def mark_played_requests(spark: SparkSession, root: str) -> DataFrame:
    """Mark-as-played writes for every planned target whose donor finished the item.

    A finished item has a play date but neither progress nor a position: servers
    clear both once it has been played to the end.
    """
    plan = _plan(spark, root).filter("watched_date > 0 and watched_progress = 0 and watched_position_ticks = 0")
    return delivery.mark_played_requests(plan, _resolved(spark, root))


def push_updates(spark: SparkSession, root: str) -> DataFrame:
    """Every planned write with its outcome; without a transport none is sent, and ``ok`` is false."""
    requests = delivery.update_requests(_plan(spark, root), _resolved(spark, root))
    return delivery.push_updates(requests)


def gate_failed_scans(spark: SparkSession, root: str) -> DataFrame:
    failed = delivery.failed_scan_types(_t(spark, root, "scan_log"), _t(spark, root, "catalog_pages"))
    return delivery.gate_failed_scans(_plan(spark, root), failed)


def changelog_entries(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of accepted writes, appended to a changelog table."""
    entries = delivery.changelog_entries(_t(spark, root, "call_log"))
    path = run_folder(spark, "changelog")
    append_to(entries, path)
    return spark.read.schema(entries.schema).parquet(path)


def undelivered_updates(spark: SparkSession, root: str) -> DataFrame:
    return delivery.undelivered_updates(_t(spark, root, "call_log"))


def _cycle_inputs(spark: SparkSession, root: str) -> cycle.CycleInputs:
    return cycle.CycleInputs(*[_t(spark, root, n) for n in (
        "item_cache", "catalog_pages", "scan_log", "media_servers", "user_lists", "sync_cursors", "call_log")])


def sync_cycle(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """One whole cycle; returns the request outbox, side tables written beside it."""
    return cycle.sync_cycle(_cycle_inputs(spark, root), run_folder(spark, "sync_cycle"), now).requests


def catch_up_cycles(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """The requests of all cycles until no server needs a write, each cycle from what the last one stored."""
    store = TableStore(spark, run_folder(spark, "catch_up"))
    return catch_up.catch_up_cycles(store, _cycle_inputs(spark, root), now)


# Webhooks -------------------------------------------------------------------

def client_addresses(spark: SparkSession, root: str) -> DataFrame:
    return webhooks.client_addresses(_t(spark, root, "webhook_requests"))


def read_triggers(spark: SparkSession, root: str) -> DataFrame:
    return webhooks.read_triggers(_t(spark, root, "webhook_requests"))


def throttle_triggers(spark: SparkSession, root: str) -> DataFrame:
    return throttle.throttle_triggers(_t(spark, root, "webhook_requests"))


def trigger_responses(spark: SparkSession, root: str) -> DataFrame:
    return throttle.trigger_responses(_t(spark, root, "webhook_requests"))


def trigger_stats(spark: SparkSession, root: str) -> DataFrame:
    return throttle.trigger_stats(_t(spark, root, "webhook_requests"))


# Statistics -----------------------------------------------------------------

def inventory_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.inventory_counts(_t(spark, root, "scan_log"), _t(spark, root, "catalog_pages"))


def pending_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.pending_counts(_plan(spark, root), _t(spark, root, "scan_log"), _t(spark, root, "catalog_pages"))


def call_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.call_stats(_t(spark, root, "call_log"))


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    return stats.latency_histogram(_t(spark, root, "call_log"))


def latency_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.latency_quantiles_approx(_t(spark, root, "call_log"))


def cycle_report(spark: SparkSession, root: str) -> DataFrame:
    return stats.cycle_report(_t(spark, root, "scan_log"), _t(spark, root, "catalog_pages"),
                              _t(spark, root, "call_log"))


def metrics_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The end-of-run dump of gauges, counters and histograms."""
    scan_log, pages_t = _t(spark, root, "scan_log"), _t(spark, root, "catalog_pages")
    return stats.metrics_snapshot(
        stats.inventory_counts(scan_log, pages_t),
        stats.pending_counts(_plan(spark, root), scan_log, pages_t),
        stats.call_stats(_t(spark, root, "call_log")),
        stats.latency_histogram(_t(spark, root, "call_log")),
        throttle.trigger_stats(_t(spark, root, "webhook_requests")))


# Audits -----------------------------------------------------------------------

def scan_latency(spark: SparkSession, root: str) -> DataFrame:
    return audits.scan_latency(_t(spark, root, "scan_log"), read_table(spark, root, "catalog_pages"))


def throttle_backlog(spark: SparkSession, root: str) -> DataFrame:
    return audits.throttle_backlog(throttle.throttle_triggers(_t(spark, root, "webhook_requests")))


def cycle_load(spark: SparkSession, root: str, start: int = WEEK_START, end: int = DEFAULT_NOW) -> DataFrame:
    return audits.cycle_load(_t(spark, root, "media_servers"),
                             throttle.throttle_triggers(_t(spark, root, "webhook_requests")), start, end)


def cache_changes(spark: SparkSession, root: str) -> DataFrame:
    return audits.cache_changes(_t(spark, root, "item_cache"), _t(spark, root, "catalog_pages"), _t(spark, root, "scan_log"))


def doubtful_updates(spark: SparkSession, root: str) -> DataFrame:
    return audits.doubtful_updates(_t(spark, root, "item_cache"))


def verify_writes(spark: SparkSession, root: str) -> DataFrame:
    return audits.verify_writes(_t(spark, root, "call_log"), _t(spark, root, "catalog_pages"), _t(spark, root, "scan_log"))


# Streams ----------------------------------------------------------------------
# Each stream job drains the landed table once (available-now trigger) into a
# fresh output table with its own checkpoint, and returns that table.

def changelog_stream(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows appended by the changelog stream over the whole call log."""
    base = run_folder(spark, "changelog_stream")
    schema = read_table(spark, root, "call_log").schema
    run_until_drained(changelog_stream_ops.start_changelog_stream(
        spark, table_glob(root, "call_log"), schema, f"{base}/table", f"{base}/checkpoint"))
    return spark.read.schema(changelog_stream_ops.changelog_rows(
        spark.read.parquet(table_glob(root, "call_log"))).schema).parquet(f"{base}/table")


def call_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    """Request and error counters kept by the call-log stream."""
    base = run_folder(spark, "call_stats_stream")
    schema = read_table(spark, root, "call_log").schema
    run_until_drained(counter_stream_ops.start_call_stats_stream(
        spark, table_glob(root, "call_log"), schema, f"{base}/table", f"{base}/checkpoint"))
    return counter_stream_ops.latest_counters(spark, f"{base}/table")


def delivery_stream(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """The writes to send again after the whole call log has streamed in; the cursor table is written as well."""
    base = run_folder(spark, "delivery_stream")
    schema = read_table(spark, root, "call_log").schema
    for name, start in (("failed", delivery_stream_ops.start_delivery_stream), ("cycles", delivery_stream_ops.start_cursor_stream)):
        run_until_drained(start(spark, table_glob(root, "call_log"), schema, f"{base}/{name}", f"{base}/{name}_checkpoint"))
    earned = cursor_ops.earned_cursors(_t(spark, root, "scan_log"), delivery_stream_ops.cycle_outcomes(spark, f"{base}/cycles"), now)
    write_version(cursor_ops.move_cursors(_t(spark, root, "sync_cursors"), earned), "sync_cursors", path=f"{base}/sync_cursors")
    return delivery_stream_ops.failed_writes(spark, f"{base}/failed")


def trigger_stream(spark: SparkSession, root: str) -> DataFrame:
    """Trigger decisions made by the throttling stream."""
    base = run_folder(spark, "trigger_stream")
    schema = read_table(spark, root, "webhook_requests").schema
    run_until_drained(trigger_stream_ops.start_trigger_stream(
        spark, table_glob(root, "webhook_requests"), schema, f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table")


def cache_stream(spark: SparkSession, root: str) -> DataFrame:
    """The cache kept by the page stream after all landed pages arrived."""
    state = f"{run_folder(spark, 'cache_stream')}/state"
    pages, scans, items = (read_table(spark, root, n) for n in ("catalog_pages", "scan_log", "item_cache"))
    run_until_drained(cache_stream_ops.start_cache_stream(
        spark, table_glob(root, "catalog_pages"), pages.schema, scans, items, state, f"{state}_progress"))
    cache_stream_ops.apply_unfinished_scans(spark, pages.schema, scans, items, state)
    return cache_stream_ops.current_cache(spark, state, items)


def sync_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every write emitted by continuous sync cycles over the landed pages.

    The scans that accepted triggers ask for are written as well.
    """
    state = f"{run_folder(spark, 'sync_stream')}/state"
    pages, scans, items, cursors, servers = (read_table(spark, root, n) for n in (
        "catalog_pages", "scan_log", "item_cache", "sync_cursors", "media_servers"))
    users = _resolved(spark, root)
    run_until_drained(cycle_stream_ops.start_triggered_scans(
        spark, table_glob(root, "webhook_requests"), read_table(spark, root, "webhook_requests").schema, scans, cursors, servers,
        state, f"{state}_triggers"))
    run_until_drained(cycle_stream_ops.start_sync_stream(
        spark, table_glob(root, "catalog_pages"), pages.schema, scans, items, cursors, servers, users,
        state, f"{state}_progress"))
    cache_stream_ops.apply_unfinished_scans(
        spark, pages.schema, scans, items, f"{state}/cache_state",
        cycle_stream_ops.plan_on_version(spark, scans, cursors, servers, users, state))
    return cycle_stream_ops.emitted_requests(spark, state)


def _releasing(job):
    """Free the data the previous job kept for reuse before starting this one."""
    @functools.wraps(job)
    def run(spark: SparkSession, root: str, *args, **kwargs) -> DataFrame:
        release_lookups()
        return job(spark, root, *args, **kwargs)
    return run


for _name, _job in list(globals().items()):
    if callable(_job) and not _name.startswith("_") and getattr(_job, "__module__", None) == __name__:
        globals()[_name] = _releasing(_job)
del _name, _job
