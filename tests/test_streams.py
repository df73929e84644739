"""Streams equal their batch queries, however the input is split and across restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from playsync.operators.throttle import throttle_triggers
from playsync.plans import jobs
from playsync.sources.pages import landed
from playsync.streaming import cache as cache_stream
from playsync.streaming import  triggers
from playsync.streaming.common import run_until_drained
from playsync.tables import read_table
from tests.conftest import data_root, rows_of



def root() -> str:
    return str(data_root() / "sf0.01")


def land_in_parts(df, folder: str, parts: int, key: str, phase_of) -> None:
    """Write ``df`` as ``parts`` files, each in the folder of its phase."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    for p in range(parts):
        tagged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            f"{folder}/phase{phase_of(p)}/part{p}")


def test_trigger_stream_equals_batch_when_landed_in_time_order(spark):
    requests = read_table(spark, root(), "webhook_requests")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cut = requests.agg(F.expr("percentile_approx(unix_micros(ts), 0.5)")).first()[0]
    early = requests.filter(F.unix_micros("ts") < cut)
    late = requests.filter(F.unix_micros("ts") >= cut)
    early.coalesce(1).write.parquet(f"{work}/landed/phase0/a")
    late.coalesce(1).write.parquet(f"{work}/landed/phase1/b")
    for phase in ("phase0", "phase[01]"):
        run_until_drained(triggers.start_trigger_stream(
            spark, f"{work}/landed/{phase}/*", requests.schema, f"{work}/table", f"{work}/ck"))
    got = spark.read.parquet(f"{work}/table")
    assert rows_of(got.collect()) == rows_of(throttle_triggers(requests).collect())


def test_a_new_cache_version_reads_each_cached_row_once(spark, capsys):
    root = str(data_root() / "sf0.001")
    pages, scan_log, items = (read_table(spark, root, name) for name in ("catalog_pages", "scan_log", "item_cache"))
    cache = items.selectExpr("*", "cast(null as timestamp) _src_started", "cast(null as long) _src_scan")
    none = spark.createDataFrame([], "server string, item_type string, cutoff long")
    new, _ = cache_stream.apply_whole_scans(cache, landed(pages), scan_log, scan_log.select("scan_id"), none)
    capsys.readouterr()
    new.explain()
    assert capsys.readouterr().out.count("item_cache.parquet") == 1


def test_continuous_cycles_emit_the_writes_of_a_batch_cycle(spark):
    root = str(data_root() / "sf0.001")
    key = ["server", "item_type", "local_id", "user_id", "path"]
    emitted = jobs.sync_stream(spark, root).select(*key).collect()
    assert sorted(emitted) == sorted(jobs.sync_cycle(spark, root).select(*key).collect())


def test_accepted_triggers_start_scans_across_restart(spark):
    """Every accepted trigger starts one cycle, numbered on per account, however often the stream stops."""
    from collections import defaultdict

    from playsync.streaming import cycles

    requests, scans, cursors, servers = (read_table(spark, root(), n) for n in (
        "webhook_requests", "scan_log", "sync_cursors", "media_servers"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cut = requests.agg(F.expr("percentile_approx(unix_micros(ts), 0.5)")).first()[0]
    requests.filter(F.unix_micros("ts") < cut).coalesce(1).write.parquet(f"{work}/landed/phase0/a")
    requests.filter(F.unix_micros("ts") >= cut).coalesce(1).write.parquet(f"{work}/landed/phase1/b")
    requests.filter("event_id % 3 = 0").coalesce(1).write.parquet(f"{work}/landed/phase1/again")
    for phase in ("phase0", "phase[01]"):
        run_until_drained(cycles.start_triggered_scans(
            spark, f"{work}/landed/{phase}/*", requests.schema, scans, cursors, servers, f"{work}/state", f"{work}/ck"))
    modes, accepted = defaultdict(list), defaultdict(list)
    for r in jobs.choose_scan_mode(spark, root()).collect():
        modes[r.account_id].append(r)
    for r in throttle_triggers(requests).filter("accepted").collect():
        accepted[r.account_id].append((r.ts, r.event_id))
    stored = {(r.server, r.item_type): r.last_sync for r in cursors.collect()}
    expected = []
    for account, started in accepted.items():
        for k, (ts, event) in enumerate(sorted(started)):
            for m in modes[account]:
                since = stored.get((m.server, m.item_type))
                full = since is None or (m.cycle + k) % 72 == 0
                expected.append((event, ts, m.server, account, m.item_type, m.cycle + k, full, None if full else since))
    got = cycles.triggered_scans(spark, f"{work}/state")
    assert expected and rows_of(got.select("event_id", "ts", "server", "account_id", "item_type", "cycle", "is_full", "since").collect()) \
        == rows_of(expected)


def test_failed_writes_and_cursors_in_any_arrival_order(spark):
    """The last calls land first, some land twice, and the streams stop in between."""
    from playsync.operators import cursors
    from playsync.streaming import delivery

    calls = read_table(spark, root(), "call_log")
    cut = calls.agg(F.expr("percentile_approx(unix_micros(at), 0.6)")).first()[0]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    calls.filter(F.unix_micros("at") >= cut).coalesce(1).write.parquet(f"{work}/landed/phase0/late")
    calls.filter(F.unix_micros("at") < cut).coalesce(1).write.parquet(f"{work}/landed/phase1/early")
    calls.filter("call_id % 3 = 0").coalesce(1).write.parquet(f"{work}/landed/phase1/again")
    for phase in ("phase0", "phase[01]"):
        for name, start in (("failed", delivery.start_delivery_stream), ("cycles", delivery.start_cursor_stream)):
            run_until_drained(start(spark, f"{work}/landed/{phase}/*", calls.schema, f"{work}/{name}", f"{work}/{name}_ck",
                                    max_files_per_trigger=1))
    assert rows_of(delivery.failed_writes(spark, f"{work}/failed").collect()) == rows_of(jobs.delivery_stream(spark, root()).collect())
    scans, stored, now = read_table(spark, root(), "scan_log"), read_table(spark, root(), "sync_cursors"), 1_796_688_000
    moved = cursors.move_cursors(stored, cursors.earned_cursors(scans, delivery.cycle_outcomes(spark, f"{work}/cycles"), now))
    assert rows_of(moved.collect()) == rows_of(cursors.advance_cursors(stored, scans, calls, now).collect())
