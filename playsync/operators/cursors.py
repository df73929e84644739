"""Delta cursors: where each server's next incremental scan starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playsync.sources.calls import playback_writes
from playsync.tables import ITEM_TYPES

CYCLE_KEY = ["account_id", "cycle", "server", "item_type"]


def _types(df: DataFrame) -> DataFrame:
    """One row per input row and item type."""
    return df.withColumn("item_type", F.explode(F.array(*[F.lit(t) for t in ITEM_TYPES])))


def distinct_cursors(sync_cursors: DataFrame) -> DataFrame:
    return sync_cursors.dropDuplicates(["server", "item_type"])


def lookup_cursors(media_servers: DataFrame, sync_cursors: DataFrame) -> DataFrame:
    """The stored cursor of every configured server and type; NULL means never synced."""
    servers = _types(media_servers.select("server", "account_id"))
    return (servers.join(distinct_cursors(sync_cursors), ["server", "item_type"], "left")
            .select("server", "account_id", "item_type", "last_sync"))


def choose_scan_mode(media_servers: DataFrame, sync_cursors: DataFrame, scan_log: DataFrame,
                     full_every: int = 72) -> DataFrame:
    """Full or delta scan per enabled server and type for the next cycle.

    The cycle number is one past the account's last logged cycle (0 for a
    process start).  Full when there is no cursor or the cycle is a multiple
    of ``full_every`` (a 360-minute full interval over 5-minute cycles).
    """
    return scan_settings(next_scans(media_servers, sync_cursors, scan_log), full_every)


def next_scans(media_servers: DataFrame, sync_cursors: DataFrame, scan_log: DataFrame) -> DataFrame:
    """Cursor and next cycle number of every enabled server and type."""
    cursors = lookup_cursors(media_servers.filter(F.col("enabled")), sync_cursors)
    last = scan_log.groupBy("account_id").agg(F.max("cycle").alias("_last"))
    return cursors.join(last, "account_id", "left").withColumn(
        "cycle", F.coalesce(F.col("_last") + 1, F.lit(0)).cast("bigint")).drop("_last")


def scan_settings(scans: DataFrame, full_every: int = 72, keep: tuple[str, ...] = ()) -> DataFrame:
    """How each scan reads its server, from its ``cycle`` and ``last_sync``; ``keep`` names columns to pass on."""
    is_full = F.col("last_sync").isNull() | (F.col("cycle") % full_every == 0)
    return scans.select(
        *keep, "server", "account_id", "item_type", "cycle", is_full.alias("is_full"),
        F.when(~is_full, F.col("last_sync")).alias("since"),
        F.when(is_full, F.lit(500)).otherwise(F.lit(25)).cast("int").alias("page_size"),
        (~is_full).alias("newest_first"))


def writes_per_cycle(call_log: DataFrame) -> DataFrame:
    """Playback-state writes, failed ones and the earliest play date sent, per cycle, server and type."""
    return (playback_writes(call_log).groupBy(*CYCLE_KEY)
            .agg(F.count(F.lit(1)).alias("_n"), F.count_if(~F.col("ok")).alias("_bad"),
                 F.min("payload_played_sec").alias("_min")))


def next_cursors(scan_log: DataFrame, call_log: DataFrame, now: int) -> DataFrame:
    """The cursor each scanned server and type earns in each cycle, see :func:`earned_cursors`."""
    return earned_cursors(scan_log, writes_per_cycle(call_log), now)


def earned_cursors(scan_log: DataFrame, writes: DataFrame, now: int) -> DataFrame:
    """The cursor earned by each cycle's ``writes`` (:func:`writes_per_cycle`).

    No writes: ``now``.  All writes succeeded: the earliest pushed play date
    minus one second, so the next delta re-reads what was pushed.  Any failed
    write, or any failed scan of that type in the cycle: no value.  Values of
    0 or less are dropped.
    """
    failed = (scan_log.groupBy("account_id", "cycle", "item_type")
              .agg(F.bool_or(~F.col("ok")).alias("_failed")))
    candidates = (scan_log.select(*CYCLE_KEY).distinct()
                  .join(failed, ["account_id", "cycle", "item_type"])
                  .filter(~F.col("_failed")).drop("_failed"))
    value = (F.when(F.col("_n").isNull(), F.lit(now).cast("bigint"))
             .when(F.col("_bad") == 0, F.col("_min") - 1))
    return (candidates.join(writes, CYCLE_KEY, "left")
            .select(*CYCLE_KEY, value.alias("last_sync"))
            .filter(F.col("last_sync") > 0))


def upsert_cursors(cursors: DataFrame, new: DataFrame) -> DataFrame:
    """Overwrite cursors by (server, item_type), backwards too; values of 0 or less are refused."""
    accepted = new.filter(F.col("last_sync") > 0).select("server", "item_type", F.col("last_sync").alias("_new"))
    return (distinct_cursors(cursors).select("server", "item_type", "last_sync")
            .join(accepted, ["server", "item_type"], "full_outer")
            .select("server", "item_type", F.coalesce("_new", "last_sync").alias("last_sync")))


def advance_cursors(sync_cursors: DataFrame, scan_log: DataFrame, call_log: DataFrame,
                    now: int) -> DataFrame:
    """The cursor table after the logged cycles: the latest earned value replaces the old one.

    The replacement may move a cursor backwards; pairs that earned nothing
    keep their stored value.
    """
    return move_cursors(sync_cursors, next_cursors(scan_log, call_log, now))


def move_cursors(sync_cursors: DataFrame, earned: DataFrame) -> DataFrame:
    """The cursor table with each server and type at the value that its latest cycle earned."""
    earned = earned.groupBy("server", "item_type").agg(F.max(F.struct("cycle", "last_sync")).alias("_e"))
    return upsert_cursors(sync_cursors, earned.select("server", "item_type", "_e.last_sync"))


def cursor_regressions(sync_cursors: DataFrame, scan_log: DataFrame, call_log: DataFrame,
                       now: int) -> DataFrame:
    """Earned cursors that lie before the stored one, and by how much."""
    old = distinct_cursors(sync_cursors).select("server", "item_type",
                                                F.col("last_sync").alias("old_last_sync"))
    return (next_cursors(scan_log, call_log, now).join(old, ["server", "item_type"])
            .filter(F.col("last_sync") < F.col("old_last_sync"))
            .select(*CYCLE_KEY, "old_last_sync", F.col("last_sync").alias("new_last_sync"),
                    (F.col("old_last_sync") - F.col("last_sync")).alias("back_seconds")))
