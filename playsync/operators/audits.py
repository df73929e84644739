"""Reports on how well syncing works: load, delays, cache changes, doubtful and lost writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playsync.operators.cache import refresh_item_cache
from playsync.operators.delivery import playback_writes
from playsync.operators.ingest import ingest_rows, scan_outcomes
from playsync.operators.joins import lookup_join
from playsync.operators.matching import with_match_keys
from playsync.operators.reconcile import plan_updates
from playsync.tables import ITEM_COLUMNS, ITEM_KEY, distinct_items

_HOUR = 3600 * 1_000_000


def scan_latency(scan_log: DataFrame, pages: DataFrame) -> DataFrame:
    """Per server and type, the time from a scan's start to its last landed page.

    Failed scans and rejected pages count; scans without landed pages do not.
    """
    last = pages.groupBy("scan_id").agg(F.max("fetched_at").alias("last"))
    seconds = (F.unix_micros("last") - F.unix_micros("started_at")) / 1_000_000
    return (scan_log.join(last, "scan_id").groupBy("server", "item_type")
            .agg(F.count("*").alias("scans"), F.avg(seconds).alias("mean_seconds"), F.max(seconds).alias("max_seconds")))


def throttle_backlog(decisions: DataFrame) -> DataFrame:
    """Per account, the triggers rejected while a cycle was already due.

    An accepted trigger opens a phase, which the rejected ones up to the next
    accepted one belong to.  They follow within the cooldown, so a phase is
    found inside the trigger's hour or the hour before.
    """
    t = decisions.select("account_id", "event_id", "accepted", F.unix_micros("ts").alias("at"))
    t = t.withColumn("hour", F.floor(F.col("at") / _HOUR))
    opening = F.when(F.col("accepted"), F.struct("at", "event_id"))
    so_far = (Window.partitionBy("account_id", "hour").orderBy("at", "event_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = t.groupBy("account_id", (F.col("hour") + 1).alias("hour")).agg(F.max(opening).alias("before"))
    phases = (t.withColumn("phase", F.max(opening).over(so_far)).join(before, ["account_id", "hour"], "left")
              .withColumn("phase", F.coalesce("phase", "before"))
              .groupBy("account_id", "phase")
              .agg(F.count_if(~F.col("accepted")).alias("rejected"),
                   F.max(F.when(~F.col("accepted"), F.col("at"))).alias("last")))
    return phases.groupBy("account_id").agg(
        F.count("*").alias("phases"), F.count_if(F.col("rejected") > 0).alias("busy_phases"),
        F.sum("rejected").alias("rejected"), F.max("rejected").alias("most_rejected"),
        F.max((F.col("last") - F.col("phase.at")) / 1_000_000).alias("last_rejected_seconds"))


def cycle_load(media_servers: DataFrame, decisions: DataFrame, start: int, end: int, interval: int = 300,
               full_every: int = 72) -> DataFrame:
    """Cycles that the timer and accepted triggers start per account and UTC day, and how many scan in full.

    Every ``full_every``-th cycle of an account does, from its first.  How many
    of a day's cycles that are follows from the number of cycles before the day.
    """
    def timers_before(second):
        return F.ceil((F.least(F.greatest(second, F.lit(start)), F.lit(end)) - start) / interval)

    days = F.explode(F.sequence(F.to_date(F.timestamp_seconds(F.lit(start))), F.to_date(F.timestamp_seconds(F.lit(end - 1)))))
    second = F.unix_date("day").cast("long") * 86400
    triggered = (decisions.filter(F.col("accepted") & (F.col("ts") >= F.timestamp_seconds(F.lit(start)))
                                  & (F.col("ts") < F.timestamp_seconds(F.lit(end))))
                 .groupBy("account_id", F.to_date("ts").alias("day")).agg(F.count("*").alias("triggered_cycles")))
    load = (media_servers.filter("enabled").select("account_id").distinct().select("account_id", days.alias("day"))
            .withColumn("timer_cycles", timers_before(second + 86400) - timers_before(second))
            .join(triggered, ["account_id", "day"], "left").fillna(0, ["triggered_cycles"]))
    cycles = F.col("timer_cycles") + F.col("triggered_cycles")
    upto = F.sum(cycles).over(Window.partitionBy("account_id").orderBy("day"))
    return (load.withColumn("upto", upto)
            .select("account_id", "day", "timer_cycles", "triggered_cycles",
                    (F.ceil(F.col("upto") / full_every) - F.ceil((F.col("upto") - cycles) / full_every)).alias("full_cycles")))


def cache_changes(item_cache: DataFrame, pages: DataFrame, scan_log: DataFrame) -> DataFrame:
    """What the landed scans added to the cache, removed from it or changed in it.

    When an item was last seen is no change.
    """
    def side(items: DataFrame, name: str) -> DataFrame:
        return items.select(*ITEM_KEY, F.struct(*ITEM_COLUMNS).alias(name))

    both = side(distinct_items(item_cache), "old").join(
        side(refresh_item_cache(item_cache, pages, scan_log), "new"), ITEM_KEY, "full_outer")
    compared = sorted(set(ITEM_COLUMNS) - set(ITEM_KEY) - {"last_seen"})
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared]))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return (both.withColumn("change", change).filter("change is not null")
            .select(*ITEM_KEY, *[F.when(F.col("new").isNull(), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c)
                                 for c in ("account_id", "name")],
                    "change", F.when(F.col("change") == "changed", differing)
                    .otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                    F.col("old.watched_date").alias("old_watched_date"), F.col("new.watched_date").alias("new_watched_date")))


def doubtful_updates(item_cache: DataFrame) -> DataFrame:
    """Planned updates whose donor may be another title than the target, with the reason.

    ``ids``: both copies have a TMDb ID, or as episodes a TVDb ID, and these
    differ.  ``unnamed``: they match by name, and the name is empty.
    """
    items = with_match_keys(distinct_items(item_cache))
    ids = F.struct("tmdb_id", "tvdb_id", "name", "key_tier")
    plan = plan_updates(item_cache).select(*ITEM_KEY, "account_id", "source_server", "source_local_id", "match_key")
    both = (plan.join(items.select(*ITEM_KEY, ids.alias("target")), ITEM_KEY)
            .join(items.select(F.col("server").alias("source_server"), "item_type",
                               F.col("local_id").alias("source_local_id"), ids.alias("donor")),
                  ["source_server", "item_type", "source_local_id"]))
    other = ((F.col("target.tmdb_id") != F.col("donor.tmdb_id"))
             | ((F.col("item_type") == "Episode") & (F.col("target.tvdb_id") != F.col("donor.tvdb_id"))))
    reason = F.when(other, "ids").when((F.col("target.key_tier") == "name") & (F.col("target.name") == ""), "unnamed")
    return both.withColumn("reason", reason).filter("reason is not null").select(*plan.columns, "reason")


def verify_writes(call_log: DataFrame, pages: DataFrame, scan_log: DataFrame) -> DataFrame:
    """Each item's latest accepted write against what its server lists in the next good scan.

    ``confirmed``: the server reports the date written; ``replayed``: a later
    one; ``lost``: an earlier one; ``missing``: a full scan does not list the
    item; ``unread``: no scan has read it since.
    """
    writes = (playback_writes(call_log, exact_path=True)
              .filter("ok and server is not null and item_type is not null and payload_played_sec is not null")
              .groupBy(*ITEM_KEY).agg(F.max(F.struct("at", "call_id", "payload_played_sec")).alias("w")))
    scans = (scan_outcomes(scan_log, pages).filter("good").groupBy("server", "item_type")
             .agg(F.collect_list(F.struct("started_at", "scan_id", "is_full")).alias("scans")))
    checked = (lookup_join(writes, scans, ["server", "item_type"], "left", salt_cols=ITEM_KEY)
               .withColumn("check", F.array_min(F.filter("scans", lambda s: s["started_at"] > F.col("w.at"))))
               .select(*ITEM_KEY, "w.call_id", F.col("w.payload_played_sec").alias("new_watched_date"),
                       "check.scan_id", "check.is_full"))
    listed = ingest_rows(pages, scan_log).select("scan_id", "local_id", F.col("watched_date").alias("read_watched_date"))
    read, written = F.col("read_watched_date"), F.col("new_watched_date")
    return (checked.join(listed, ["scan_id", "local_id"], "left")
            .select(*ITEM_KEY, "call_id", "new_watched_date", "scan_id", "read_watched_date",
                    F.when(read == written, "confirmed").when(read > written, "replayed").when(read < written, "lost")
                    .when(F.col("is_full"), "missing").otherwise("unread").alias("outcome")))
