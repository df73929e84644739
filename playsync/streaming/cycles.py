"""Sync cycles run continuously as catalogue pages arrive.

Built on the cache stream: whenever a micro-batch makes scans whole and
writes a new cache version, the accounts of those scans are re-planned on
it and their writes are emitted to the outbox (``outbox/batch=<id>``).
As in a batch cycle, a type of an account is held back until every scan of it
in the account's latest cycle has been applied, so a failed scan holds it back
for the whole cycle, and only servers scanned in that cycle get writes.
A write already emitted with the same target and play date is not emitted
again, so an unchanged plan is not pushed twice.  Cursors move as a cycle
would move them: to the scan's start when the target needs nothing, else to
one second before the oldest play date pushed to it.

Webhook triggers start cycles through a stream of their own: for every accepted
trigger it writes the scans to run (``scans_due/batch=<id>``), read from the
cursors as they stand.  The pages that these scans fetch land in the page stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from playsync.operators.cursors import next_scans, scan_settings
from playsync.operators.delivery import latest_cycle_scans, request_rows
from playsync.operators.joins import lookup_join
from playsync.operators.reconcile import plan_from_keyed, playback_copies
from playsync.plans.cycle import cycle_targets
from playsync.sources.users import attach_user_ids
from playsync.streaming.cache import LOG_SCHEMA, start_cache_stream
from playsync.streaming.common import landed_stream, path_exists
from playsync.streaming.triggers import trigger_decisions
from playsync.tables import ITEM_KEY

REQUEST_SCHEMA = T.StructType([
    T.StructField("server", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("local_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("watched_date", T.LongType()),
])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def start_sync_stream(spark: SparkSession, source: str, page_schema: T.StructType, scan_log: DataFrame,
                      item_cache: DataFrame, sync_cursors: DataFrame, media_servers: DataFrame,
                      resolved_users: DataFrame, state_dir: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; outputs go below ``state_dir`` (cache, outbox, cursors)."""
    on_version = plan_on_version(spark, scan_log, sync_cursors, media_servers, resolved_users, state_dir)
    return start_cache_stream(spark, source, page_schema, scan_log, item_cache, f"{state_dir}/cache_state",
                              checkpoint, available_now, max_files_per_trigger, on_version=on_version)


def plan_on_version(spark: SparkSession, scan_log: DataFrame, sync_cursors: DataFrame, media_servers: DataFrame,
                    resolved_users: DataFrame, state_dir: str) -> Callable[[DataFrame, DataFrame, int], None]:
    """What the stream does with each new version of the cache: plan, emit writes, move cursors."""
    targets = cycle_targets(scan_log, media_servers).persist()
    latest = latest_cycle_scans(scan_log).select("scan_id", "account_id", "item_type").persist()
    users = resolved_users.persist()

    def on_version(cache: DataFrame, applied: DataFrame, batch_id: int) -> None:
        scans = scan_log.join(applied, "scan_id", "left_semi")
        log = _read_or_empty(spark, f"{state_dir}/cache_state/log", T.StructType(LOG_SCHEMA.fields + [T.StructField("batch", T.LongType())]))
        waiting = latest.join(log.filter(F.col("batch") <= batch_id), "scan_id", "left_anti")
        touched = lookup_join(cache, scans.select("account_id").distinct(), ["account_id"], "left_semi", salt_cols=ITEM_KEY)
        copies = playback_copies(lookup_join(touched, waiting.select("account_id", "item_type").distinct(),
                                             ["account_id", "item_type"], "left_anti", salt_cols=ITEM_KEY))
        plan = plan_from_keyed(copies, unique=True, targets=lookup_join(copies, targets, ["server"], "left_semi", salt_cols=ITEM_KEY))
        emitted = _read_or_empty(spark, f"{state_dir}/outbox", T.StructType(REQUEST_SCHEMA.fields + [T.StructField("batch", T.LongType())]))
        emitted = emitted.filter(F.col("batch") < batch_id).select(*ITEM_KEY, "watched_date")
        fresh = attach_user_ids(plan.join(emitted, ITEM_KEY + ["watched_date"], "left_anti"), users)
        request_rows(fresh, "watched_date").select(*[f.name for f in REQUEST_SCHEMA.fields]).write.mode("overwrite").parquet(
            f"{state_dir}/outbox/batch={batch_id:012d}", compression="zstd")
        pushed = (spark.read.parquet(f"{state_dir}/outbox/batch={batch_id:012d}")
                  .groupBy("server", "item_type").agg((F.min("watched_date") - 1).alias("_pushed")))
        earned = scans.groupBy("server", "item_type").agg(F.max(F.unix_seconds("started_at")).alias("_start"))
        moved = (earned.join(pushed, ["server", "item_type"], "left")
                 .select("server", "item_type", F.coalesce("_pushed", "_start").alias("last_sync"))
                 .filter(F.col("last_sync") > 0))
        previous = _previous_cursors(spark, state_dir, batch_id, sync_cursors)
        new = (previous.join(moved.withColumnRenamed("last_sync", "_new"), ["server", "item_type"], "full_outer")
               .select("server", "item_type", F.coalesce("_new", "last_sync").alias("last_sync")))
        new.write.mode("overwrite").parquet(f"{state_dir}/cursors/v={batch_id:012d}")

    return on_version


def start_triggered_scans(spark: SparkSession, source: str, request_schema: T.StructType, scan_log: DataFrame,
                          sync_cursors: DataFrame, media_servers: DataFrame, state_dir: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None,
                          processing_time: str = "5 seconds") -> StreamingQuery:
    """Start turning accepted triggers into scans of their account's enabled servers; see :func:`triggered_scans`.

    An account's cycles are numbered on from its last logged one.  A micro-batch
    that is replayed after a stop writes its own scans again, so none is lost or
    doubled.
    """
    def order(batch: DataFrame, batch_id: int) -> None:
        cursors = _previous_cursors(spark, state_dir, 1 << 62, sync_cursors)
        started = batch.filter("accepted").select("event_id", "account_id", F.timestamp_micros("ts_micros").alias("ts"), "accepted_before")
        scans = started.join(next_scans(media_servers, cursors, scan_log), "account_id")
        scans = scans.withColumn("cycle", F.col("cycle") + F.col("accepted_before"))
        scan_settings(scans, keep=("event_id", "ts")).write.mode("overwrite").parquet(f"{state_dir}/scans_due/batch={batch_id:012d}")

    decisions = trigger_decisions(landed_stream(spark, source, request_schema, max_files_per_trigger))
    writer = decisions.writeStream.foreachBatch(order).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def triggered_scans(spark: SparkSession, state_dir: str) -> DataFrame:
    """The scans that accepted triggers asked for: per trigger (``event_id``), one for each enabled server and type."""
    return spark.read.parquet(f"{state_dir}/scans_due")


def _previous_cursors(spark: SparkSession, state_dir: str, batch_id: int, sync_cursors: DataFrame) -> DataFrame:
    latest = None
    if path_exists(spark, f"{state_dir}/cursors"):
        versions = spark.read.parquet(f"{state_dir}/cursors")
        latest = versions.filter(F.col("v") < batch_id).agg(F.max("v")).first()[0]
    if latest is None:
        return sync_cursors.dropDuplicates(["server", "item_type"]).select("server", "item_type", "last_sync")
    return spark.read.parquet(f"{state_dir}/cursors/v={latest:012d}")


def emitted_requests(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every write the stream emitted, with the batch that emitted it."""
    return _read_or_empty(spark, f"{state_dir}/outbox", T.StructType(REQUEST_SCHEMA.fields + [T.StructField("batch", T.LongType())]))
