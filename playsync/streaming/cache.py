"""Keep the item cache current from catalogue pages arriving as a stream.

Pages of one scan may arrive in different micro-batches, twice, or out of
order, so a scan is applied only once it is whole: its logged fetch
succeeded, none of its pages is rejected, and its pages form the full chain
of the paging rule (pages at 0, page_size, ... ending with a short page, the
total, or for a delta scan the page that reaches back past its cursor).
A successful scan that stays short of that is applied as it is after a while,
or when the input has been drained (:func:`apply_unfinished_scans`).

Every micro-batch (``foreachBatch``) does, in the state folder:

1. stage its pages under ``staged/batch=<id>`` (rewritten if the batch is
   replayed);
2. find the scans it touched that are now whole and not yet applied;
3. upsert their rows into the previous cache version: the row from the scan
   that started last wins, and a row older than a sweep already applied to
   its server and type is dropped, so the order in which scans complete
   does not change the result;
4. sweep, for each whole good full scan, the rows of its server and type
   last seen before it started;
5. write the cache as ``cache/v=<id>`` and log the applied scans and sweep
   cutoffs under ``log/batch=<id>``.

A replayed batch ignores its own earlier log rows and overwrites its own
outputs, so restarts neither repeat nor lose work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from playsync.functions.dates import played_instant
from playsync.operators.ingest import latest_rows, scan_outcomes
from playsync.operators.joins import lookup_join, release_lookups
from playsync.sources.pages import LandedPages, page_summary
from playsync.streaming.common import landed_stream, path_exists
from playsync.tables import ITEM_COLUMNS, ITEM_KEY, distinct_items

_SRC = ["_src_started", "_src_scan"]

LOG_SCHEMA = T.StructType([
    T.StructField("scan_id", T.LongType()),
    T.StructField("server", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("cutoff", T.LongType()),
    T.StructField("whole", T.BooleanType()),
    T.StructField("n_pages", T.LongType()),
])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class LandedPagesFromSummary(LandedPages):
    """A page set whose summary is already known (staged pages of a stream)."""

    def __init__(self, summary: DataFrame, pages: DataFrame | None = None):
        super().__init__(pages)
        self._summary = summary


def whole_scans(scan_log: DataFrame, summary: DataFrame) -> DataFrame:
    """Good scans whose landed pages form the whole chain of the paging rule.

    Columns: scan_id.  A delta scan may also end with the page whose last
    item was played before its cursor (the early stop).
    """
    outcomes = scan_outcomes(scan_log, LandedPagesFromSummary(summary))
    good = outcomes.filter("good").select("scan_id", "is_full", "since", F.col("page_size").alias("ps"))
    s = summary.select("scan_id", "start_index", "n_items", "total", "last_played")
    pages = (s.join(good, "scan_id")
             .withColumn("stops", ~F.col("is_full") & F.coalesce(
                 F.unix_seconds(played_instant("last_played")) < F.col("since"),
                 F.col("last_played").isNull())))
    ends = (F.col("n_items") < F.col("ps")) | (F.col("start_index") + F.col("n_items") >= F.col("total")) \
        | F.col("stops")
    per = pages.groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("start_index").alias("lo"), F.max("start_index").alias("hi"),
        F.first("ps").alias("ps"),
        F.count_if(F.col("start_index") % F.col("ps") != 0).alias("off_grid"),
        F.min(F.when(F.coalesce(ends, F.lit(False)), F.col("start_index"))).alias("first_end"))
    return per.filter((F.col("lo") == 0) & (F.col("off_grid") == 0)
                      & (F.col("hi") == (F.col("n") - 1) * F.col("ps"))
                      & (F.col("first_end") == F.col("hi"))).select("scan_id")


def apply_whole_scans(cache: DataFrame, pages: DataFrame, scan_log: DataFrame, scan_ids: DataFrame,
                      cutoffs_before: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert and sweep the given whole scans into ``cache`` (which carries source columns).

    Returns the new cache (with source columns) and the sweep cutoffs of
    the applied full scans.
    """
    wanted = scan_log.join(scan_ids, "scan_id", "left_semi")
    outcomes = scan_outcomes(wanted, pages)
    cutoffs = (outcomes.filter("is_full").select("scan_id", "server", "item_type",
                                                 F.col("started_sec").alias("cutoff")))

    def swept(rows: DataFrame, by: DataFrame) -> DataFrame:
        latest = by.groupBy("server", "item_type").agg(F.max("cutoff").alias("_cut"))
        return (lookup_join(rows, latest, ["server", "item_type"], "left", salt_cols=ITEM_KEY)
                .filter(F.col("_cut").isNull() | (F.col("last_seen") >= F.col("_cut"))).drop("_cut"))

    incoming = swept(latest_rows(pages, wanted).withColumnsRenamed(
        {"started_sec": "last_seen", "started_at": "_src_started", "scan_id": "_src_scan"}), cutoffs_before)
    # A row due for the sweep goes in either case; without it there is less to move to the upsert.
    old, new = (rows.select(*ITEM_KEY, F.struct(*_SRC, *[c for c in ITEM_COLUMNS if c not in ITEM_KEY]).alias(name))
                for rows, name in ((distinct_items(swept(cache, cutoffs)), "old"), (incoming, "new")))
    wins = F.col("new").isNotNull() & (F.col("old._src_started").isNull() | (
        F.struct("new._src_started", "new._src_scan") > F.struct("old._src_started", "old._src_scan")))
    upserted = old.join(new, ITEM_KEY, "full_outer").select(*ITEM_KEY, F.when(wins, F.col("new")).otherwise(F.col("old")).alias("r"))
    return swept(upserted.select(*ITEM_KEY, "r.*").select(*ITEM_COLUMNS, *_SRC), cutoffs), cutoffs


def _staged(spark: SparkSession, state_dir: str, page_schema: T.StructType) -> DataFrame:
    """All staged pages; repeated ones are still there, for whoever parses them to remove."""
    return spark.read.parquet(f"{state_dir}/staged").select("batch", *[f.name for f in page_schema.fields])


def _overdue(scan_log: DataFrame, staged: DataFrame, log: DataFrame, until: Column | None) -> DataFrame:
    """``scan_id`` and ``n_pages`` of successful scans that ended before ``until`` and have pages not yet applied."""
    ended = scan_log.filter(F.col("ok") if until is None else F.col("ok") & (F.col("finished_at") < until))
    landed = staged.select("scan_id", "start_index").distinct().join(ended.select("scan_id"), "scan_id", "left_semi")
    held = landed.groupBy("scan_id").agg(F.count("*").alias("n_pages"))
    return held.join(log.select("scan_id", "n_pages"), ["scan_id", "n_pages"], "left_anti")


def _apply_ready(spark: SparkSession, state_dir: str, batch_id: int, page_schema: T.StructType, scan_log: DataFrame,
                 item_cache: DataFrame, touched: DataFrame | None, until: Column | None,
                 on_version: Callable[[DataFrame, DataFrame, int], None] | None) -> None:
    """Apply the touched scans that are whole and the overdue ones as they are; write a new version if there are any."""
    staged = _staged(spark, state_dir, page_schema)
    log = _read_or_empty(spark, f"{state_dir}/log", T.StructType(LOG_SCHEMA.fields + [T.StructField("batch", T.LongType())]))
    log = log.filter(F.col("batch") < batch_id)
    overdue = _overdue(scan_log, staged, log, until).persist()
    looked_at = overdue.select("scan_id") if touched is None else overdue.select("scan_id").union(touched).distinct()
    scan_pages = lookup_join(staged, looked_at, ["scan_id"], "left_semi", salt_cols=["scan_id", "start_index"]).drop("batch")
    summary = page_summary(scan_pages).persist()
    # A scan applied without its whole chain is applied again once more of its pages land.
    whole = whole_scans(scan_log, summary).join(log.filter("whole").select("scan_id"), "scan_id", "left_anti")
    good = scan_outcomes(scan_log, LandedPagesFromSummary(summary)).filter("good").select("scan_id")
    late = overdue.join(good, "scan_id", "left_semi").select("scan_id", F.lit(False).alias("whole"))
    ready = (late.union(whole.select("scan_id", F.lit(True))).groupBy("scan_id").agg(F.bool_or("whole").alias("whole"))).persist()
    try:
        if ready.isEmpty():
            return
        last = _last_version(spark, state_dir, batch_id)
        previous = _starting_cache(item_cache) if last is None else last
        pages = LandedPagesFromSummary(summary, scan_pages)
        cutoffs_before = log.filter(F.col("cutoff").isNotNull()).select("server", "item_type", "cutoff")
        new_cache, cutoffs = apply_whole_scans(previous, pages, scan_log, ready.select("scan_id"), cutoffs_before)
        new_cache.write.mode("overwrite").parquet(f"{state_dir}/cache/v={batch_id:012d}", compression="zstd")
        counted = summary.groupBy("scan_id").agg(F.count("*").alias("n_pages"))
        entries = (ready.join(counted, "scan_id").join(cutoffs, "scan_id", "left")
                   .select(*[f.name for f in LOG_SCHEMA.fields]))
        entries.write.mode("overwrite").parquet(f"{state_dir}/log/batch={batch_id:012d}")
        if on_version is not None:
            on_version(spark.read.parquet(f"{state_dir}/cache/v={batch_id:012d}"), ready.select("scan_id"), batch_id)
    finally:
        for kept in (overdue, summary, ready):
            kept.unpersist()
        release_lookups()


def start_cache_stream(spark: SparkSession, source: str, page_schema: T.StructType,
                       scan_log: DataFrame, item_cache: DataFrame, state_dir: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       processing_time: str = "1 minute",
                       on_version: Callable[[DataFrame, DataFrame, int], None] | None = None,
                       patience: str = "1 hour") -> StreamingQuery:
    """Start the stream; ``on_version(cache, applied_scans, batch_id)`` runs after each new version.

    A successful scan whose pages do not form the whole chain is applied as it is
    once pages fetched ``patience`` after its end have landed.
    """
    scan_log = scan_log.persist()

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/staged/batch={batch_id:012d}", compression="zstd")
        newest = batch.agg(F.max("fetched_at")).first()[0]
        until = F.lit(newest).cast("timestamp") - F.expr(f"interval {patience}")
        _apply_ready(spark, state_dir, batch_id, page_schema, scan_log, item_cache, batch.select("scan_id").distinct(),
                     until, on_version)

    stream = landed_stream(spark, source, page_schema, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def apply_unfinished_scans(spark: SparkSession, page_schema: T.StructType, scan_log: DataFrame, item_cache: DataFrame,
                           state_dir: str, on_version: Callable[[DataFrame, DataFrame, int], None] | None = None) -> None:
    """Apply all successful scans that still wait for pages, once the input has been drained.

    The cache then equals the batch refresh of the landed pages.  The version
    written takes the number of the next micro-batch, which replaces it if it
    brings more pages.
    """
    if path_exists(spark, f"{state_dir}/staged"):
        last = _staged(spark, state_dir, page_schema).agg(F.max("batch")).first()[0]
        if last is not None:
            _apply_ready(spark, state_dir, last + 1, page_schema, scan_log, item_cache, None, None, on_version)


def _last_version(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame | None:
    """The newest cache version written before ``batch_id``, if there is one."""
    if path_exists(spark, f"{state_dir}/cache"):
        versions = spark.read.parquet(f"{state_dir}/cache")
        before = versions.filter(F.col("v") < batch_id)
        latest = before.agg(F.max("v")).first()[0]
        if latest is not None:
            return spark.read.parquet(f"{state_dir}/cache/v={latest:012d}")
    return None


def _starting_cache(item_cache: DataFrame) -> DataFrame:
    """The cache that the stream starts from, as exported: rows may be repeated."""
    return item_cache.select(*ITEM_COLUMNS, F.lit(None).cast("timestamp").alias("_src_started"),
                             F.lit(None).cast("bigint").alias("_src_scan"))


def current_cache(spark: SparkSession, state_dir: str, item_cache: DataFrame) -> DataFrame:
    """The newest cache version in public columns."""
    last = _last_version(spark, state_dir, 1 << 62)
    return (distinct_items(item_cache) if last is None else last).select(*ITEM_COLUMNS)
