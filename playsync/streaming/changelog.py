"""Append audit rows of accepted writes continuously as the call log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playsync.operators.delivery import CHANGELOG_COLUMNS
from playsync.sources.calls import PAYLOAD_SCHEMA, USER_DATA_PATH, succeeded
from playsync.functions.dates import played_instant
from playsync.streaming.common import landed_stream


def once_per_call(calls: DataFrame, redelivery_bound: str | None = None) -> DataFrame:
    """Each call_id once across all micro-batches.

    Without a bound every call_id stays in the state store, so a repeat is
    dropped however late it lands.  With ``redelivery_bound`` (for example
    ``"7 days"``) the state is kept only that long past the newest call
    time seen, which bounds the state for a stream that never ends.
    """
    if redelivery_bound is None:
        return calls.dropDuplicates(["call_id"])
    return calls.withWatermark("at", redelivery_bound).dropDuplicatesWithinWatermark(["call_id"])


def changelog_rows(calls: DataFrame, redelivery_bound: str | None = None) -> DataFrame:
    """Changelog rows of a call stream, each call_id once across all micro-batches.

    Accepted writes are filtered first; the de-duplication keeps one entry
    per call_id in the state store, so a call_id landing again later, or
    after a restart, is not appended twice.
    """
    accepted = calls.filter(
        (F.col("kind") == "request") & (F.col("method") == "POST") & F.col("path").rlike(USER_DATA_PATH)
        & succeeded(F.col("code"), F.col("error")))
    once = once_per_call(accepted, redelivery_bound) if accepted.isStreaming else accepted.dropDuplicates(["call_id"])
    payload = F.from_json("body", PAYLOAD_SCHEMA)
    return once.withColumn("_p", payload).select(
        "call_id", "account_id", "cycle", "server", "item_type",
        F.regexp_extract("path", USER_DATA_PATH, 2).alias("local_id"),
        F.unix_seconds("at").alias("date"),
        F.unix_seconds(played_instant(F.col("_p.LastPlayedDate"))).alias("new_watched_date"),
        F.col("_p.PlayedPercentage").alias("new_watched_progress"),
        F.col("_p.PlaybackPositionTicks").alias("new_watched_position_ticks"),
        F.col("_p.IsFavorite").alias("new_is_favorite")).select(*CHANGELOG_COLUMNS)


def start_changelog_stream(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                           processing_time: str = "5 minutes",
                           redelivery_bound: str | None = None) -> StreamingQuery:
    """Start the stream; the Parquet sink and its checkpoint make appends exactly-once."""
    rows = changelog_rows(landed_stream(spark, source, schema, max_files_per_trigger), redelivery_bound)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(table)
