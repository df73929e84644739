"""Request and error counters kept current from the call log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playsync.operators.stats import call_counters
from playsync.streaming.changelog import once_per_call
from playsync.streaming.common import landed_stream


def start_call_stats_stream(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None,
                            processing_time: str = "1 minute",
                            redelivery_bound: str | None = None) -> StreamingQuery:
    """Count calls by metric, error and path; each call_id counts once.

    Seen call_ids and the counters live in the state store under the
    checkpoint (``redelivery_bound`` bounds the seen call_ids, see
    ``once_per_call``).  After every micro-batch the complete counter table is
    written as a new version below ``table`` (``batch=<id>``); the newest
    version is the current snapshot, and a replayed batch rewrites its own
    version.
    """
    calls = once_per_call(landed_stream(spark, source, schema, max_files_per_trigger), redelivery_bound)
    counters = call_counters(calls)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id:012d}")

    writer = (counters.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_counters(spark: SparkSession, table: str) -> DataFrame:
    """The newest published counter snapshot."""
    from pyspark.sql import functions as F
    versions = spark.read.parquet(table)
    newest = versions.agg(F.max("batch").alias("batch"))
    return versions.join(newest, "batch").drop("batch")
