"""Follow the outcomes of playback-state writes as the call log streams in.

Two streams read the call log, each with its own checkpoint:

* the delivery stream keeps, for every item written to, the failed attempts since
  the last accepted one, and publishes the items whose last write failed, so that
  they can be sent again;
* the cursor stream counts each cycle's writes and failures.  A cursor moves only
  by a cycle whose writes to that server and type all succeeded.

Calls are ordered by their own time, not by arrival.  A call that lands late,
twice or after a restart leads to the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playsync.operators.cursors import CYCLE_KEY, writes_per_cycle
from playsync.session import ship_code_by_value
from playsync.sources.calls import USER_DATA_PATH, succeeded
from playsync.streaming.common import landed_stream

ITEM = ["server", "local_id"]
FAILED = "server string, local_id string, attempts long, account_id long, item_type string, call_id long, path string, body string"
# Times and ids of the failed attempts since the last accepted write, and what the newest one sent.
STATE = ("accepted_at long, accepted_id long, failed_at array<long>, failed_ids array<long>, "
         "account_id long, item_type string, path string, body string")


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Update one item's attempts and publish them; ``attempts`` is 0 when its last write was accepted."""
    accepted, failed, sent = (), set(), (None,) * 4
    if state.exists:
        at, number, times, ids, *sent = state.get
        accepted, failed = () if at is None else (at, number), set(zip(times, ids))
    newest = max(failed, default=())
    for calls in batches:
        for call in calls.itertuples(index=False):
            place = int(call.at_micros), int(call.call_id)
            if call.ok:
                accepted = max(accepted, place)
            else:
                failed.add(place)
                if place > newest:
                    newest, sent = place, (int(call.account_id), call.item_type, call.path, call.body)
    failed = sorted(f for f in failed if f > accepted)
    state.update((*(accepted or (None, None)), [at for at, _ in failed], [number for _, number in failed], *sent))
    account_id, item_type, path, body = sent if failed else (0, "", "", "")
    yield pd.DataFrame({"server": [key[0]], "local_id": [key[1]], "attempts": [len(failed)], "account_id": [account_id],
                        "item_type": [item_type], "call_id": [failed[-1][1] if failed else 0], "path": [path], "body": [body]})


def open_writes(calls: DataFrame) -> DataFrame:
    """After each micro-batch, the failed attempts of every item that it wrote to."""
    ship_code_by_value()
    writes = calls.filter((F.col("kind") == "request") & (F.col("method") == "POST") & F.col("path").rlike(USER_DATA_PATH)
                          & F.col("server").isNotNull())
    return (writes.select("server", F.regexp_extract("path", USER_DATA_PATH, 2).alias("local_id"),
                          F.unix_micros("at").alias("at_micros"), "call_id", succeeded(F.col("code"), F.col("error")).alias("ok"),
                          "account_id", "item_type", "path", "body")
            .groupBy(*ITEM).applyInPandasWithState(_follow, FAILED, STATE, "update", GroupStateTimeout.NoTimeout))


def _publish(rows: DataFrame, table: str, checkpoint: str, available_now: bool, processing_time: str) -> StreamingQuery:
    """Write what each micro-batch changed as ``batch=<id>``; a replayed batch rewrites its own rows."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id:012d}")

    writer = rows.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def start_delivery_stream(spark: SparkSession, source: str, schema, table: str, checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None, processing_time: str = "1 minute") -> StreamingQuery:
    """Start following each item's writes; see :func:`failed_writes` for the result."""
    calls = landed_stream(spark, source, schema, max_files_per_trigger)
    return _publish(open_writes(calls), table, checkpoint, available_now, processing_time)


def start_cursor_stream(spark: SparkSession, source: str, schema, table: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None, processing_time: str = "1 minute") -> StreamingQuery:
    """Start counting each cycle's writes; see :func:`cycle_outcomes` for the result."""
    calls = landed_stream(spark, source, schema, max_files_per_trigger)
    return _publish(writes_per_cycle(calls), table, checkpoint, available_now, processing_time)


def _latest(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    changes = spark.read.parquet(table)
    values = [c for c in changes.columns if c not in (*key, "batch")]
    newest = changes.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("now"))
    return newest.select(*key, *[F.col("now")[c].alias(c) for c in values])


def failed_writes(spark: SparkSession, table: str) -> DataFrame:
    """The items whose last write failed, with that write and the number of attempts since one was accepted."""
    return _latest(spark, table, ITEM).filter("attempts > 0")


def cycle_outcomes(spark: SparkSession, table: str) -> DataFrame:
    """Each cycle's writes by server and type, as :func:`writes_per_cycle` counts them."""
    return _latest(spark, table, CYCLE_KEY)
