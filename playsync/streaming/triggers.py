"""Throttle sync triggers continuously from the webhook request stream.

The cooldown state of each account (the last accepted trigger time) lives in
the state store, so it carries across micro-batches and restarts.  Within a
micro-batch an account's triggers are taken in (ts, event_id) order.  A
trigger that arrives after a later one was already decided is judged against
the stored state, so a late trigger inside a cooldown is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playsync.operators.throttle import COOLDOWN_SECONDS
from playsync.session import ship_code_by_value
from playsync.sources.webhooks import WEBHOOK_PATH
from playsync.streaming.common import landed_stream

OUTPUT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("ts_micros", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("accepted_before", T.LongType()),
])
STATE_SCHEMA = T.StructType([T.StructField("last_accepted", T.LongType()), T.StructField("n_accepted", T.LongType())])


def _decide(cooldown_micros: int):
    def decide(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["ts_micros", "event_id"], kind="mergesort")
        last, before = state.get if state.exists else (None, 0)
        ts = rows["ts_micros"].to_numpy(dtype=np.int64)
        accepted = np.zeros(len(ts), dtype=bool)
        for i, t in enumerate(ts):
            if last is None or t >= last + cooldown_micros:
                accepted[i] = True
                last = int(t)
        counted = before + np.cumsum(accepted)
        state.update((last, int(counted[-1])))
        yield pd.DataFrame({"event_id": rows["event_id"].to_numpy(), "account_id": rows["account_id"].to_numpy(),
                            "ts_micros": ts, "accepted": accepted, "accepted_before": counted - accepted})
    return decide


def trigger_decisions(requests: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS) -> DataFrame:
    """Accepted or rejected, per trigger of a webhook request stream, and how many its account had accepted before."""
    ship_code_by_value()
    triggers = (requests.filter((F.col("method") == "POST") & (F.col("path") == WEBHOOK_PATH))
                .dropDuplicates(["event_id"])
                .select("event_id", "account_id", F.unix_micros("ts").alias("ts_micros")))
    return (triggers.groupBy("account_id")
            .applyInPandasWithState(_decide(cooldown_seconds * 1_000_000), OUTPUT_SCHEMA, STATE_SCHEMA,
                                    "append", GroupStateTimeout.NoTimeout))


def start_trigger_stream(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         processing_time: str = "5 seconds") -> StreamingQuery:
    """Start throttling; decisions are appended to ``table`` exactly once."""
    decisions = trigger_decisions(landed_stream(spark, source, schema, max_files_per_trigger))
    out = decisions.select("event_id", "account_id", F.timestamp_micros("ts_micros").alias("ts"), "accepted")
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(table)
