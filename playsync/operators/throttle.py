"""Leading-edge cooldown of sync triggers, per account, in event time.

Per account, triggers are ordered by (ts, event_id).  The first is accepted;
a later one is accepted when it is at least ``cooldown`` after the last
accepted one.  Rejections never extend the cooldown.

The fold is sequential, but it splits exactly at silences: a trigger that
comes ``cooldown`` or more after the previous trigger of its account is
accepted whatever happened before, and the fold restarts there.  So the
input is cut into bursts (runs with gaps shorter than the cooldown) and each
burst is folded on its own; whole bursts are hash-partitioned, sorted inside
their partition and folded with ``mapInPandas``, many bursts per call.  Finding the gaps does not
need a window over a whole account either: triggers are bucketed by hour,
the gap to the previous trigger is a ``lag`` inside the bucket, and the
first trigger of a bucket looks at the last one of the bucket before (an
empty previous bucket means a gap of at least an hour).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playsync.session import ship_code_by_value
from playsync.sources.webhooks import distinct_requests, read_triggers

COOLDOWN_SECONDS = 30
_BUCKET_SECONDS = 3600

DECISION_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("ts_micros", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
])


def accept_leading_edge(ts_micros: np.ndarray, cooldown_micros: int, last_accepted: int | None = None) -> np.ndarray:
    """Accepted flags for sorted times of one burst, of which ``last_accepted`` may have come before.

    Jumps from each accepted time to the first time at least one cooldown
    later, so the work is proportional to the accepted triggers.
    """
    accepted = np.zeros(len(ts_micros), dtype=bool)
    i = 0 if last_accepted is None else int(np.searchsorted(ts_micros, last_accepted + cooldown_micros, side="left"))
    n = len(ts_micros)
    while i < n:
        accepted[i] = True
        i = int(np.searchsorted(ts_micros, ts_micros[i] + cooldown_micros, side="left"))
    return accepted


def _fold_partition(cooldown_micros: int):
    """Fold the bursts of one partition, batch by batch.

    Rows arrive sorted by (burst, ts, event_id).  A burst may go on over any number
    of batches: only its last accepted time is carried from one to the next.
    """
    def fold(batches):
        burst = last = None
        for batch in batches:
            if batch.empty:
                continue
            ts = batch["ts_micros"].to_numpy(dtype=np.int64)
            bursts = batch["burst_id"].to_numpy()
            accepted = np.zeros(len(ts), dtype=bool)
            bounds = np.flatnonzero(np.r_[True, bursts[1:] != bursts[:-1], True])
            for s, e in zip(bounds[:-1], bounds[1:]):
                if bursts[s] != burst:
                    burst, last = bursts[s], None
                accepted[s:e] = accept_leading_edge(ts[s:e], cooldown_micros, last)
                if accepted[s:e].any():
                    last = int(ts[s:e][accepted[s:e]][-1])
            yield pd.DataFrame({"event_id": batch["event_id"].to_numpy(), "account_id": batch["account_id"].to_numpy(),
                                "ts_micros": ts, "accepted": accepted})
    return fold


def burst_starts(triggers: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS) -> DataFrame:
    """Triggers with ``burst`` = the (ts_micros, event_id) of the burst they belong to."""
    cd = cooldown_seconds * 1_000_000
    # At least one cooldown wide, so a trigger within the cooldown lies at most one bucket back.
    width = max(_BUCKET_SECONDS, cooldown_seconds) * 1_000_000
    t = (triggers.select("event_id", "account_id", F.unix_micros("ts").alias("ts_micros"))
         .withColumn("bucket", F.floor(F.col("ts_micros") / width)))
    in_bucket = Window.partitionBy("account_id", "bucket").orderBy("ts_micros", "event_id")
    bucket_last = t.groupBy("account_id", "bucket").agg(F.max("ts_micros").alias("_prev_bucket_last"))
    prev = bucket_last.withColumn("bucket", F.col("bucket") + 1)
    t = (t.withColumn("_prev", F.lag("ts_micros").over(in_bucket))
         .join(prev, ["account_id", "bucket"], "left")
         .withColumn("_prev", F.coalesce("_prev", "_prev_bucket_last"))
         .withColumn("_start", F.col("_prev").isNull() | (F.col("ts_micros") - F.col("_prev") >= cd)))
    mark = F.when(F.col("_start"), F.struct("ts_micros", "event_id"))
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = t.withColumn("_last_start", F.max(mark).over(upto))
    # A burst that began in an earlier bucket: the last start of any earlier bucket.
    starts = (t.groupBy("account_id", "bucket").agg(F.max(mark).alias("_bucket_start"))
              .withColumn("_carried", F.max("_bucket_start").over(
                  Window.partitionBy("account_id").orderBy("bucket")
                  .rowsBetween(Window.unboundedPreceding, -1)))
              .select("account_id", "bucket", "_carried"))
    t = t.join(starts, ["account_id", "bucket"], "left")
    return t.select("event_id", "account_id", "ts_micros",
                    F.coalesce("_last_start", "_carried").alias("burst"))


def throttle_decisions(triggers: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS) -> DataFrame:
    """Accept or reject each trigger under the leading-edge cooldown.

    Bursts are hash-partitioned (whole bursts stay together, many bursts per
    task), sorted within each partition and folded partition by partition.
    """
    ship_code_by_value()
    bursts = burst_starts(triggers, cooldown_seconds)
    keyed = bursts.select("event_id", "account_id", "ts_micros",
                          F.col("burst.ts_micros").alias("burst_ts"), F.col("burst.event_id").alias("burst_ev"))
    ordered = (keyed.repartition("account_id", "burst_ts", "burst_ev")
               .sortWithinPartitions("account_id", "burst_ts", "burst_ev", "ts_micros", "event_id")
               .select("event_id", "account_id", "ts_micros",
                       F.concat_ws(":", "account_id", "burst_ts", "burst_ev").alias("burst_id")))
    folded = ordered.mapInPandas(_fold_partition(cooldown_seconds * 1_000_000), DECISION_SCHEMA)
    return folded.select("event_id", "account_id", F.timestamp_micros("ts_micros").alias("ts"), "accepted")


def throttle_triggers(webhook_requests: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS) -> DataFrame:
    """Which sync triggers start a cycle: one row per trigger with ``accepted``."""
    return throttle_decisions(read_triggers(webhook_requests), cooldown_seconds)


def trigger_responses(webhook_requests: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS) -> DataFrame:
    """The HTTP answer of every inbound request: 404, 405, 200 or 429."""
    reqs = distinct_requests(webhook_requests).select("event_id", "account_id", "ts", "method", "path")
    decisions = throttle_triggers(webhook_requests, cooldown_seconds).select("event_id", "accepted")
    return (reqs.join(decisions, "event_id", "left")
            .select("event_id", "account_id", "ts",
                    F.when(F.col("path") != "/webhook", F.lit(404))
                    .when(F.col("method") != "POST", F.lit(405))
                    .when(F.col("accepted"), F.lit(200))
                    .otherwise(F.lit(429)).cast("int").alias("status")))


def trigger_stats(webhook_requests: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS) -> DataFrame:
    """Triggers received, accepted and rejected per account and source."""
    decisions = throttle_triggers(webhook_requests, cooldown_seconds).select("event_id", "accepted")
    triggers = read_triggers(webhook_requests).select("event_id", "account_id", "source")
    return (triggers.join(decisions, "event_id")
            .groupBy("account_id", "source")
            .agg(F.count(F.lit(1)).alias("received"),
                 F.count_if("accepted").alias("accepted"))
            .withColumn("rejected", F.col("received") - F.col("accepted")))
