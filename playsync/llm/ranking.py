"""Exact positions in a sorted table of any size, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playsync.llm.linking import lookup
from playsync.plans.output import write_version


def with_positions(rows: DataFrame, order: Sequence[str | Column], within: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``position`` (from 0, in ``order``) and ``group_size`` among the rows that share ``within``.

    The sorted rows are stored with their place in their partition.  How many rows
    earlier partitions hold needs one line per partition and group, so even a
    single group of all rows is sorted and numbered by many tasks.  The columns
    of ``within`` may not be null; rows that tie in ``order`` come in any order.
    """
    within = list(within)
    placed = write_version(rows.orderBy(*within, *order).withColumn("_place", F.monotonically_increasing_id())
                           .withColumn("_part", F.shiftright("_place", 33)), "sorted")
    runs = placed.groupBy(*within, "_part").agg(F.min("_place").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy(*within)
    earlier = F.sum("rows").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(*within, "_part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("_shift"),
                       F.sum("rows").over(group).alias("group_size")).checkpoint()
    return (placed.join(lookup(runs), [*within, "_part"]).withColumn("position", F.col("_place") + F.col("_shift"))
            .drop("_place", "_part", "_shift"))
