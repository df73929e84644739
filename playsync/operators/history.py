"""The plays of every account that its tables still show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playsync.functions.keys import match_key
from playsync.operators.cache import refresh_item_cache
from playsync.operators.delivery import changelog_entries
from playsync.tables import ITEM_KEY, distinct_items

PLAY_KEY = ["account_id", "item_type", "match_key", "watched_date"]


def watch_history(item_cache: DataFrame, pages: DataFrame, scan_log: DataFrame, call_log: DataFrame) -> DataFrame:
    """One row per play of a title, with the servers that show it and those where the user watched it.

    A copy shows the play dates it has in the cache before and after the landed
    scans, and those of accepted writes to it.  A date that the sync wrote to a copy
    was watched elsewhere.  Writes to copies that neither cache holds are left out.
    """
    def shown(items: DataFrame, rank: int) -> DataFrame:
        copy = F.struct(F.lit(rank).alias("rank"), "account_id", match_key().alias("match_key"), "name")
        return items.select(*ITEM_KEY, "watched_date", F.lit(False).alias("written"), copy.alias("copy"))

    written = changelog_entries(call_log).select(
        *ITEM_KEY, F.col("new_watched_date").alias("watched_date"), F.lit(True).alias("written")).distinct()
    dates = (shown(distinct_items(item_cache), 0)
             .unionByName(shown(refresh_item_cache(item_cache, pages, scan_log), 1))
             .unionByName(written, allowMissingColumns=True))
    # All rows of a copy take its newest description; a copy has few rows.
    described = dates.withColumn("copy", F.max("copy").over(Window.partitionBy(*ITEM_KEY)))
    copies = (described.filter("copy is not null and watched_date > 0")
              .groupBy(*ITEM_KEY, "watched_date").agg(F.bool_or("written").alias("written"), F.first("copy").alias("copy"))
              .select(*ITEM_KEY, "watched_date", "written", "copy.account_id", "copy.match_key", "copy.name"))
    return (copies.groupBy(*PLAY_KEY)
            .agg(F.min(F.struct("server", "local_id", "name"))["name"].alias("name"),
                 F.sort_array(F.collect_set("server")).alias("servers"),
                 F.sort_array(F.collect_set(F.when(~F.col("written"), F.col("server")))).alias("watched_on")))
