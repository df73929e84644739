"""Match keys and what they say about the catalogue of each account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playsync.functions.keys import key_tier, match_key
from playsync.tables import distinct_items

TITLE_KEY = ["account_id", "item_type", "match_key"]


def with_match_keys(items: DataFrame) -> DataFrame:
    """Add ``match_key`` and ``key_tier`` to item rows."""
    return items.withColumn("match_key", match_key()).withColumn("key_tier", key_tier())


def match_keys(item_cache: DataFrame) -> DataFrame:
    """The match key of every distinct cached item and the ID tier it came from."""
    return (with_match_keys(distinct_items(item_cache))
            .select("server", "item_type", "local_id", "account_id", "match_key", "key_tier"))


def key_tier_counts(item_cache: DataFrame) -> DataFrame:
    """Distinct cached items per server, type and key tier."""
    return (match_keys(item_cache).groupBy("server", "item_type", "key_tier")
            .agg(F.count(F.lit(1)).alias("rows")))


def duplicate_copies(item_cache: DataFrame) -> DataFrame:
    """Titles a server holds under two or more local IDs, with those IDs sorted."""
    keyed = with_match_keys(distinct_items(item_cache))
    return (keyed.groupBy("server", "item_type", "match_key")
            .agg(F.first("account_id").alias("account_id"),
                 F.count(F.lit(1)).alias("copies"),
                 F.max("watched_date").alias("newest_watched_date"),
                 F.sort_array(F.collect_list("local_id")).alias("local_ids"))
            .filter(F.col("copies") >= 2)
            .select("server", "item_type", "match_key", "account_id", "copies", "local_ids",
                    "newest_watched_date"))


def match_groups(item_cache: DataFrame) -> DataFrame:
    """Per account and title: servers holding it, copies, played copies, agreement.

    Aggregated in two levels, per (title, server) and then per title, so a
    title held by very many rows is pre-combined on every map task.
    """
    keyed = with_match_keys(distinct_items(item_cache))
    played = F.col("watched_date") > 0
    per_server = (keyed.groupBy(*TITLE_KEY, "server")
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.count_if(played).alias("played_copies"),
                       F.max("watched_date").alias("latest"),
                       F.min(F.when(played, F.col("watched_date"))).alias("min_played"),
                       F.max(F.when(played, F.col("watched_date"))).alias("max_played")))
    return (per_server.groupBy(*TITLE_KEY)
            .agg(F.count(F.lit(1)).alias("servers"),
                 F.sum("copies").alias("copies"),
                 F.sum("played_copies").alias("played_copies"),
                 F.max("latest").alias("latest_watched_date"),
                 F.min("min_played").alias("min_played"),
                 F.max("max_played").alias("max_played"))
            .select(*TITLE_KEY, "servers", "copies", "played_copies",
                    F.coalesce(F.col("latest_watched_date"), F.lit(0)).alias("latest_watched_date"),
                    F.coalesce(F.col("min_played") == F.col("max_played"), F.lit(True)).alias("agreed")))


def hot_match_keys(item_cache: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` titles with the most cached copies (a top-k report)."""
    top = (match_groups(item_cache)
           .orderBy(F.desc("copies"), "account_id", "item_type", "match_key")
           .limit(k))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("copies"), "account_id", "item_type", "match_key")))
    return ranked.select(F.col("rank").cast("int"), "account_id", "item_type", "match_key", "copies", "servers")


def missing_titles(item_cache: DataFrame, media_servers: DataFrame) -> DataFrame:
    """Per configured server and type, the account's titles it does not hold."""
    keyed = with_match_keys(distinct_items(item_cache))
    titles = keyed.select(*TITLE_KEY).distinct()
    per_account = titles.groupBy("account_id", "item_type").agg(F.count(F.lit(1)).alias("titles"))
    held = (keyed.select("server", *TITLE_KEY).distinct()
            .groupBy("server", "account_id", "item_type").agg(F.count(F.lit(1)).alias("held")))
    servers = media_servers.select("server", "account_id")
    out = (servers.join(per_account, "account_id")
           .join(held, ["server", "account_id", "item_type"], "left")
           .select("server", "account_id", "item_type",
                   (F.col("titles") - F.coalesce(F.col("held"), F.lit(0))).alias("missing")))
    return out.filter(F.col("missing") > 0)


def distinct_titles_approx(item_cache: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct titles per account (HyperLogLog sketches, exact for small counts).

    Repeats and copies of a title hash to the same value, so they never add
    to the estimate; sketches merge on every map task before the shuffle.
    """
    keyed = with_match_keys(item_cache)
    return (keyed.groupBy("account_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat_ws("\u0001", "item_type", "match_key"), precision))
                 .alias("titles")))
