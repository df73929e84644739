"""Loading the stored tables and the canonical cache layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLES = ("media_servers", "user_lists", "item_cache", "sync_cursors", "scan_log",
          "catalog_pages", "call_log", "webhook_requests")

# Columns of the item cache, one row per (server, item_type, local_id).
ITEM_COLUMNS = ["server", "account_id", "item_type", "local_id", "name", "series_name",
                "season_name", "imdb_id", "tmdb_id", "tvdb_id", "runtime", "watched_date",
                "watched_progress", "watched_position_ticks", "is_favorite", "last_seen"]

ITEM_KEY = ["server", "item_type", "local_id"]

ITEM_SCHEMA = T.StructType([
    T.StructField("server", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("local_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("series_name", T.StringType()),
    T.StructField("season_name", T.StringType()),
    T.StructField("imdb_id", T.LongType()),
    T.StructField("tmdb_id", T.LongType()),
    T.StructField("tvdb_id", T.LongType()),
    T.StructField("runtime", T.LongType()),
    T.StructField("watched_date", T.LongType()),
    T.StructField("watched_progress", T.DoubleType()),
    T.StructField("watched_position_ticks", T.LongType()),
    T.StructField("is_favorite", T.BooleanType()),
    T.StructField("last_seen", T.LongType()),
])

ITEM_TYPES = ("Movie", "Episode")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def distinct_items(items: DataFrame) -> DataFrame:
    """One row per cached item.

    Exported copies of a row are identical, so keeping one row per
    (server, item_type, local_id) removes them; the hash of the three key
    columns spreads even a hot server evenly.
    """
    return items.dropDuplicates(ITEM_KEY)
