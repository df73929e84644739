"""What last-writer-wins matching leaves behind: stuck conflicts, missing IDs, and plays lost with a deleted copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playsync.functions.keys import match_key
from playsync.operators.cache import evicted_items, upsert_items
from playsync.operators.matching import TITLE_KEY, with_match_keys
from playsync.tables import ITEM_KEY, distinct_items

IDS = ("imdb_id", "tmdb_id", "tvdb_id")


def state_conflicts(item_cache: DataFrame) -> DataFrame:
    """Titles whose newest copies, on two or more servers, differ in progress or favourite mark.

    Equal play dates never update, so these copies stay as they are.  Copies are
    added up per title and play date first; only then is the newest date picked.
    """
    dated = (with_match_keys(distinct_items(item_cache)).groupBy(*TITLE_KEY, "watched_date")
             .agg(F.count("*").alias("copies"), F.count_distinct("server").alias("servers"),
                  F.sort_array(F.collect_set("watched_progress")).alias("progress_values"),
                  F.count_if("is_favorite").alias("favorites")))
    found = ["watched_date", "copies", "servers", "progress_values", "favorites"]
    newest = dated.groupBy(*TITLE_KEY).agg(F.max_by(F.struct(*found), "watched_date").alias("n")).select(*TITLE_KEY, "n.*")
    differ = (F.size("progress_values") > 1) | F.col("favorites").between(1, F.col("copies") - 1)
    return newest.filter((F.col("servers") > 1) & differ)


def _usable(name: str) -> Column:
    """An ID as far as it counts; a movie's TVDb ID does not."""
    return F.when(F.col("item_type") == "Episode", F.col(name)) if name == "tvdb_id" else F.col(name)


def _signature() -> Column:
    return F.concat_ws(":", "item_type", *[F.coalesce(_usable(c).cast("string"), F.lit("-")) for c in IDS])


def with_filled_ids(items: DataFrame) -> DataFrame:
    """``items`` with missing IDs taken from copies that share another ID, and ``_gained`` where one was found.

    A value counts only if all copies of the same type, on any account, that have
    the missing ID and agree in another one name the same value.  Copies enter as
    distinct combinations of IDs, so a title held very often costs no more.
    """
    combos = items.select("item_type", *[_usable(c).alias(c) for c in IDS], _signature().alias("_ids")).distinct()
    known = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in IDS])
    each = combos.select("item_type", "_ids", known.alias("ids")).withColumn("by", F.explode("ids")).filter("by.value is not null")
    pairs = each.withColumn("of", F.explode("ids")).filter("by.kind <> of.kind")
    link = ["item_type", "by"]
    said = (pairs.filter("of.value is not null").groupBy(*link, F.col("of.kind").alias("kind"))
            .agg(F.min("of.value").alias("low"), F.max("of.value").alias("high")))
    missing = pairs.filter("of.value is null").select(*link, "_ids", F.col("of.kind").alias("kind"))
    missing = missing.filter((F.col("kind") != "tvdb_id") | (F.col("item_type") == "Episode"))
    agreed = (missing.join(said, [*link, "kind"]).groupBy("_ids", "kind").agg(F.min("low").alias("low"), F.max("high").alias("high"))
              .filter("low = high"))
    found = agreed.groupBy("_ids").agg(*[F.max(F.when(F.col("kind") == c, F.col("low"))).alias(f"_{c}") for c in IDS])
    return (items.withColumn("_ids", _signature()).join(found, "_ids", "left")
            .withColumns({"_gained": F.coalesce(*[f"_{c}" for c in IDS]).isNotNull(), "_old_key": match_key()})
            .withColumns({c: F.coalesce(c, f"_{c}") for c in IDS}).drop("_ids", *[f"_{c}" for c in IDS]))


def gained_ids(filled: DataFrame) -> DataFrame:
    """The copies that gained an ID, with their match keys before and after."""
    return filled.filter("_gained").select(*ITEM_KEY, "account_id", *IDS, F.col("_old_key").alias("old_match_key"), match_key().alias("match_key"))


def rescue_plays(item_cache: DataFrame, pages: DataFrame, scan_log: DataFrame) -> DataFrame:
    """The newest play of a title for each remaining copy, where the copy that held it was just deleted.

    Of several lost copies the one played last counts, then the lowest server and
    local ID.  A title with an equally new or newer remaining copy needs nothing.
    """
    lost = evicted_items(item_cache, pages, scan_log).select(*ITEM_KEY, F.lit(True).alias("lost"))
    rows = with_match_keys(upsert_items(item_cache, pages, scan_log).join(lost, ITEM_KEY, "left")).checkpoint()
    state = ["watched_date", "watched_progress", "watched_position_ticks", "is_favorite"]
    best = F.min(F.struct((-F.col("watched_date")).alias("back"), F.col("server").alias("source_server"),
                          F.col("local_id").alias("source_local_id"), *state))
    donors = rows.filter("lost and watched_date > 0").groupBy(*TITLE_KEY).agg(best.alias("d"))
    left = rows.filter("lost is null")
    newest = left.join(donors, TITLE_KEY, "left_semi").groupBy(*TITLE_KEY).agg(F.max("watched_date").alias("newest"))
    needed = donors.join(newest, TITLE_KEY).filter("d.watched_date > newest")
    return (left.withColumnRenamed("watched_date", "old_watched_date").drop(*state[1:]).join(needed, TITLE_KEY)
            .select("account_id", *ITEM_KEY, "match_key", "old_watched_date", "d.source_server", "d.source_local_id",
                    *[f"d.{c}" for c in state]))

