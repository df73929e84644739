"""Titles whose copies carry common IDs but get different match keys.

A copy is matched by its best ID alone.  If one server knows a film by its IMDb ID
and another only by its TMDb ID, the two never exchange playback state, although a
third copy with both IDs shows that they are the same film.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playsync.operators.components import connected_components
from playsync.operators.matching import with_match_keys
from playsync.session import ensure_checkpoint_dir
from playsync.tables import ITEM_KEY, distinct_items

COPY = ["title", "match_key", "server"]


def _ids() -> Column:
    """A copy's provider IDs within its account and type, best first."""
    named = [F.when(F.col(f"{kind}_id").isNotNull() & applies, F.concat_ws(":", "account_id", "item_type", F.lit(kind), f"{kind}_id"))
             for kind, applies in (("imdb", F.lit(True)), ("tmdb", F.lit(True)), ("tvdb", F.col("item_type") == "Episode"))]
    return F.array_compact(F.array(*named))


def split_copies(item_cache: DataFrame) -> DataFrame:
    """``account_id, item_type, title, match_key, server, watched_date, copies`` of the copies of split titles.

    Copies are one title if a chain of shared IDs connects them.  Links run
    between IDs, not copies, so a title held by very many copies is no larger a
    graph than one held twice.  A copy's match key comes from its best ID, so the
    best IDs alone show which titles are split.
    """
    narrow = (with_match_keys(item_cache).filter(F.size(_ids()) > 0)
              .select(*ITEM_KEY, "account_id", "imdb_id", "tmdb_id", "tvdb_id", "match_key", "watched_date"))
    keyed = distinct_items(narrow).checkpoint().withColumn("ids", _ids()).withColumn("id", F.col("ids")[0])
    pairs = keyed.filter(F.size("ids") > 1).select("ids").distinct()
    links = pairs.select(F.col("ids")[0].alias("a"), F.explode(F.slice("ids", 2, 2)).alias("b"))
    titles = connected_components(links).select(F.col("node").alias("id"), F.col("root").alias("title"))
    best = keyed.select("id").distinct().join(titles, "id").checkpoint()
    split = best.groupBy("title").agg(F.count("*").alias("ids")).filter("ids > 1")
    return (keyed.select("account_id", "item_type", "id", "match_key", "server", "watched_date")
            .join(best.join(split.select("title"), "title", "left_semi"), "id")
            .groupBy("account_id", "item_type", "title", "match_key", "server", "watched_date").agg(F.count("*").alias("copies")))


def _newest_elsewhere(dated: DataFrame) -> DataFrame:
    """For each title, key and server: the newest play under another key on another server.

    ``dated`` has the newest play of each.  Of a server's keys the two newest
    suffice.  Of what is left in a title, five entries answer every question: the
    newest; the newest with another key, and with another key and yet another
    server; and the same with keys and servers swapped.
    """
    order = Window.partitionBy("title", "server").orderBy(F.desc("date"), "match_key")
    best = dated.withColumn("place", F.row_number().over(order)).filter("place <= 2")
    entries = best.groupBy("title").agg(F.sort_array(F.collect_list(F.struct("date", "match_key", "server")), asc=False).alias("all"))

    def first(*others: tuple[str, str]) -> Column:
        """The newest entry that differs from each named column in the named field."""
        return F.get(F.filter("all", lambda e: F.forall(F.array(*[
            F.coalesce(e[name] != F.col(column)[name], F.lit(True)) for column, name in others]), lambda x: x)), F.lit(0))

    entries = entries.withColumn("e", F.get("all", F.lit(0)))
    entries = entries.withColumns({"k": first(("e", "match_key")), "s": first(("e", "server"))})
    entries = entries.withColumns({"ks": first(("e", "match_key"), ("k", "server")), "sk": first(("e", "server"), ("s", "match_key"))})
    few = entries.select("title", F.array_compact(F.array("e", "k", "s", "ks", "sk")).alias("few"))
    other = F.filter("few", lambda e: (e["match_key"] != F.col("match_key")) & (e["server"] != F.col("server")))
    return dated.join(few, "title").select(*COPY, F.array_max(F.transform(other, lambda e: e["date"])).alias("elsewhere"))


def split_titles(item_cache: DataFrame) -> DataFrame:
    """Titles with two or more match keys, between which playback state never passes.

    ``held_back`` counts the copies that lack a newer play which another server
    holds under another key.  The order of the input does not matter; identical
    repeated rows count once.
    """
    ensure_checkpoint_dir(item_cache.sparkSession)
    copies = split_copies(item_cache).checkpoint()
    newest = copies.groupBy(*COPY).agg(F.max("watched_date").alias("date"))
    behind = F.when(F.col("watched_date") < F.col("elsewhere"), F.col("copies")).otherwise(0)
    # Joined by server and key as well, so that a title with very many copies is spread.
    judged = copies.join(_newest_elsewhere(newest), COPY).groupBy("account_id", "item_type", *COPY).agg(
        F.sum("copies").alias("copies"), F.sum(behind).alias("held_back"))
    return (judged.groupBy("account_id", "item_type", "title")
            .agg(F.sort_array(F.collect_set("match_key")).alias("match_keys"), F.sum("copies").alias("copies"),
                 F.count_distinct("server").alias("servers"), F.sum("held_back").alias("held_back"))
            .select("account_id", "item_type", F.col("match_keys")[0].alias("first_key"), "match_keys", "copies", "servers", "held_back"))
