"""Last-writer-wins reconciliation of playback state between servers.

For each cached row L, the donors are the rows of the same account, item type
and match key on *another* server that were played (watched_date > 0).  The
best donor has the greatest watched_date; ties go to the lowest server, then
the lowest local_id.  L needs an update when that date is strictly greater
than its own.  The whole donor record is copied, never merged field by field.

The plan is computed without a window over a whole title, so a title held by
a very large number of rows never lands in one task:

1. per (title, server), the server's best played copy and its number of
   copies (a hash-partitioned aggregate, pre-combined on every map task);
2. per title, the best and runner-up servers among those rows (at most one
   row per server of the account reaches this step) and the title's copies;
3. every row joins its title's best and runner-up; a row on the best
   donor's own server takes the runner-up instead.  Adaptive execution splits
   a title with very many rows over several tasks of this join: nothing after
   it needs the join's partitioning, and the donor side has one row a title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playsync.operators.joins import lookup_join
from playsync.operators.matching import TITLE_KEY, with_match_keys
from playsync.tables import ITEM_COLUMNS, ITEM_KEY, distinct_items

PLAN_COLUMNS = ["account_id", "server", "item_type", "local_id", "match_key", "source_server",
                "source_local_id", "old_watched_date", "name", "series_name", "watched_date",
                "watched_progress", "watched_position_ticks", "is_favorite"]

_STATE = ["name", "series_name", "watched_date", "watched_progress", "watched_position_ticks",
          "is_favorite"]


def _state(rows: DataFrame) -> list[str]:
    """The state columns that ``rows`` carry; a caller that needs only dates can leave out the others."""
    return [c for c in _STATE if c in rows.columns]


def is_newer(remote: Column, local: Column) -> Column:
    """Strictly newer and actually played: equal dates never update."""
    return (remote > F.coalesce(local, F.lit(0))) & (remote > 0)


def best_per_server(played: DataFrame) -> DataFrame:
    """Each server's best played copy of each title.

    Ordering inside a server: greatest watched_date, then lowest local_id.
    The record is packed into a struct whose field order is that ordering,
    so ``min`` picks it.
    """
    rec = F.struct((-F.col("watched_date")).alias("neg_date"), "local_id", *_state(played))
    return played.groupBy(*TITLE_KEY, "server").agg(F.min(rec).alias("rec")).select(*TITLE_KEY, "server", "rec.*")


def best_two_servers(per_server: DataFrame) -> DataFrame:
    """Per title, the best donor record and the best one from another server.

    Input holds at most one row per server and title, so each window
    partition is bounded by the number of servers in the account.
    """
    order = Window.partitionBy(*TITLE_KEY).orderBy("neg_date", "server", "local_id")
    rec = F.struct("server", "local_id", *_state(per_server))
    ranked = per_server.withColumn("rn", F.row_number().over(order)).filter("rn <= 2")
    return (ranked.groupBy(*TITLE_KEY)
            .agg(F.max(F.when(F.col("rn") == 1, rec)).alias("best"),
                 F.max(F.when(F.col("rn") == 2, rec)).alias("second")))


def playback_copies(items: DataFrame) -> DataFrame:
    """Items with their match key and playback state, without the names that no write carries."""
    keyed = items if "match_key" in items.columns else with_match_keys(items)
    return keyed.select(*TITLE_KEY, "server", "local_id", *[c for c in _STATE if c not in ("name", "series_name")])


def plan_from_keyed(keyed: DataFrame, unique: bool = False, targets: DataFrame | None = None) -> DataFrame:
    """The plan over item rows that already carry ``match_key``.

    Every row of a title that was played somewhere meets the title's best and
    runner-up donors.  ``unique`` says the rows are already one per (server,
    item_type, local_id); otherwise identical repeats are removed on the few
    columns the join needs.  ``targets`` are the rows to plan for, if not all.
    """
    donors = best_two_servers(best_per_server(keyed.filter(F.col("watched_date") > 0)))
    local = (keyed if targets is None else targets).select(*TITLE_KEY, "server", "local_id", F.col("watched_date").alias("old_watched_date"))
    joined = (local if unique else local.distinct()).join(donors, TITLE_KEY)
    donor = F.when(F.col("best.server") != F.col("server"), F.col("best")).otherwise(F.col("second"))
    return (joined.withColumn("d", donor)
            .filter(is_newer(F.col("d.watched_date"), F.col("old_watched_date")))
            .select("account_id", "server", "item_type", "local_id", "match_key",
                    F.col("d.server").alias("source_server"),
                    F.col("d.local_id").alias("source_local_id"),
                    "old_watched_date",
                    *[F.col(f"d.{c}").alias(c) for c in _state(keyed)]))


def plan_updates(items: DataFrame, unique: bool = False) -> DataFrame:
    """For every cached copy of a title, the newer state another server holds.

    One row per target (server, item_type, local_id) with the donor's server,
    local_id and state, and the target's old watched_date.  A title is never
    added to a server lacking it, and each local copy is updated separately.
    Items may already carry their ``match_key``; the plan has the state columns
    that they have.
    """
    return plan_from_keyed(items if "match_key" in items.columns else with_match_keys(items), unique)


def _target_account(items: DataFrame, target: str) -> DataFrame:
    return items.filter(F.col("server") == target).select("account_id").distinct()


def _account_rows(items: DataFrame, target: str) -> DataFrame:
    """Rows of the target's account; the account set is a handful of rows."""
    return items.join(F.broadcast(_target_account(items, target)), "account_id", "left_semi")


def target_plan(items: DataFrame, target: str) -> DataFrame:
    """The plan rows of one target server, computed over its account only."""
    return plan_updates(_account_rows(items, target)).filter(F.col("server") == target)


def movie_updates(items: DataFrame, target: str) -> DataFrame:
    """The movie updates one target server needs."""
    return (target_plan(items.filter(F.col("item_type") == "Movie"), target)
            .select("local_id", "name", "watched_date", "watched_progress",
                    "watched_position_ticks", "is_favorite"))


def episode_updates(items: DataFrame, target: str) -> DataFrame:
    """The episode updates one target server needs, with the donor's series name."""
    return (target_plan(items.filter(F.col("item_type") == "Episode"), target)
            .select("local_id", "name", "series_name", "watched_date", "watched_progress",
                    "watched_position_ticks", "is_favorite"))


def target_donors(items: DataFrame, target: str) -> DataFrame:
    """Played rows of the target's account on other servers, with match keys."""
    keyed = with_match_keys(distinct_items(_account_rows(items, target)))
    return keyed.filter((F.col("server") != target) & (F.col("watched_date") > 0))


def latest_remote_watch(items: DataFrame, target: str) -> DataFrame:
    """Per title, the latest play date on the target account's other servers."""
    return (target_donors(items, target).groupBy("item_type", "match_key")
            .agg(F.max("watched_date").alias("latest_watched_date")))


def winning_records(items: DataFrame, target: str) -> DataFrame:
    """Per title, the whole winning donor record on the account's other servers."""
    donors = target_donors(items, target)
    best = best_two_servers(best_per_server(donors))
    return best.select("item_type", "match_key",
                       *[F.col(f"best.{c}").alias(c) for c in ["server", "local_id"] + _STATE])


def latest_donors(items: DataFrame, target: str) -> DataFrame:
    """Every donor row tied at its title's latest play date."""
    donors = target_donors(items, target)
    latest = donors.groupBy("item_type", "match_key").agg(F.max("watched_date").alias("watched_date"))
    return (donors.join(latest, ["item_type", "match_key", "watched_date"], "left_semi")
            .select("server", "item_type", "local_id", "match_key", "watched_date",
                    "watched_progress", "watched_position_ticks", "is_favorite"))


def apply_plan(items: DataFrame, plan: DataFrame) -> DataFrame:
    """The cache after every planned write was made and read back.

    The target row takes the donor's watched_date, progress, position and
    favourite flag; names and all other rows stay unchanged.
    """
    taken = [c for c in ("watched_date", "watched_progress", "watched_position_ticks", "is_favorite") if c in items.columns]
    new = plan.select(*ITEM_KEY, *[F.col(c).alias(f"_new_{c}") for c in taken])
    joined = items.join(new, ITEM_KEY, "left")
    hit = F.col("_new_watched_date").isNotNull()
    return joined.select(*[
        F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in taken else F.col(c)
        for c in [*ITEM_COLUMNS, "match_key"] if c in items.columns])


def donor_flows(plan: DataFrame) -> DataFrame:
    """Planned updates per donor server and target server."""
    return (plan.groupBy("account_id", "item_type", "source_server", "server")
            .agg(F.count(F.lit(1)).alias("updates")))


def unconfigured_servers(items: DataFrame, plan: DataFrame, media_servers: DataFrame) -> DataFrame:
    """Cached servers missing from the configuration: they donate but get nothing."""
    configured = media_servers.select("server").distinct()
    rows = (lookup_join(distinct_items(items), configured, ["server"], "left_anti")
            .groupBy("server")
            .agg(F.first("account_id").alias("account_id"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("watched_date") > 0).alias("played_rows")))
    donated = (plan.groupBy(F.col("source_server").alias("server"))
               .agg(F.count(F.lit(1)).alias("donated")))
    return (rows.join(donated, "server", "left")
            .select("server", "account_id", "rows", "played_rows",
                    F.coalesce(F.col("donated"), F.lit(0)).alias("donated")))
