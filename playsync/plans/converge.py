"""Repeat plan and apply until no account needs updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playsync.operators.joins import release_lookups
from playsync.operators.matching import TITLE_KEY, with_match_keys
from playsync.operators.reconcile import apply_plan, plan_updates
from playsync.session import ensure_checkpoint_dir
from playsync.tables import ITEM_KEY, distinct_items


def converge_plans(item_cache: DataFrame) -> DataFrame:
    """Rounds, updates and changed rows per account until the plan is empty.

    Each round plans on the cache the previous round produced.  Dates only
    rise and are bounded by the latest play of each title, so the loop ends.
    Every round's cache and plan are checkpointed to the shared folder, which
    cuts the lineage and keeps a lost executor from replaying earlier rounds.
    The loop itself only asks whether a plan is empty; no rows reach the
    driver.  Names and progress never decide who needs an update, so only keys and
    dates are carried from round to round.
    """
    ensure_checkpoint_dir(item_cache.sparkSession)
    cache = distinct_items(with_match_keys(item_cache).select(*ITEM_KEY, "account_id", "match_key", "watched_date")).checkpoint()
    accounts = cache.select("account_id").distinct()
    stats, changed, date = None, None, F.coalesce("watched_date", F.lit(0))
    while True:
        plan = plan_updates(cache, unique=True).checkpoint()
        if plan.isEmpty():
            break
        per_account = plan.groupBy("account_id").agg(F.count(F.lit(1)).alias("updates"))
        stats = per_account if stats is None else stats.unionByName(per_account)
        targets = plan.select("account_id", *ITEM_KEY)
        changed = targets if changed is None else changed.unionByName(targets)
        # Titles never affect each other, and after a round every copy outside
        # the best donor's server has the newest date.  Only a title with copies
        # of different dates on one server can need another round.
        uneven = (cache.groupBy(*TITLE_KEY, "server").agg(F.min(date).alias("first"), F.max(date).alias("last"))
                  .filter("first < last").select(*TITLE_KEY).distinct())
        cache = apply_plan(cache.join(uneven, TITLE_KEY, "left_semi"), plan).checkpoint()
        release_lookups()
    if stats is None:
        return accounts.select("account_id", F.lit(0).cast("bigint").alias("rounds"),
                               F.lit(0).cast("bigint").alias("updates"),
                               F.lit(0).cast("bigint").alias("changed_rows"))
    totals = stats.groupBy("account_id").agg(F.count(F.lit(1)).alias("rounds"),
                                             F.sum("updates").alias("updates"))
    rows = changed.distinct().groupBy("account_id").agg(F.count(F.lit(1)).alias("changed_rows"))
    return (accounts.join(totals, "account_id", "left").join(rows, "account_id", "left")
            .select("account_id",
                    F.coalesce("rounds", F.lit(0)).cast("bigint").alias("rounds"),
                    F.coalesce("updates", F.lit(0)).cast("bigint").alias("updates"),
                    F.coalesce("changed_rows", F.lit(0)).cast("bigint").alias("changed_rows")))
