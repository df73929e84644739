"""From landed pages to normalised item rows.

A scan is *good* when its log row says it finished (``ok``), it has landed
pages, and none of them is rejected.  Only good scans feed the cache; one
bad page fails its whole scan, as a failed fetch does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playsync.functions.dates import ZERO_TIME_SECONDS, played_epoch, played_instant
from playsync.functions.ids import parse_provider_id
from playsync.operators.joins import lookup_join
from playsync.sources.pages import landed, page_items, read_item_pages


def _zero_instant() -> Column:
    """The zero time, the instant used for an absent play date in delta scans."""
    return F.timestamp_seconds(F.lit(ZERO_TIME_SECONDS))


def scan_outcomes(scan_log: DataFrame, pages: DataFrame) -> DataFrame:
    """Every logged scan with its landed-page counts and whether it is good.

    Columns: the scan_log columns, started_sec (started_at in epoch seconds,
    floored), pages, rejected_pages, good.
    """
    per_scan = (landed(pages).summary.groupBy("scan_id")
                .agg(F.count(F.lit(1)).alias("pages"),
                     F.count_if(F.col("reason").isNotNull()).alias("rejected_pages")))
    return (scan_log.join(per_scan, "scan_id", "left")
            .withColumn("pages", F.coalesce("pages", F.lit(0)))
            .withColumn("rejected_pages", F.coalesce("rejected_pages", F.lit(0)))
            .withColumn("started_sec", F.unix_seconds("started_at"))
            .withColumn("good", F.col("ok") & (F.col("pages") > 0) & (F.col("rejected_pages") == 0)))


def _stop_pages(pages: DataFrame) -> DataFrame:
    """Per scan, the start_index of the first page whose last item predates nothing yet.

    Returns scan_id and last_instant per page, for the delta stop rule.
    """
    return (landed(pages).summary
            .filter(F.col("reason").isNull() & (F.col("n_items") > 0))
            .select("scan_id", "start_index",
                    F.coalesce(played_instant("last_played"), _zero_instant()).alias("last_instant")))


def delta_scan_plan(scan_log: DataFrame, pages: DataFrame) -> DataFrame:
    """Good delta scans with their cursor instant and the start_index of their stop page.

    Delta pages are newest play first.  A page is kept whole unless its last
    item was played before the cursor; the first such page is the stop page
    (NULL when there is none).
    """
    scans = (scan_outcomes(scan_log, pages)
             .filter(F.col("good") & ~F.col("is_full"))
             .select("scan_id", F.timestamp_seconds("since").alias("since_instant")))
    stops = (_stop_pages(pages).join(scans, "scan_id")
             .filter(F.col("last_instant") < F.col("since_instant"))
             .groupBy("scan_id").agg(F.min("start_index").alias("stop_index")))
    return scans.join(stops, "scan_id", "left")


def _kept_by_delta_rule(d: Column) -> Column:
    """Whether an item survives the early stop against the cursor."""
    return (F.col("stop_index").isNull() | (F.col("start_index") < F.col("stop_index"))
            | ((F.col("start_index") == F.col("stop_index")) & (d > F.col("since_instant"))))


def delta_scan_items(scan_log: DataFrame, pages: DataFrame) -> DataFrame:
    """Items a delta scan keeps under the early-stop rule against its cursor.

    An item exactly at the cursor is kept on a whole page and dropped on the
    stop page; pages after the stop page are ignored.  ``played_at`` is the
    play instant (microseconds), NULL for an absent date or the zero time.
    """
    plan = delta_scan_plan(scan_log, pages)
    items = (page_items(pages, of_good_scans=True)
             .select("scan_id", "server", "item_type", "start_index", "pos", "item_id", "last_played")
             .dropDuplicates(["scan_id", "start_index", "pos"]))
    d = F.coalesce(played_instant("last_played"), _zero_instant())
    kept = lookup_join(items, plan, ["scan_id"], "inner").filter(_kept_by_delta_rule(d))
    return kept.select(
        "scan_id", "server", "item_type", "start_index", "pos",
        F.col("item_id").alias("local_id"),
        F.when(d != _zero_instant(), d).alias("played_at"))


def _normalised(item_type: Column) -> list[Column]:
    """Cache columns from raw item columns; absent values become '', 0 or false."""
    is_movie = item_type == "Movie"
    return [
        F.coalesce(F.col("item_name"), F.lit("")).alias("name"),
        F.when(is_movie, F.lit("")).otherwise(F.coalesce(F.col("series_name"), F.lit(""))).alias("series_name"),
        F.when(is_movie, F.lit("")).otherwise(F.coalesce(F.col("season_name"), F.lit(""))).alias("season_name"),
        parse_provider_id("imdb").alias("imdb_id"),
        parse_provider_id("tmdb").alias("tmdb_id"),
        F.when(~is_movie, parse_provider_id("tvdb")).alias("tvdb_id"),
        F.coalesce(F.col("runtime_ticks"), F.lit(0)).cast("bigint").alias("runtime"),
        played_epoch("last_played").alias("watched_date"),
        F.coalesce(F.col("played_percentage"), F.lit(0.0)).cast("double").alias("watched_progress"),
        F.coalesce(F.col("position_ticks"), F.lit(0)).cast("bigint").alias("watched_position_ticks"),
        F.coalesce(F.col("is_favorite"), F.lit(False)).alias("is_favorite"),
    ]


def filter_item_type(raw_items: DataFrame, item_type: str) -> DataFrame:
    """Rows of one item type; only 'Movie' and 'Episode' exist."""
    if item_type not in ("Movie", "Episode"):
        raise ValueError(f"unsupported item type {item_type!r}")
    return raw_items.filter(F.col("item_type") == item_type)


def normalize_movies(raw_items: DataFrame) -> DataFrame:
    """Raw movie rows (from read_item_pages) as cache columns, one row per raw row.

    IDs are parsed lossily and stay NULL when absent; the play date becomes
    epoch seconds (0 when absent or the zero time); TVDb, Played, PlayCount
    and ServerId are ignored.
    """
    movies = filter_item_type(raw_items, "Movie")
    return (movies.select("scan_id", "start_index", "pos", "server",
                          F.coalesce(F.col("item_id"), F.lit("")).alias("local_id"),
                          *_normalised(F.col("item_type")))
            .drop("series_name", "season_name", "tvdb_id"))


def normalize_episodes(raw_items: DataFrame) -> DataFrame:
    """Raw episode rows as cache columns, with series, season and the TVDb ID."""
    episodes = filter_item_type(raw_items, "Episode")
    return episodes.select(
        "scan_id", "start_index", "pos", "server",
        F.coalesce(F.col("item_id"), F.lit("")).alias("local_id"),
        *_normalised(F.col("item_type")))


INGEST_COLUMNS = ["scan_id", "server", "item_type", "local_id", "name", "series_name",
                  "season_name", "imdb_id", "tmdb_id", "tvdb_id", "runtime", "watched_date",
                  "watched_progress", "watched_position_ticks", "is_favorite"]


def ingest_catalog_pages(pages: DataFrame, scan_log: DataFrame) -> DataFrame:
    """Normalised item rows of every good scan, one per (scan_id, local_id)."""
    return ingest_rows(pages, scan_log).select(*INGEST_COLUMNS)


_SCAN_COLUMNS = ["server", "item_type", "account_id", "started_at", "started_sec", "is_full"]


def _kept_items(pages: DataFrame, scan_log: DataFrame) -> DataFrame:
    """Raw items of good scans with their scan's columns, less what the early-stop rule drops."""
    good = (scan_outcomes(scan_log, pages).filter("good")
            .select("scan_id", *_SCAN_COLUMNS))
    scans = good.join(delta_scan_plan(scan_log, pages), "scan_id", "left")
    items = lookup_join(page_items(pages, of_good_scans=True).drop("server", "item_type", "account_id"),
                        scans, ["scan_id"], "inner")
    d = F.coalesce(played_instant("last_played"), _zero_instant())
    return (items.filter(F.col("is_full") | _kept_by_delta_rule(d))
            .withColumn("local_id", F.coalesce(F.col("item_id"), F.lit(""))))


def latest_rows(pages: DataFrame, scan_log: DataFrame) -> DataFrame:
    """What good scans listed, one normalised row per (server, item_type, local_id).

    The scan that started last wins (then the higher scan_id), and in it the
    item's last occurrence, so one aggregation decides both.  Besides the item
    columns, each row carries its scan's scan_id, account_id, started_at and started_sec.
    """
    rows = _kept_items(pages, scan_log).select(
        "server", "item_type", "local_id", "started_at", "scan_id", "start_index", "pos", "account_id", "started_sec",
        *_normalised(F.col("item_type")))
    key = ["server", "item_type", "local_id"]
    last = rows.groupBy(*key).agg(F.max(F.struct(*[c for c in rows.columns if c not in key])).alias("r"))
    return last.select(*key, "r.*").drop("start_index", "pos")


def ingest_rows(pages: DataFrame, scan_log: DataFrame) -> DataFrame:
    """Normalised item rows of every good scan, one per (scan_id, local_id).

    Besides the item columns, each row carries its scan's account_id,
    started_at, started_sec and is_full.

    Delta scans keep only what the early-stop rule keeps.  An item listed
    twice in a scan (for example repeated at the start of the next page)
    takes its last occurrence.  Repeated pages are identical, so the single
    aggregation on (scan_id, local_id) also removes them.
    """
    scan_cols = _SCAN_COLUMNS
    items = _kept_items(pages, scan_log)
    payload = ["item_name", "series_name", "season_name", "runtime_ticks", "imdb", "tmdb", "tvdb",
               "last_played", "position_ticks", "played_percentage", "is_favorite"]
    # Scan columns depend on scan_id only; grouping by them costs nothing and
    # saves a second join back to the scans.
    last = (items.groupBy("scan_id", "local_id", *scan_cols)
            .agg(F.max(F.struct("start_index", "pos", *payload)).alias("r")))
    flat = last.select("scan_id", "local_id", *scan_cols, *[F.col("r")[c].alias(c) for c in payload])
    return flat.select("scan_id", "server", "item_type", "local_id",
                       *_normalised(F.col("item_type")),
                       "account_id", "started_at", "started_sec", "is_full")


def parse_provider_ids(pages: DataFrame) -> DataFrame:
    """Each distinct raw provider ID text and the integer it parses to (or NULL)."""
    raw = read_item_pages(pages)
    stacked = raw.select(F.explode(F.array(
        F.struct(F.lit("imdb").alias("provider"), F.col("imdb").alias("raw")),
        F.struct(F.lit("tmdb").alias("provider"), F.col("tmdb").alias("raw")),
        F.struct(F.lit("tvdb").alias("provider"), F.col("tvdb").alias("raw")))).alias("p"))
    return (stacked.select("p.provider", "p.raw").filter(F.col("raw").isNotNull())
            .distinct()
            .withColumn("value", parse_provider_id("raw")))


def played_epochs(pages: DataFrame) -> DataFrame:
    """Each distinct last-played text of valid pages and its epoch second."""
    return (read_item_pages(pages).select(F.col("last_played").alias("raw"))
            .filter(F.col("raw").isNotNull()).distinct()
            .withColumn("epoch_seconds", played_epoch("raw")))


def scan_completeness(scan_log: DataFrame, pages: DataFrame) -> DataFrame:
    """Whether each full scan's landed pages form the whole catalogue.

    Complete means: valid pages at 0, page_size, 2*page_size... with no gap;
    each page before the last holds exactly page_size items and does not yet
    reach the total; the last holds fewer than page_size items or reaches
    its TotalRecordCount; and nothing follows it.
    """
    summary = landed(pages).summary
    full = scan_log.filter("is_full").select("scan_id", "server", "item_type",
                                             F.col("page_size").alias("scan_page_size"))
    s = summary.select("scan_id", "start_index", "reason", "n_items", "total")
    per = (s.join(full.select("scan_id", "scan_page_size"), "scan_id")
           .withColumn("max_start", F.max("start_index").over(_by_scan()))
           .groupBy("scan_id")
           .agg(F.count(F.lit(1)).alias("pages"),
                F.sum("n_items").alias("items"),
                F.max(F.when((F.col("start_index") == 0) & F.col("reason").isNull(), F.col("total"))).alias("total"),
                F.count_if(F.col("reason").isNotNull()).alias("bad"),
                F.min("start_index").alias("min_start"),
                F.max("max_start").alias("max_start"),
                F.count_if(F.col("start_index") % F.col("scan_page_size") != 0).alias("off_grid"),
                F.count_if((F.col("start_index") < F.col("max_start"))
                           & ((F.col("n_items") != F.col("scan_page_size"))
                              | F.coalesce(F.col("start_index") + F.col("n_items") >= F.col("total"), F.lit(False)))
                           ).alias("bad_inner"),
                F.max(F.when(F.col("start_index") == F.col("max_start"),
                             (F.col("n_items") < F.col("scan_page_size"))
                             | (F.col("start_index") + F.col("n_items") >= F.col("total")))).alias("last_ends"),
                F.first("scan_page_size").alias("ps")))
    complete = ((F.col("bad") == 0) & (F.col("min_start") == 0) & (F.col("off_grid") == 0)
                & (F.col("max_start") == (F.col("pages") - 1) * F.col("ps"))
                & (F.col("bad_inner") == 0) & F.coalesce(F.col("last_ends"), F.lit(False)))
    return (full.join(per, "scan_id", "left")
            .select("scan_id", "server", "item_type",
                    F.coalesce(F.col("pages"), F.lit(0)).cast("bigint").alias("pages"),
                    F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
                    "total",
                    F.coalesce(complete, F.lit(False)).alias("complete")))


def _by_scan():
    from pyspark.sql import Window
    return Window.partitionBy("scan_id")
