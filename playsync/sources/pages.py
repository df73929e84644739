"""Landed catalogue pages: parsing, validation and flattening.

A page body is ``{"Items": [Item...], "TotalRecordCount": n, "StartIndex": n}``.
Bodies are parsed once with an explicit schema (``from_json``, PERMISSIVE with
a corrupt-record column), so a bad page never fails a task; it is classified
instead.  Everything downstream works on two narrow projections, never on the
bodies again:

* the page summary: one row per landed page with its status, reject reason,
  item count and total;
* the page items: one row per element of ``Items`` on a valid page.

Repeated pages are identical copies.  They are removed on these narrow
projections (``dropDuplicates`` on the page or item key), so the large body
column is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playsync.functions.dates import is_rfc3339

USER_DATA_SCHEMA = T.StructType([
    T.StructField("PlaybackPositionTicks", T.LongType()),
    T.StructField("PlayedPercentage", T.DoubleType()),
    T.StructField("PlayCount", T.LongType()),
    T.StructField("IsFavorite", T.BooleanType()),
    T.StructField("LastPlayedDate", T.StringType()),
    T.StructField("Played", T.BooleanType()),
    T.StructField("Key", T.StringType()),
    T.StructField("ItemId", T.StringType()),
])

PROVIDER_IDS_SCHEMA = T.StructType([
    T.StructField("Imdb", T.StringType()),
    T.StructField("Tmdb", T.StringType()),
    T.StructField("Tvdb", T.StringType()),
])

ITEM_SCHEMA = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("ServerId", T.StringType()),
    T.StructField("Id", T.StringType()),
    T.StructField("UserData", USER_DATA_SCHEMA),
    T.StructField("ProviderIds", PROVIDER_IDS_SCHEMA),
    T.StructField("Type", T.StringType()),
    T.StructField("SeriesName", T.StringType()),
    T.StructField("SeriesId", T.StringType()),
    T.StructField("SeasonId", T.StringType()),
    T.StructField("SeasonName", T.StringType()),
    T.StructField("RunTimeTicks", T.LongType()),
])

CORRUPT = "_corrupt_record"

PAGE_SCHEMA = T.StructType([
    T.StructField("Items", T.ArrayType(ITEM_SCHEMA)),
    T.StructField("TotalRecordCount", T.LongType()),
    T.StructField("StartIndex", T.LongType()),
    T.StructField(CORRUPT, T.StringType()),
])

PAGE_KEY = ["scan_id", "start_index"]


def _text_fields(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


# Fields of an item that hold text when they are there.
TEXT_PATHS = ([f"$.{name}" for name in _text_fields(ITEM_SCHEMA)]
              + [f"$.ProviderIds.{name}" for name in _text_fields(PROVIDER_IDS_SCHEMA)]
              + [f"$.UserData.{name}" for name in _text_fields(USER_DATA_SCHEMA)])

# Finds, in the schema of a whole body, a field with such a name that holds anything else.
DOUBTFUL = (r"\b(" + "|".join(sorted({path.split(".")[-1] for path in TEXT_PATHS})) + r")`?: (?!STRING|VOID)"
            r"|\bPlayedPercentage`?: (?!BIGINT|DOUBLE|DECIMAL|VOID)")


def parse_page_body(body: Column) -> Column:
    """The typed page struct; a body that breaks the schema sets the corrupt column."""
    return F.from_json(body, PAGE_SCHEMA,
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def _wrapped(body: Column) -> Column:
    """The body as a variant, as the first of two elements; its length is the second.

    Parsing stops after the first JSON value, so text after the body would go
    unseen; the length is missing or out of place when there is any.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), F.length(body), F.lit("]")))


def _schema(value: Column, path: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_variant_get(value, path, "variant")), F.lit("VOID"))


def _alone(wrapped: Column, body: Column) -> Column:
    """Whether a wrapped body is one JSON value without text after it."""
    return F.coalesce((F.try_variant_get(wrapped, "$[1]", "int") == F.length(body))
                      & F.try_variant_get(wrapped, "$[2]", "variant").isNull(), F.lit(False))


def _mistyped(wrapped: Column) -> Column:
    """Whether some item has another value where text, or the played percentage, belongs."""
    def bad_item(item: Column) -> Column:
        bad = ~_schema(item, "$.UserData.PlayedPercentage").rlike("^(BIGINT|DOUBLE|DECIMAL|VOID)")
        for path in TEXT_PATHS:
            bad = bad | ~_schema(item, path).isin("VOID", "STRING")
        return bad
    return F.coalesce(F.exists(F.try_variant_get(wrapped, "$[0].Items", "array<variant>"), bad_item), F.lit(False))


def _reject_reason(status: Column, body: Column, page: Column, wrapped: Column, schema: Column) -> Column:
    """The first reason a page fails its scan.

    ``from_json`` rejects wrong whole numbers, booleans and objects, but it reads
    numbers and objects as text, and the text "NaN" as a number.  The schema of
    the whole body shows whether that may have happened; only then are the items
    looked at one by one, as keys without meaning here may share a field's name.
    """
    malformed = (body.isNull() | page.isNull() | page[CORRUPT].isNotNull()
                 | ~_alone(wrapped, body) | ~schema.startswith("OBJECT")
                 | F.coalesce(F.exists(page["Items"], lambda it: it.isNull()), F.lit(False))
                 | F.when(schema.rlike(DOUBTFUL), _mistyped(wrapped)).otherwise(F.lit(False)))
    bad_date = F.exists(
        page["Items"],
        lambda it: it["UserData"]["LastPlayedDate"].isNotNull()
        & ~is_rfc3339(it["UserData"]["LastPlayedDate"]))
    return (F.when(status.isNull(), F.lit("no_answer"))
            .when(status != 200, F.lit("status"))
            .when(malformed, F.lit("malformed"))
            .when(bad_date, F.lit("bad_date")))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Landed pages with their parsed body and the first reason they fail, if any.

    Narrow per row: no shuffle.  ``reason`` is NULL for a good page.
    """
    columns = ["scan_id", "account_id", "server", "item_type", "start_index", "page_size", "fetched_at", "status"]
    parsed = (pages.select(*columns, "body", parse_page_body(F.col("body")).alias("page"),
                           _wrapped(F.col("body")).alias("wrapped"))
              .withColumn("schema", _schema(F.col("wrapped"), "$[0]")))
    return parsed.select(*columns, "page", _reject_reason(
        *[F.col(name) for name in ("status", "body", "page", "wrapped", "schema")]).alias("reason"))


def page_summary(pages: DataFrame) -> DataFrame:
    """One row per distinct landed page: status, reason, item count and total.

    Columns: scan_id, account_id, server, item_type, start_index, page_size,
    status, reason, n_items (NULL for a bad page), total, last_played (the
    LastPlayedDate text of the page's last item).
    """
    p = parsed_pages(pages)
    good = F.col("reason").isNull()
    items = F.col("page")["Items"]
    summary = p.select(
        "scan_id", "account_id", "server", "item_type", "start_index", "page_size",
        "status", "reason",
        F.when(good, F.coalesce(F.size(items), F.lit(0))).cast("bigint").alias("n_items"),
        F.when(good, F.col("page")["TotalRecordCount"]).alias("total"),
        F.when(good & (F.size(items) > 0),
               F.element_at(items, -1)["UserData"]["LastPlayedDate"]).alias("last_played"))
    return summary.dropDuplicates(PAGE_KEY)


class LandedPages:
    """Landed pages of one job, with the page summary computed once.

    The summary needs every body parsed; it is small (one row per page), so
    it is checkpointed to the shared folder on first use and every operator
    of the job reads that copy instead of parsing the bodies again.
    """

    def __init__(self, pages: DataFrame):
        self.pages = pages
        self._summary: DataFrame | None = None

    @property
    def summary(self) -> DataFrame:
        if self._summary is None:
            from playsync.session import ensure_checkpoint_dir
            ensure_checkpoint_dir(self.pages.sparkSession)
            self._summary = page_summary(self.pages).checkpoint()
        return self._summary


def landed(pages: DataFrame | LandedPages) -> LandedPages:
    """Wrap raw landed pages (or pass an existing wrapper through)."""
    return pages if isinstance(pages, LandedPages) else LandedPages(pages)


def raw_pages(pages: DataFrame | LandedPages) -> DataFrame:
    return pages.pages if isinstance(pages, LandedPages) else pages


def page_rejects(pages: DataFrame) -> DataFrame:
    """Quarantine list: one row per distinct page that fails its scan, with the reason.

    Reasons, first that applies: ``no_answer`` (no status), ``status`` (not
    200), ``malformed`` (not one JSON object with the documented field types;
    names are case-sensitive and unknown keys are ignored), ``bad_date`` (a
    LastPlayedDate that is not an RFC 3339 date-time with offset).
    """
    return (landed(pages).summary.filter(F.col("reason").isNotNull())
            .select("scan_id", "server", "item_type", "start_index", "status", "reason"))


def page_items(pages: DataFrame, of_good_scans: bool = False) -> DataFrame:
    """One row per element of Items on each valid page, with its raw wire values.

    Columns: scan_id, account_id, server, item_type, start_index, pos (0-based),
    the item's fields unnormalised, and total.  Repeated pages give repeated
    rows; callers remove them on the (scan_id, start_index, pos) key.  Callers
    that go on with good scans only, whose pages are all valid, say so with
    ``of_good_scans`` and save the check of each page.
    """
    if of_good_scans:
        p = raw_pages(pages).withColumn("page", parse_page_body(F.col("body")))
        good = F.lit(True)
    else:
        # Exploding NULL yields no rows, so bad pages drop out without a filter
        # (which Spark would push below the parse and evaluate per reference).
        p = parsed_pages(raw_pages(pages))
        good = F.col("reason").isNull()
    exploded = p.select(
        "scan_id", "account_id", "server", "item_type", "start_index",
        F.col("page")["TotalRecordCount"].alias("total"),
        F.posexplode(F.when(good, F.col("page")["Items"])).alias("pos", "it"))
    it = F.col("it")
    return exploded.select(
        "scan_id", "account_id", "server", "item_type", "start_index",
        F.col("pos").cast("int").alias("pos"),
        it["Id"].alias("item_id"),
        it["Name"].alias("item_name"),
        it["Type"].alias("wire_type"),
        it["SeriesName"].alias("series_name"),
        it["SeasonName"].alias("season_name"),
        it["RunTimeTicks"].alias("runtime_ticks"),
        it["ProviderIds"]["Imdb"].alias("imdb"),
        it["ProviderIds"]["Tmdb"].alias("tmdb"),
        it["ProviderIds"]["Tvdb"].alias("tvdb"),
        it["UserData"]["LastPlayedDate"].alias("last_played"),
        it["UserData"]["PlaybackPositionTicks"].alias("position_ticks"),
        it["UserData"]["PlayedPercentage"].alias("played_percentage"),
        it["UserData"]["PlayCount"].alias("play_count"),
        it["UserData"]["IsFavorite"].alias("is_favorite"),
        it["UserData"]["Played"].alias("played"),
        "total",
    )


RAW_ITEM_COLUMNS = ["scan_id", "server", "item_type", "start_index", "pos", "item_id",
                    "item_name", "wire_type", "series_name", "season_name", "runtime_ticks",
                    "imdb", "tmdb", "tvdb", "last_played", "position_ticks",
                    "played_percentage", "play_count", "is_favorite", "played", "total"]


def read_item_pages(pages: DataFrame) -> DataFrame:
    """Flatten valid landed pages into one raw row per item element.

    Keeps the page offset and the position within ``Items``; values are not
    normalised (absent is NULL).  A repeated page counts once; an item
    repeated across pages gives a row for each occurrence.
    """
    return (page_items(pages).select(*RAW_ITEM_COLUMNS)
            .dropDuplicates(["scan_id", "start_index", "pos"]))
