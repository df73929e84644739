"""Judging URLs by site rules and, beyond them, by learned path templates.

A rule names a host, its subdomains included, and the start of a path; the
longest fitting rule decides.  For all other URLs each host gets a tree of path
templates.  Level by level, a segment that takes many values becomes a
wildcard.  A branch whose labelled share of blocked pages does not differ from
its parent's beyond chance is merged into the parent.  A template is rejected
when that share, smoothed towards a prior, passes a threshold.  The labels come
from what the pages show: one that names gambling or adult offers, or shows
hardly any text, counts as blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
LEVELS = 4
HIDDEN = r"(?is)<(script|style|nav)\b.*?</\1>|<!--.*?-->|<[^>]*+>"
UNWANTED = r"(?i)(?<![a-z])(?:casino|poker|jackpot|betting|viagra|porn|xxx|escort)s?(?![a-z])"
LEAST_TEXT = 100


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*+", 0), UPPER, LOWER)
    return F.when(F.instr(url, "://") > 0, host).otherwise("")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    return F.when(F.instr(url, "://") > 0, F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)).otherwise("")


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``(rule, verdict)``, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def unwanted_page(html: Column) -> Column:
    """Whether a page shows unwanted offers or hardly any text; null without a page."""
    shown = F.regexp_replace(html, HIDDEN, " ")
    return shown.rlike(UNWANTED) | (F.length(F.regexp_replace(shown, r"\s+", "")) < LEAST_TEXT)


def path_templates(paths: DataFrame, levels: int = LEVELS, variable_share: float = 0.5, variable_least: int = 8,
                   smoothing: float = 4.0, prior: float = 0.1, significance: float = 1.96) -> DataFrame:
    """The template of every path and its smoothed share of blocked pages.

    ``paths`` has one row per ``(host, path)`` with ``n`` pages, of which
    ``labelled`` have a label and ``blocked`` are labelled as blocked.  The whole
    host is the first template.  Segments below the last level share one ending.  Counting first makes the join back
    to a large host's paths the only step that meets them all again.
    """
    tree = paths.withColumns({"segments": F.split(F.regexp_replace("path", "^/", ""), "/"), "node": F.lit(""),
                              "share": F.lit(prior), "template": F.lit("/")})
    for level in range(levels):
        segment = F.get("segments", F.lit(level))
        if level == levels - 1:
            segment = F.when(F.size("segments") > levels, F.lit("**")).otherwise(segment)
        # Each level reads the one before several times.
        tree = tree.withColumn("segment", F.coalesce(segment, F.lit(""))).checkpoint()
        # A segment's ending stays: an article and an image differ.
        shape = F.concat(F.lit("*"), F.regexp_extract("segment", r"\.[A-Za-z]{1,5}$", 0))
        spread = tree.groupBy("host", "node").agg(
            F.approx_count_distinct("segment").alias("values"), F.count("*").alias("rows"),
            ((F.sum("blocked") + smoothing * prior) / (F.sum("labelled") + smoothing)).alias("whole"))
        variable = (F.col("values") >= variable_least) & (F.col("values") >= variable_share * F.col("rows"))
        tree = (tree.join(spread, ["host", "node"])
                .withColumn("branch", F.concat_ws("/", "node", F.when(variable, shape).otherwise(F.col("segment"))))
                .withColumn("share", F.col("whole") if level == 0 else F.col("share")).drop("values", "rows", "whole"))
        counts = tree.groupBy("host", "branch").agg(F.sum("labelled").alias("seen"), F.sum("blocked").alias("bad"))
        tree = tree.join(counts, ["host", "branch"])
        own = (F.col("bad") + smoothing * prior) / (F.col("seen") + smoothing)
        error = F.sqrt(F.col("share") * (1 - F.col("share")) / F.greatest(F.col("seen"), F.lit(1)))
        # Branches like their parent share its statistics, and so are one template with each other.
        differs = (F.col("seen") > 0) & (F.abs(own - F.col("share")) > significance * error)
        tree = tree.select("host", "path", "n", "labelled", "blocked", "segments", F.col("branch").alias("node"),
                           F.when(differs, own).otherwise(F.col("share")).alias("share"),
                           F.when(differs, F.col("branch")).otherwise(F.col("template")).alias("template"))
    return tree.select("host", "path", "template", F.col("share").alias("blocked_share"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, reject_above: float = 0.5,
               id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``template`` of every row.

    ``rule`` is null where none fits.  A URL that is null or has no ``://`` has
    an empty host and path and is judged by their template.  Repeated rows get
    a row each; other columns are ignored.  Without ``html_col`` no page has a
    label, and what no rule fits is allowed.
    """
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    bad = unwanted_page(F.col(html_col).cast("string")) if html_col in pages.columns else F.lit(None).cast("boolean")
    split = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"), bad.alias("bad"))
    judged = split.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    paths = judged.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("bad").alias("labelled"), F.count_if("bad").alias("blocked"))
    learned = path_templates(paths)
    method = F.when(F.col("blocked_share") > reject_above, "block").otherwise("allow")
    return judged.join(learned, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", method).alias("verdict"), "template", "blocked_share")
