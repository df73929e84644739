"""Scanning texts for credentials, judged by how widely each string is copied.

Strict patterns give the base spans, which are always kept.  Long mixed strings
are further candidates.  Their hashes are aggregated over the whole corpus by
distinct owners and by distinct texts: a string that many owners or many texts
hold is a copied example, one that is rare in both looks like a live credential
and is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playsync.llm import spans as S
from playsync.session import run_folder

KINDS = ("assign", "access", "hex", "live")

ASSIGN = (r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"[A-Za-z0-9+/_.=-]+")
ASSIGNED = r"(?i)^(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
# Runs of one character class; the least length can be part of the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
MIXED = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"


def find_credentials(docs: DataFrame, text_col: str = "text", owner_col: str = "source", id_col: str = "doc_id",
                 max_owners: int = 2, max_texts: int = 3) -> DataFrame:
    """``id_col``, ``base`` and ``spans`` (arrays of ``(start, kind, end)`` over ``KINDS``) of every row.

    A candidate is added when at most ``max_owners`` distinct owners and at most
    ``max_texts`` distinct texts hold its string and it overlaps no base span.
    Null and empty texts have no spans, a null owner counts as one owner, repeated
    rows give a row each and count as one text.

    What the texts hold is written once below the shared checkpoint folder; the
    texts themselves are never shuffled.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "mixed": MIXED}
    # A digit between other characters of its class is the cheapest sign of a long mixed string.
    none = F.array().cast("array<string>")
    needs = {"access": text.contains("AKIA"), "assign": text.contains("=") | text.contains(":")}
    found = docs.select(F.col(id_col).alias("id"), F.col(owner_col).cast("string").alias("owner"), text.alias("text"))
    found = found.withColumns({k: F.when(needs.get(k, F.lit(True)), S.matches(F.col("text"), p)).otherwise(none)
                               for k, p in patterns.items()})
    found = found.withColumns({k: S.located(F.col("text"), p, F.col(k)) for k, p in patterns.items()})

    def long_enough(m: Column) -> Column:
        return F.length(F.regexp_replace(m["value"], ASSIGNED, "")) >= 6

    found = found.select(
        F.monotonically_increasing_id().alias("row"), "id", "owner", F.xxhash64("text").alias("held_in"),
        F.concat(S.as_spans(F.filter("assign", long_enough), 0), S.as_spans(F.col("access"), 1),
                 S.as_spans(F.col("hex"), 2)).alias("base"),
        F.transform("mixed", lambda m: F.struct(m["start"].alias("start"), F.lit(3).alias("kind"), m["end"].alias("end"),
                                                F.xxhash64(m["value"]).alias("string"))).alias("mixed"))
    folder = run_folder(spark, "credentials")
    found.write.parquet(folder)
    found = spark.read.parquet(folder)
    candidates = found.filter(F.size("mixed") > 0).select("row", "owner", "held_in", F.explode("mixed").alias("c"))
    # Distinct counts first reduce to one row per string and holder, so a copied string is summed on the way.
    rare = (candidates.groupBy("c.string").agg(F.count_distinct(F.struct("owner")).alias("owners"),
                                               F.count_distinct("held_in").alias("texts"))
            .filter((F.col("owners") <= max_owners) & (F.col("texts") <= max_texts)))
    live = (candidates.join(rare, F.col("c.string") == F.col("string"), "left_semi")
            .groupBy("row").agg(F.collect_list(F.struct("c.start", "c.kind", "c.end")).alias("live")))
    added = S.outside(F.coalesce("live", F.array().cast(S.NO_SPANS)), F.col("base"))
    return (found.select("row", "id", "base").join(live, "row", "left")
            .select(F.col("id").alias(id_col), "base", F.concat("base", added).alias("spans")))
