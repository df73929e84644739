"""Ready-made jobs ``job(spark, root)`` over the stored tables, with production settings."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playsync.llm import (credentials, cross_polytope, importance, jaccard, merkle_manifest, packing,
                          repeated_lines, sentencepiece_nbest, spans, token_counts, toxicity, url_templates)
from playsync.plans.output import write_version
from playsync.session import ensure_checkpoint_dir, ship_code_by_value
from playsync.tables import read_table

CONTEXT_TOKENS = 1024
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    ship_code_by_value()
    return read_table(spark, root, name)


def held_out(doc_id: Column) -> Column:
    """Rows kept from training, by a checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fitted_lexicon(spark: SparkSession, root: str) -> dict[str, float]:
    """A lexicon learned from the labelled documents that are not held out."""
    labels = _table(spark, root, "labels").filter(~held_out(F.col("doc_id")))
    return toxicity.learn_lexicon(toxicity.training_rows(_table(spark, root, "documents"), labels))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, and whether it was kept from training."""
    scored = toxicity.with_toxicity(_table(spark, root, "documents").select("doc_id", "text"),
                                    fitted_lexicon(spark, root), score_col="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def segmentations(spark: SparkSession, root: str) -> DataFrame:
    """The three best piece segmentations of every document, with their ids."""
    return sentencepiece_nbest.encode_nbest(_table(spark, root, "documents"), sentencepiece_nbest.read_model())


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's links at a cosine of 0.95 or more, and its component."""
    return cross_polytope.near_duplicates(_table(spark, root, "embeddings"))


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds one context."""
    counted = token_counts.count_tokens(_table(spark, root, "documents"), token_counts.read_tokenizer())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds credentials."""
    return _digest(credentials.find_credentials(_table(spark, root, "documents")), credentials.KINDS, 3)


def _digest(found: DataFrame, kinds: tuple[str, ...], base_kinds: int) -> DataFrame:
    counts = [spans.of_kind(F.col("base"), k).alias(f"n_{kinds[k]}") for k in range(base_kinds)]
    return found.select("doc_id", *counts, F.sha2(spans.listed(F.col("base"), kinds), 256).alias("base_sha256"),
                        spans.listed(F.col("spans"), kinds).alias("spans"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's component of links by shared four-word shingles."""
    return jaccard.jaccard_components(_table(spark, root, "documents"), n=4, percent=85)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 1024 tokens."""
    pieces = packing.cut_documents(_table(spark, root, "documents"), token_counts.read_tokenizer(), CONTEXT_TOKENS)
    return packing.pack_pieces(pieces, CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block every page's URL."""
    return url_templates.judge_urls(_table(spark, root, "pages"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, root, "embeddings")
    return cross_polytope.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle proof of every document, and whether it exposes tampering.

    For about a third of the documents the text is changed to lower case before the
    proof is checked; ``verified`` is false where that made a difference.
    """
    docs = _table(spark, root, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("lang", "doc_id", merkle_manifest.row_digest(*others, F.col("text")).alias("leaf"),
                         F.when(tampered & (changed != F.col("text")), merkle_manifest.row_digest(*others, changed)).alias("other"))
    found = merkle_manifest.build_manifest(write_version(leaves, "leaves"), "lang", "doc_id")
    folded = merkle_manifest.fold(F.coalesce("other", "leaf"), F.col("path"))
    return (found.select("doc_id", "leaf", "subroot", "root", merkle_manifest.siblings_digest(F.col("path")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root")))


def importance_sample(spark: SparkSession, root: str) -> DataFrame:
    """How much every document looks like the benchmark texts, and the twentieth drawn by that."""
    return importance.draw_like_target(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once lines that ten or more documents hold are gone."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
