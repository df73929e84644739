"""Drawing the documents that look most like a target text collection.

Documents and targets are described by hashed runs of one to three words.  A
bucket of the hash gains as it is more frequent in the target than in the corpus;
a document's weight is the sum of gains over its word runs, the logarithm of how
much likelier the target would have produced it.  Adding Gumbel noise to the
weights and taking the highest draws without replacement in proportion to them.

A batch of texts is joined into one, with a separator that is no part of a word.
One regular expression then finds all words, and the offsets at which documents
start tell which runs would cross from one document into the next; these do not
count.  Checksums of all runs are made together, one byte position at a time.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playsync.llm.ranking import with_positions
from playsync.llm.token_counts import balanced
from playsync.plans.output import write_version

# ASCII letters and digits, and every byte of a character beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
LONGEST_RUN = 3
BUCKETS = 10_000
SHORT = 48


def _crc_table() -> np.ndarray:
    """The 256 steps of CRC-32 for one byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


CRC = _crc_table()


def _extend(state: np.ndarray, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Checksum states after the bytes ``data[start:start + size]``, many at once."""
    order = np.argsort((SHORT + 1 - np.minimum(size, SHORT + 1)).astype(np.uint8), kind="stable")
    state, start, size = state[order], start[order], size[order]
    long = int(np.searchsorted(-size, -SHORT, side="left"))
    for k in range(long):
        piece = data[start[k]:start[k] + size[k]].tobytes()
        state[k] = zlib.crc32(piece, int(state[k]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    at, last = 0, len(size)
    while True:
        last = long + int(np.searchsorted(-size[long:last], -at, side="left"))
        if last == long:
            break
        now = state[long:last]
        state[long:last] = CRC[(now ^ data[start[long:last] + at]) & 0xFF] ^ (now >> np.uint32(8))
        at += 1
    out = np.empty_like(state)
    out[order] = state
    return out


def word_runs(texts: list[str | None], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text, and the text and bucket of every run of one to three words."""
    encoded = [(t or "").encode().lower() for t in texts]
    offsets = np.cumsum([0, *(len(t) + 1 for t in encoded[:-1])])
    # The separator also stands for the space between the words of a run.
    joined = b"\n".join(encoded)
    spans = np.fromiter(chain.from_iterable(m.span() for m in WORD.finditer(joined)), np.int64).reshape(-1, 2)
    start, size = spans[:, 0], spans[:, 1] - spans[:, 0]
    text = np.searchsorted(offsets, start, side="right") - 1
    data = np.frombuffer(joined, np.uint8)
    state = _extend(np.full(len(start), 0xFFFFFFFF, np.uint32), data, start, size)
    texts_of, found = [text], [state]
    for more in range(1, LONGEST_RUN):
        state = state[:-1]
        state = CRC[(state ^ np.uint32(32)) & 0xFF] ^ (state >> np.uint32(8))
        state = _extend(state, data, start[more:], size[more:])
        within = text[more:] == text[:len(text) - more]
        texts_of.append(text[more:][within])
        found.append(state[within])
    checksums = ~np.concatenate(found)
    return np.bincount(text, minlength=len(texts)), np.concatenate(texts_of), (checksums % np.uint32(buckets)).astype(np.int64)


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts together; every task adds up its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in (part for whole in batches for part in balanced(whole, 0)):
            total += np.bincount(word_runs(batch.column(0).to_pylist(), buckets)[2], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    found = (docs.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(buckets, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target; one is added to all counts."""
    size, every, wanted = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (every + size) / ((s + 1) * (wanted + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in balanced(whole)):
            words, text, bucket = word_runs(batch.column(1).to_pylist(), len(shared.value))
            count = np.bincount(text, minlength=batch.num_rows)
            weight = np.bincount(text, weights=shared.value[bucket], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(count), pa.array(weight.astype(np.int64))],
                                             ["id", "n_words", "n_features", "weight"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(add_up, "id long, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def noise(id_col: str, seed: int) -> F.Column:
    """Gumbel noise in thousandths, drawn from a hash of the id, so that it is the same in every run."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
                     id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """``id_col, n_features, weight, score, rank`` of every row of ``docs``; ``rank`` is null for those not drawn.

    Of the documents with at least ``least_words`` words, ``percent`` percent are
    drawn: the highest scores, and the smaller id among equal ones.  Null and empty
    texts have no words and weight 0.  Repeated rows are documents of their own.
    A row without an id has no score and is never drawn.  An empty target makes
    rare word runs gain.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, text_col, buckets))
    scored = write_version(weigh(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + noise(id_col, seed)),
                           "importance")
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    ranked = with_positions(scored.filter(able).withColumn("all", F.lit(0)), [F.desc("score"), id_col], ["all"])
    drawn = F.when(F.col("position") < F.floor(F.col("group_size") * percent / 100), F.col("position") + 1)
    columns = [id_col, "n_features", "weight", "score"]
    return (ranked.select(*columns, drawn.cast("long").alias("rank"))
            .unionByName(scored.filter(~able).select(*columns, F.lit(None).cast("long").alias("rank"))))
