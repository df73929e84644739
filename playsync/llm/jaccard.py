"""Joining documents whose sets of word n-grams have a high Jaccard similarity.

Each document's n-gram hashes are XORed into the words of a parity sketch.  An
n-gram that only one of two documents has changes one word, so the number of
words in which two sketches differ is at most the size of the sets' symmetric
difference.  A similarity threshold bounds that difference by ``D``; sketches of
``D + 1 + s`` words of linked documents therefore agree in at least ``s + 1``
words (pigeonhole), and they still share one if each leaves out the ``s`` words
that come first in an order both agree on.  Those that stand for fewest rare
n-grams come first, so that a passage many documents hold makes no candidates.
Which n-grams are common is learned from a sample; that choice affects only the
number of candidates, never the result.  Sketches are built per size band, since ``D``
grows with the sets.

Sharing a word makes documents candidates.  Candidates are compared first by the
Hamming distance of bit sketches, which again bounds the symmetric difference
from below, then by their sets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playsync.llm.components import connected_components
from playsync.llm.linking import link_in_groups, lookup, spread
from playsync.session import freed_shuffles

BAND_RATIO = 1.6
MEMO_WORDS = 150_000
SAMPLE_DOCUMENTS = 5_000


class Shingler:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    A-Z are lower-cased; words are separated by ASCII white space.  A text with
    fewer than ``n`` words has one n-gram, all its words; one without words has none.
    """

    def __init__(self, n: int):
        self.n = n
        self._memo: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if not words:
            return np.empty(0, np.uint64)
        memo = self._memo
        hashes = list(map(memo.get, words))
        if None in hashes:
            if len(memo) > MEMO_WORDS:
                memo.clear()
            for k, (word, known) in enumerate(zip(words, hashes)):
                if known is None:
                    hashes[k] = memo[word] = xxhash.xxh3_64_intdigest(word)
        values = np.array(hashes, np.uint64)
        size = min(self.n, len(values))
        mixed = np.full(len(values) - size + 1, size, np.uint64)
        for k in range(size):
            mixed = (mixed ^ values[k:len(values) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def band_edges(least: int) -> list[int]:
    """Where size bands start, up to the first above ``least``."""
    edges = [1]
    while edges[-1] <= least:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_RATIO)))
    return edges


def bands_of(size: int, percent: int) -> tuple[list[int], int, int]:
    """Where bands start, and the first and last band in which a set of this size meets those it may link with."""
    edges = band_edges(size)
    return edges, bisect_right(edges, -(-size * percent // 100)) - 1, bisect_right(edges, size) - 1


def sketch_words(grams: np.ndarray, percent: int, common: np.ndarray | None = None) -> np.ndarray:
    """The sketch words under which a document meets all documents it may link with."""
    size = len(grams)
    edges, first, last = bands_of(size, percent)
    rare = np.ones(size, np.int64)
    if common is not None and len(common):
        rare -= common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams
    out = []
    for band in range(first, last + 1):
        # The smaller of two linked documents has fewer than edges[band + 1] n-grams.
        differing = (edges[band + 1] - 1) * (100 - percent) // percent
        spare = (differing + 1) // 2
        words = differing + 1 + spare
        # The hashes are sorted, so equal ranges of hash values are slices.
        place = ((grams >> np.uint64(32)) * np.uint64(words)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(place, prepend=np.uint64(words)))
        parity = np.bitwise_xor.reduceat(grams, starts)
        held = np.add.reduceat(rare, starts)
        place = place[starts]
        empty = words - len(starts)
        if spare > empty:
            kept = np.lexsort((parity, place, held))[spare - empty:]
            parity, place, held = parity[kept], place[kept], held[kept]
        elif empty > spare:
            # Too few n-grams for so many words: the first empty words take part as well.
            gaps = np.setdiff1d(np.arange(words, dtype=np.uint64), place)[spare:]
            parity = np.concatenate([parity, np.zeros(len(gaps), np.uint64)])
            place = np.concatenate([place, gaps])
        salt = np.uint64((band + 1) * 0xD6E8FEB86659FD93 % 2**64)
        out.append((parity ^ ((place + np.uint64(1)) * np.uint64(0xA24BAED4963EE407))) * np.uint64(0x9FB21C651E98DF25) ^ salt)
    return np.concatenate(out)


def common_grams(texts: DataFrame, n: int, documents: int = SAMPLE_DOCUMENTS, least: int = 3) -> np.ndarray:
    """Sorted hashes of the n-grams that at least ``least`` of about ``documents`` sampled texts hold."""
    share = max(1, texts.count() // documents)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(n)
        for batch in batches:
            found = [shingles(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["gram"])

    chosen = texts.select("text").filter(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
    found = (chosen.mapInArrow(grams, "gram long").groupBy("gram").count().filter(F.col("count") >= least)
             .select("gram").toArrow())
    return np.sort(found.column("gram").to_numpy().view(np.uint64))


def linked_texts(n: int, percent: int) -> Callable[[pa.Array], np.ndarray]:
    """Labels the components of a block of texts, comparing n-gram sets exactly."""

    def label(texts: pa.Array) -> np.ndarray:
        shingles = Shingler(n)
        sets = [shingles(t) for t in texts.to_pylist()]
        sizes = np.array([len(s) for s in sets])
        bits = max(64, 1 << int(2 * sizes.max() - 1).bit_length())
        sketches = np.zeros((len(sets), bits // 64), np.uint64)
        for row, grams in zip(sketches, sets):
            odd = np.flatnonzero(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1)
            np.bitwise_or.at(row, odd >> 6, np.uint64(1) << (odd & 63).astype(np.uint64))

        def neighbours(i: int, others: np.ndarray) -> np.ndarray:
            both = sizes[others] + sizes[i]
            near = others[np.minimum(sizes[others], sizes[i]) * 100 >= percent * np.maximum(sizes[others], sizes[i])]
            if len(near):
                both = sizes[near] + sizes[i]
                apart = np.bitwise_count(sketches[near] ^ sketches[i]).sum(axis=1, dtype=np.int64)
                near = near[apart * (100 + percent) <= both * (100 - percent)]
            found = []
            for j in near.tolist():
                place = np.minimum(np.searchsorted(sets[i], sets[j]), sizes[i] - 1)
                shared = int((sets[i][place] == sets[j]).sum())
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    found.append(j)
            return np.array(found, dtype=np.int64)

        return spread(len(sets), neighbours)

    return label


def jaccard_components(docs: DataFrame, n: int = 4, percent: int = 85, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents link when the shared n-grams are at least ``percent`` percent of
    all n-grams of both; a component is named by its smallest id.  Null and empty
    texts have no n-grams and link with nothing.  Rows that share an id count as
    one document; rows without an id are their own and have a null component.
    """
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(common_grams(narrow.filter("text is not null"), n))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(n)
        for batch in batches:
            ids, words = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams = shingles(text.as_py())
                if len(grams):
                    words.append(sketch_words(grams, percent, common.value))
                    ids.append(np.full(len(words[-1]), doc_id, np.int64))
            ids, words = np.concatenate(ids), np.concatenate(words)
            # Pre-aggregation: of the documents here that share a word, one goes on;
            # the others go on once, under a word of their own shared with it.
            order = np.lexsort((ids, words))
            ids, words = ids[order], words[order]
            first = np.diff(words, prepend=~words[:1]) != 0
            leader = ids[np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))]
            pairs = np.unique(np.stack([ids[~first], leader[~first]], axis=1), axis=0)
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            own = (pairs[:, 0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (
                pairs[:, 1].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([words[first], own, own]).view(np.int64)),
                 pa.array(np.concatenate([ids[first], pairs[:, 0], pairs[:, 1]]))], ["word", "id"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(n)
        for batch in batches:
            sizes = [len(shingles(t.as_py())) for t in batch.column(1)]
            bands = [list(range(first, last + 1)) if size else [] for size in sizes
                     for _, first, last in [bands_of(size, percent)]]
            weight = pc.binary_length(batch.column(1)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), weight,
                                              pa.array(bands, pa.list_(pa.int32()))], ["id", "n_shingles", "weight", "bands"])

    with freed_shuffles(spark):
        sketches = narrow.filter("id is not null and text is not null").mapInArrow(sketch, "word long, id long")
        lowest = F.min("id").over(Window.partitionBy("word"))
        candidates = sketches.select("id", lowest.alias("to")).filter("id <> to").distinct()
        groups = connected_components(candidates).withColumnRenamed("component", "group").checkpoint()
        measured = narrow.mapInArrow(measure, "id long, n_shingles long, weight long, bands array<int>").checkpoint()
        # From here on only documents with a candidate matter, and only those of like size meet.
        members = (groups.join(measured, "id").select("group", "id", "weight", F.explode("bands").alias("band"))
                   .select(F.xxhash64("group", "band").alias("group"), "id", "weight"))
        texts = narrow.filter("text is not null").join(lookup(groups.select("id")), "id").select("id", F.col("text").alias("payload"))
        edges = link_in_groups(members, texts, linked_texts(n, percent)).checkpoint()
        components = connected_components(edges).checkpoint()
    return (measured.join(components, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))

