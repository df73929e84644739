"""Packing documents into training sequences of a fixed number of tokens.

Tokenising cuts only documents longer than a sequence.  The pieces shorter than
a sequence are packed by a grouping genetic algorithm: a solution is a list of
bins; crossover injects whole well-filled bins of one parent into another,
drops the bins that now hold a document twice, and puts the displaced documents
back by best fit.

Islands evolve shards of the pieces in parallel.  After each epoch an island's
full bins are settled, and the pieces of its worse bins migrate: they are dealt
anew to fewer islands together with those of other islands, until one island
holds what is left.  An island's size is bounded, whatever the corpus.  Where
few bins are full, as among many pieces of one length, the fullest are settled
until half of the island's pieces are, so that every epoch leaves at most half.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playsync.llm.token_counts import ByteBpe, balanced
from playsync.session import run_folder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long, settled boolean"
ISLAND_PIECES = 4096
SETTLED_WASTE = 2
MOST_TASKS = 2000


def cut_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 2,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every document: its ids followed by ``end_id``.

    A document of at most ``capacity`` ids is one piece.  A longer one is cut
    into pieces of ``capacity`` ids; what is left over comes first.  A null text
    is empty, so its only id is ``end_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteBpe(shared.value)
        last = end_id.to_bytes(4, "little")
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        for batch in (part for whole in batches for part in balanced(whole)):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = (tokenizer.ids(text).tobytes() if text else b"") + last
                total = len(ids) // 4
                start, end, piece = 0, total % capacity or capacity, 0
                while start < total:
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    start, end, piece = end, end + capacity, piece + 1
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(cut, PIECES)


def best_fit(items: list[int], sizes: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Add ``items`` to ``bins``, each to the fullest bin that has room.

    ``room[r]`` lists the bins with ``r`` free tokens; the bits of ``free`` mark
    the lists that are not empty.
    """
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0
    for number, content in enumerate(bins):
        left = capacity - sum(sizes[i] for i in content)
        room[left].append(number)
        free |= 1 << left
    for item in items:
        size = sizes[item]
        fitting = free >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            number = room[left].pop()
            if not room[left]:
                free ^= 1 << left
            bins[number].append(item)
        else:
            left, number = capacity, len(bins)
            bins.append([item])
        room[left - size].append(number)
        free |= 1 << (left - size)
    return bins


def crossover(base: list[list[int]], donor: list[list[int]], sizes: list[int], capacity: int,
              rng: random.Random) -> list[list[int]]:
    """Inject a run of the donor's fullest bins into ``base`` and repair it."""
    fullest = sorted(donor, key=lambda b: -sum(sizes[i] for i in b))
    fullest = fullest[:max(1, len(fullest) // 2)]
    first = rng.randrange(len(fullest))
    injected = [list(b) for b in fullest[first:first + max(1, len(fullest) // 3)]]
    taken = {i for b in injected for i in b}
    kept, displaced = [], []
    for content in base:
        if taken.isdisjoint(content):
            kept.append(list(content))
        else:
            displaced += [i for i in content if i not in taken]
    displaced.sort(key=lambda i: -sizes[i])
    return best_fit(displaced, sizes, kept + injected, capacity)


def evolve(sizes: list[int], capacity: int, seed: int, population: int = 12, patience: int = 24) -> list[list[int]]:
    """The best packing of one island: fewest bins, then the most uneven fill.

    Evolution ends when no packing can have fewer bins, or when ``patience``
    generations in a row have brought no better one.
    """
    rng = random.Random(seed)

    def cost(bins: list[list[int]]) -> tuple[int, int]:
        return len(bins), -sum(sum(sizes[i] for i in b) ** 2 for b in bins)

    least = -(-sum(sizes) // capacity)
    pool = []
    for member in range(population):
        blur = member * capacity // 64
        order = sorted(range(len(sizes)), key=lambda i: -sizes[i] - (rng.randrange(blur) if blur else 0))
        bins = best_fit(order, sizes, [], capacity)
        pool.append((cost(bins), member, bins))
        if len(bins) == least:
            return bins
    pool.sort()
    generation, improved = 0, 0
    while generation - improved < patience:
        generation += 1
        first, second = rng.sample(range(len(pool)), 2)
        child = crossover(pool[first][2], pool[second][2], sizes, capacity, rng)
        if len(child) == least:
            return child
        entry = (cost(child), population + generation, child)
        if entry[0] < pool[0][0]:
            improved = generation
        # A packing that is as good as one in the pool would crowd out the others.
        if all(entry[0] != known[0] for known in pool):
            pool[-1] = min(pool[-1], entry)
            pool.sort()
    return pool[0][2]


def _island(capacity: int, epoch: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Evolves one island's pieces; the last island settles everything."""

    def island(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=False, ignore_index=True)
        sizes = group["length"].tolist()
        sequence, offset, settled = [0] * len(sizes), [0] * len(sizes), [True] * len(sizes)
        bins = evolve(sizes, capacity, seed=int(key[0]))
        done = 0
        for number, content in enumerate(sorted(bins, key=lambda b: -sum(sizes[i] for i in b))):
            at = 0
            for item in content:
                sequence[item] = (epoch << 56) + (int(key[0]) << 24) + number
                offset[item] = at
                at += sizes[item]
            if last or capacity - at <= SETTLED_WASTE or 2 * done < len(sizes):
                done += len(content)
            else:
                for item in content:
                    settled[item] = False
        return group.drop(columns="island").assign(sequence_id=sequence, offset=offset, settled=settled)

    return island


def pack_pieces(pieces: DataFrame, capacity: int = 1024, island_pieces: int = ISLAND_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    Sequences hold at most ``capacity`` tokens without gaps.  Repeated rows are
    pieces of their own.  Each epoch's result is written below the shared
    checkpoint folder, so a lost executor costs only its tasks.
    """
    spark = pieces.sparkSession
    folder = run_folder(spark, "packing")
    pieces.write.parquet(f"{folder}/pieces")
    stored = spark.read.parquet(f"{folder}/pieces")
    whole = (stored.filter(F.col("length") >= capacity)
             .withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"),
                           "settled": F.lit(True)}))
    done, rest, epoch = whole, stored.filter(F.col("length") < capacity), 0
    left = rest.count()
    while left:
        islands = -(-left // island_pieces)
        dealt = rest.select("doc_id", "piece", "start", "length", "ids_crc32").withColumn(
            "island", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(epoch), F.monotonically_increasing_id()),
                             F.lit(islands)))
        # Few bytes but much work: without a number, the islands would be merged into few tasks.
        dealt.repartition(min(islands, MOST_TASKS), "island").groupBy("island").applyInPandas(_island(capacity, epoch, islands == 1), PACKED).write.parquet(f"{folder}/epoch{epoch}")
        packed = spark.read.parquet(f"{folder}/epoch{epoch}")
        done = done.unionByName(packed.filter("settled"))
        rest = packed.filter("not settled")
        epoch, left = epoch + 1, rest.count()
    return done.drop("settled")
