"""Dropping lines that many documents share, such as menus, licences and footers.

Documents arrive in batches.  An index keeps how many documents hold each line, as
sorted runs of line hashes in levels: a batch adds one run to the lowest level, and
once a level has ``FAN`` runs they are merged into one run of the next.  Lines
found in enough documents are settled: they move to a run of their own, and each
new batch is merge-anti-joined with the settled runs, so a line that a large share
of all documents hold is soon no longer counted.

Lines are compared without surrounding white space and with A-Z in lower case,
by hashes of 128 bits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playsync.plans.output import write_version

SPACE = " \t\n\x0b\x0c\r"
BATCHES = 8
FAN = 4
SHARED_KEYS = 250_000
HELD_LINES = 500_000


def line_key(line: str) -> bytes | None:
    """The hash of a line as it is compared; None for one without content."""
    content = line.strip(SPACE)
    return xxhash.xxh3_128_digest(content.encode().lower()) if content else None


class LineIndex:
    """How many documents hold each line, in levelled runs ``(key, documents)`` below the shared checkpoint folder."""

    def __init__(self, least: int):
        self.least = least
        self.levels: list[list[DataFrame]] = [[]]
        self.settled: list[DataFrame] = []

    def add(self, counts: DataFrame) -> None:
        """Add the counts ``(key, documents)`` of one batch."""
        fresh = counts.groupBy("key").agg(F.sum("documents").alias("documents"))
        if self.settled:
            fresh = fresh.join(_together(self.settled).select("key"), "key", "left_anti")
        self._store(fresh, 0)
        for level, runs in enumerate(self.levels):
            if len(runs) >= FAN:
                self._compact(level, runs)

    def _compact(self, level: int, runs: list[DataFrame]) -> None:
        self.levels[level] = []
        self._store(_added_up(runs), level + 1)

    def _store(self, counts: DataFrame, level: int) -> None:
        """Write one sorted run, its settled lines apart."""
        run = write_version(counts.withColumn("enough", F.col("documents") >= self.least)
                            .sortWithinPartitions("enough", "key"), "lines")
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run.filter("not enough").drop("enough"))
        self.settled.append(run.filter("enough").drop("enough"))

    def repeated(self) -> DataFrame:
        """The keys of all lines that at least ``least`` documents hold."""
        runs = [run for level in self.levels for run in level] + self.settled
        return write_version(_added_up(runs).filter(F.col("documents") >= self.least).select("key"), "lines")


def _together(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs)


def _added_up(runs: list[DataFrame]) -> DataFrame:
    return _together(runs).groupBy("key").agg(F.sum("documents").alias("documents"))


def count_lines(docs: DataFrame, text_col: str = "text", batches: int = BATCHES) -> DataFrame:
    """``(key, documents, batch)``: in how many documents each line occurs, added up within each task.

    The documents of one task go to one batch, whichever it is.
    """

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() % batches, Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64()),
                                               pa.array([number] * len(held), pa.int32())], ["key", "documents", "batch"])

        for part in parts:
            for text in part.column(0):
                held.update(_keys(text.as_py()))
                if len(held) > HELD_LINES:
                    yield counted()
                    held.clear()
        yield counted()

    return docs.select(F.col(text_col).cast("string")).mapInArrow(count, "key binary, documents long, batch int")


def _keys(text: str | None) -> set[bytes]:
    return {key for line in (text or "").split("\n") if (key := line_key(line))}


def _marked(docs: DataFrame, repeated: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with ``_id`` of the text and ``_keys``, those of its lines that are repeated; joined by shuffles."""
    docs = docs.withColumn("_id", F.md5(F.col(text_col).cast("string").cast("binary")))

    def lines(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for name, text in zip(part.column(0), part.column(1)):
                keys = list(_keys(text.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(keys), pa.string()),
                                                  pa.array(keys, pa.binary())], ["_id", "key"])

    held = docs.select("_id", F.col(text_col).cast("string")).mapInArrow(lines, "_id string, key binary")
    marks = held.join(repeated, "key").groupBy("_id").agg(F.collect_set("key").alias("_keys"))
    return docs.join(marks, "_id", "left")


def drop_repeated_lines(docs: DataFrame, least: int = 10, text_col: str = "text", batches: int = BATCHES,
                        shared_keys: int = SHARED_KEYS) -> DataFrame:
    """``docs`` without the lines that at least ``least`` documents hold.

    ``text_col`` keeps the other lines as they are; ``n_lines`` and ``n_dropped``
    count the lines before and the lines taken out.  A null text becomes empty,
    and an empty text has one empty line; lines without content are never dropped.
    Repeated rows are documents of their own.  Other columns are kept, except that
    ``n_lines`` and ``n_dropped`` are replaced.

    Up to ``shared_keys`` repeated lines are sent to every task, so that texts are
    not shuffled; more are joined to the texts.
    """
    counts, index = write_version(count_lines(docs, text_col, batches), "lines"), LineIndex(least)
    for (number,) in sorted(counts.select("batch").distinct().collect()):
        index.add(counts.filter(F.col("batch") == number))
    if not index.settled:
        index.add(counts)
    repeated = index.repeated()
    few = repeated.limit(shared_keys + 1).toArrow()
    everywhere = frozenset(few.column("key").to_pylist()) if few.num_rows <= shared_keys else None
    shared = docs.sparkSession.sparkContext.broadcast(everywhere)

    def keep(text: str, keys: Iterable[bytes]) -> tuple[str, int, int]:
        lines = text.split("\n")
        kept = [line for line in lines if line_key(line) not in keys]
        return "\n".join(kept), len(lines), len(lines) - len(kept)

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def kept_everywhere(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([keep(t, shared.value) for t in texts], columns=["text", "n_lines", "n_dropped"])

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def kept_marked(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([keep(t, set() if k is None else set(k)) for t, k in zip(texts, keys)],
                            columns=["text", "n_lines", "n_dropped"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = (docs.withColumn("_kept", kept_everywhere(text)) if everywhere is not None
             else _marked(docs, repeated, text_col).withColumn("_kept", kept_marked(text, "_keys")))
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return found.select(*[F.col("_kept.text").alias(c) if c == text_col else c for c in others],
                        "_kept.n_lines", "_kept.n_dropped")
