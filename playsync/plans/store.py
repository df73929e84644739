"""Tables that jobs carry from one run to the next, switched to a new version together.

Every table is a list of parts, each a Parquet folder that never changes once
written.  A version says which parts make up each table.  It becomes current when
its record, a single small file, appears in ``commits``; the parts are written
before that.  A run that dies in between leaves parts that no version names, so
its work is neither half visible nor counted twice when it is repeated: rows
appended by a repeated step take the place of the lost ones.

One writer at a time is assumed.  Readers may come at any time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playsync.streaming.common import path_exists

COMMIT = "version long, name string, part string"


@dataclass
class Version:
    """The parts of every table at one moment; number 0 has none."""

    number: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)


class TableStore:
    """Versioned tables below one shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def current(self) -> Version:
        """The version that was committed last."""
        if not path_exists(self.spark, f"{self.folder}/commits"):
            return Version()
        commits = self.spark.read.schema(COMMIT).json(f"{self.folder}/commits")
        last = commits.agg(F.max("version")).first()[0]
        found = Version(last)
        for row in commits.filter(F.col("version") == last).orderBy("part").collect():
            found.parts.setdefault(row["name"], []).append(row["part"])
        return found

    def write(self, name: str, rows: DataFrame, split_by: str | None = None) -> str:
        """Write a new part and return its folder; with ``split_by`` it has one folder for each value."""
        part = f"{self.folder}/{name}/{uuid.uuid4().hex}"
        writer = rows.write.partitionBy(split_by) if split_by else rows.write
        writer.parquet(part, compression="zstd")
        return part

    def read(self, version: Version, name: str) -> DataFrame:
        """Table ``name`` as of ``version``."""
        return self.spark.read.parquet(*version.parts[name])

    def commit(self, before: Version, **parts: list[str]) -> Version:
        """Make the next version current: tables named here get these parts, all others stay as they were."""
        after = Version(before.number + 1, before.parts | parts)
        rows = [(after.number, name, part) for name, held in after.parts.items() for part in held]
        self.spark.createDataFrame(rows, COMMIT).coalesce(1).write.mode("append").json(f"{self.folder}/commits")
        return after
