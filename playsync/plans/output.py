"""Writing job outputs as table versions below the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playsync.session import run_folder


def write_version(df: DataFrame, name: str, partition_by: str | None = None,
                  path: str | None = None, mode: str = "errorifexists", fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a new table version (Parquet, or ``fmt``) and return the written rows.

    Readers switch to the new folder only once the write has committed, so
    the whole table changes at once.  Written one folder per key, a large key is
    split over several files and small ones are merged into one task.  There may
    be very many such folders: tasks put their files in place themselves, and the
    returned rows are read from a plain copy beside them (``<folder>_rows``), so
    that nobody has to list the folders.
    """
    target = path or run_folder(df.sparkSession, name)
    if partition_by:
        rows = write_version(df, name, path=f"{target}_rows", mode=mode)
        (rows.hint("rebalance", F.col(partition_by)).write.mode(mode).partitionBy(partition_by).format(fmt)
         .option("mapreduce.fileoutputcommitter.algorithm.version", "2").save(target))
        return rows
    df.write.mode(mode).format(fmt).save(target)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(target).select(*df.columns)


def append_to(df: DataFrame, path: str) -> None:
    """Append rows to an existing (or new) Parquet table."""
    df.write.mode("append").parquet(path)
