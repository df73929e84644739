"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def landed_stream(spark: SparkSession, source: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet files under ``source`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def table_glob(root: str, name: str) -> str:
    """A glob that matches a stored table whether it is one file or a folder."""
    return f"{root.rstrip('/')}/{name}.parquet*"


def run_until_drained(query) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written at ``path``; storage errors are raised, not read as absence."""
    try:
        return not spark.read.format("binaryFile").load(path).select("path").isEmpty()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
