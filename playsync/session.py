"""Session settings and shared working folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for epoch conversions, adaptive execution
# for runtime re-planning (coalescing, skew splitting of join partitions).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "playsync") -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    jobs that write side tables or cut lineage place their output below it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # No folder named: use one below the warehouse, which a cluster keeps
        # on shared storage, and make it the context's checkpoint folder.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_playsync_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Point the context's checkpoint folder at ``spark.checkpoint.dir``.

    ``fallback`` is used only when the cluster names no folder at all (as in
    a local test session).
    """
    if fallback and not spark.conf.get("spark.checkpoint.dir", None) \
            and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(fallback)
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action when it ends.

    For jobs of many checkpointed steps, whose shuffles would otherwise all stay
    on the executors' disks until the driver collects its garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ship_code_by_value() -> None:
    """Send this package's Python functions to executors inside the task.

    Functions given to ``applyInPandas`` or ``mapInPandas`` are pickled by
    value, so executors need no installed copy of the package.
    """
    from pyspark import cloudpickle

    import playsync
    cloudpickle.register_pickle_by_value(playsync)
