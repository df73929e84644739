"""Joins of a large table to a lookup table keyed on a low-cardinality column.

Joining items to per-server or per-scan facts is keyed on columns such as
``server`` or ``scan_id`` whose hottest value may hold a large share of all
rows.  A hash shuffle on such a key sends that share to one task.  The
lookup side is therefore broadcast when it is small (it is persisted and
its row count checked first); beyond that bound the large side is salted over a number of
buckets and the lookup rows are replicated once per bucket, which spreads a
hot key evenly without changing the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_SALT_BUCKETS = 64
_SALT = "_lookup_salt"
_persisted: list[DataFrame] = []


def release_lookups() -> None:
    """Unpersist the lookup sides persisted so far (a long-running stream calls
    this after each micro-batch; a DataFrame still using one recomputes it)."""
    while _persisted:
        _persisted.pop().unpersist()


def lookup_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                salt_buckets: int = DEFAULT_SALT_BUCKETS,
                salt_cols: Sequence[str] | None = None) -> DataFrame:
    """Join ``big`` to ``small`` on ``on`` without a hot-key shuffle.

    ``how`` is any join type that keeps ``big`` on the left (inner, left,
    left_semi, left_anti).  ``small`` is broadcast when it has at most
    ``max_broadcast_rows`` rows; otherwise both sides are salted.
    """
    on = list(on)
    # Persist the lookup side so the size check and the join use rows
    # computed once; a lost block is recomputed from its lineage.
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    _persisted.append(small)
    if small.count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    cols = list(salt_cols) if salt_cols else big.columns
    salted_big = big.withColumn(_SALT, F.pmod(F.xxhash64(*[F.col(c) for c in cols]),
                                              F.lit(salt_buckets)).cast("int"))
    salted_small = small.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_small, on + [_SALT], how).drop(_SALT)
