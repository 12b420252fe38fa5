"""Joining large row sets to small per-batch tables.

Per-batch statistics and decisions have one row per batch, so their size
follows the number of batches, not the number of rows. They are broadcast
only after their row count has been measured against a limit; above it the
join is left to a shuffle join, where adaptive execution splits the one hot
batch that may hold a third of all rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest per-batch table broadcast to every executor. One row of a per-batch
# table is well under 1 KiB, so this bounds a broadcast at a few hundred MiB.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_limit(spark) -> int:
    value = spark.conf.get("batchguard.broadcastRows", None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def measured(small: DataFrame) -> tuple[DataFrame, int]:
    """Cache a small table and count it, so its size is known before use.

    The cache is only a speed-up: a lost block is recomputed from lineage.
    """
    small = small.cache()
    return small, small.count()


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               rows: int | None = None) -> DataFrame:
    """Join ``big`` to a table whose size is checked before it is broadcast."""
    if rows is None:
        small, rows = measured(small)
    if rows <= broadcast_limit(big.sparkSession):
        small = F.broadcast(small)
    return big.join(small, on, how)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once.

    Persisting first lets the checkpoint write read the computed rows instead
    of running the plan a second time; the checkpoint survives lost executors.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out
