"""Join helpers: broadcast a side only when its planned size is known small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def planned_size_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a DataFrame's optimised plan (no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Hint a broadcast when the side is estimated under ``limit_bytes``.

    Beyond the limit the side is returned as it is and the planner falls
    back to a shuffled join, so a dimension table that grows does not take
    down executors with an oversized broadcast.
    """
    return F.broadcast(df) if planned_size_bytes(df) <= limit_bytes else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread input that arrives in far fewer splits than the cluster can work on.

    A table stored as one large row group scans as one task; before heavy
    per-row text work, such input is redistributed round-robin to
    ``min_partitions`` (default: the cluster's parallelism). Only input with
    fewer splits than an eighth of that target is redistributed: any large
    or medium table passes through untouched, so no shuffle is added at
    scale."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    coarse = df.rdd.getNumPartitions() < max(2, target // 8)
    return df.repartition(target) if coarse else df
