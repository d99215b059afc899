"""Broadcast only what has been measured.

Dimension tables here (team names per game, a handful of picks) grow with
the number of games, not with the number of events, but nothing caps them.
``bounded_broadcast`` measures a dimension once and marks it for broadcast
only when it is under a row limit; above it the join stays a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``dim`` with a broadcast hint when it holds at most ``max_rows`` rows.

    The count runs on the executors; only one number reaches the driver.
    Callers should pass a materialised dimension (a stored table or a
    checkpoint) so the count and the join read the same rows.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer
    tasks than cores (a no-op for streams and for large inputs).

    Call it on a plain table scan: counting the partitions of a plan that
    already holds a shuffle would run that shuffle.

    JSON payloads compress well, so a small file can hold many documents;
    parsing, not reading, is then the cost, and it should use every core. A
    scan of large data already has more tasks than cores and is left alone.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
