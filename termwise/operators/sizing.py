"""Join-side sizing: broadcast a table only when its size is proven small.

A broadcast copies a table to every executor, so it is only safe for a
table whose size does not grow with the data.  ``broadcast_if_small``
counts at most ``max_rows + 1`` rows of the candidate (a cheap, bounded
probe) and hints a broadcast only below the bound; above it the join is left
to the planner, which shuffles both sides (and lets adaptive execution
split skewed keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast without further thought: a few MB of short rows.
DEFAULT_MAX_BROADCAST_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (bounded probe)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(df) if is_small(df, max_rows) else df


def spread_by(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` by ``cols`` into an explicit number of
    partitions: the session's shuffle partitions, and at least one per core.

    Used before steps whose output is far larger than their input
    (tokenizing raw bytes, joining postings with queries).  Without an
    explicit count, adaptive execution would merge the partitions of a
    small input by its size, and the multiplied rows would then be produced
    by a handful of tasks.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *cols)
