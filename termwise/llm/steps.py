"""Helpers shared by the operators: reading tables and cutting long jobs
into written steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.session import materialize

# Shuffle files go as soon as a step ends.  Rows pass to Python and back a few
# MB at a time; by default 10,000 texts would stand in memory on both sides.
_WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def _with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps read the files, so a lost executor never recomputes earlier
    steps, and the step's shuffle files are dropped as soon as it ends.  Long
    rows reach Python in small batches.
    """
    with _with_settings(df.sparkSession, _WHILE_WRITING):
        return materialize(df, name)


def row_key(*columns: str) -> Column:
    """One 64-bit key per distinct row content, for joining results back to
    their rows even where ids repeat or are null."""
    return F.xxhash64(*columns)


def partitions_for(df: DataFrame) -> int:
    """Partitions for a shuffle whose rows grow in the next step."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
