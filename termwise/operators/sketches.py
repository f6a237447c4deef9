"""Approximate summaries with bounded memory.

``distinct_estimate`` uses Spark's HyperLogLog sketches (mergeable, so the
aggregate is partial and a sketch never grows with the data).

``CountMinSketch`` is a count-min sketch kept as a small table of
``(row, bucket, count)`` cells: every item adds one to one cell per row, the
cells are summed with a partial aggregate, and an item's estimate is the
smallest of its cells.  Estimates never under-count; with width ``w`` and
``d`` rows, an estimate exceeds the truth by more than ``e * total / w``
with probability at most ``exp(-d)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog precision (2^14 registers): about 0.8% standard error.
HLL_LG_K = 14


def distinct_estimate(col: Column | str) -> Column:
    """Aggregate: estimated number of distinct non-NULL values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K)).cast("double")


@dataclass(frozen=True)
class CountMinSketch:
    width: int
    depth: int

    @staticmethod
    def for_error(additive_error: float, total: int, failure_exponent: int = 12) -> "CountMinSketch":
        """Sketch whose overestimate stays under ``additive_error`` for a
        stream of ``total`` items, except with probability ``exp(-failure_exponent)``."""
        width = max(16, math.ceil(math.e * max(total, 1) / max(additive_error, 1e-9)))
        return CountMinSketch(width=width, depth=failure_exponent)

    def _cells(self, items: DataFrame, item: str) -> DataFrame:
        rows = F.explode(F.sequence(F.lit(0), F.lit(self.depth - 1)))
        with_row = items.select(F.col(item).alias("_item"), rows.alias("_row"))
        bucket = F.pmod(F.xxhash64(F.col("_item"), F.col("_row")), F.lit(self.width))
        return with_row.select("_item", "_row", bucket.alias("_bucket"))

    def build(self, items: DataFrame, item: str) -> DataFrame:
        """The sketch of a column of items, as ``(_row, _bucket, _count)``."""
        return self._cells(items, item).groupBy("_row", "_bucket").agg(F.count(F.lit(1)).alias("_count"))

    def estimate(self, sketch: DataFrame, keys: DataFrame, item: str) -> DataFrame:
        """``(item, estimate)`` for each distinct key."""
        cells = self._cells(keys.select(item).distinct(), item)
        return (
            cells.join(sketch, ["_row", "_bucket"])
            .groupBy("_item")
            .agg(F.min("_count").alias("estimate"))
            .withColumnRenamed("_item", item)
        )
