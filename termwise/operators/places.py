"""Places of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise.session import materialize


def with_places(rows: DataFrame, group: str, order: list[Column | str], name: str) -> DataFrame:
    """Add each row's place in its group, from 1.

    Rows are cut into ranges of the whole order, so a large group is ranked
    by many tasks; what earlier ranges hold of a group is then added.  Read
    ``rows`` from a written table: they are scanned twice.
    """
    ranged = materialize(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    held = ranged.groupBy(group, "_range").agg(F.count("*").alias("_held"))
    before = held.select(group, "_range", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"))
    here = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    return ranged.withColumn("_here", here).join(before, [group, "_range"]).withColumn(name, F.col("_here") + F.col("_before")).drop("_range", "_here", "_before")
