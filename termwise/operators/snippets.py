"""The passage of a document that matches a query best."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNIPPET_WORDS = 20


def best_passages(matches: DataFrame, keys: list[str], width: int = SNIPPET_WORDS) -> DataFrame:
    """``*keys, start, matched``: of ``width`` words from each matching one on,
    those with the most distinct terms; the earliest among equals.

    ``matches`` has ``pos`` and ``term`` for each matching word of a text.  A
    sliding window sees at most ``width`` of them at a time.
    """
    passage = Window.partitionBy(*keys).orderBy("pos").rangeBetween(0, width - 1)
    found = matches.select(*keys, "pos", F.size(F.collect_set("term").over(passage)).alias("matched"))
    best = found.groupBy(*keys).agg(F.min(F.struct((-F.col("matched")).alias("less"), "pos")).alias("best"))
    return best.select(*keys, F.col("best.pos").alias("start"), (-F.col("best.less")).alias("matched"))
