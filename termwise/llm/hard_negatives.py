"""Hard negatives: vectors of other labels that score almost as high with an
anchor as its positives do.

Scores are exact inner products of integers, found by the Four-Russians
method.  A candidate's components are stored as bit planes: one byte holds one
bit of eight components.  For every eight components of an anchor, a table has
the sums of all 256 subsets.  A byte then looks up what its eight bits add to
the score, and the planes are added up by shifting.

Anchors and candidates meet in blocks of bounded size.  Positives are sought
only where labels fall into the same bucket, so hardly any pair is scored twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termwise.llm.steps import read, written

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative has at least this share of its positive's score, and at most all of it.
LEAST_PERCENT = 80

# Larger components could give scores beyond 64 bits.
LARGEST = 1 << 25
LABEL_BUCKETS = 16
# Anchors, and candidates, that meet in one group.
BLOCK = 16_384
# Candidates and anchors scored at a time, so that sums stay in the cache.
_ROWS, _ANCHORS = 512, 128


def whole_numbers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, parts``: the vectors that take part, their components
    ``x`` as ``floor(scale * x)``.

    Left out are rows with a null id, label or vector, with null or non-finite
    components, with one so large that scores could leave 64 bits, and those
    whose length is not the commonest one.  Of rows with one id the least by
    label and components stays.
    """
    parts = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST)
    good = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").filter(F.forall("embedding", fits))
    rows = good.select("vec_id", F.col("label").cast("long").alias("label"), parts.alias("parts"))
    common = rows.groupBy(F.size("parts").alias("n")).count().orderBy(F.desc("count"), "n").first()
    least = rows.filter(F.size("parts") == (common[0] if common else 0)).groupBy("vec_id").agg(F.min(F.struct("label", "parts")).alias("least"))
    return least.select("vec_id", "least.label", "least.parts")


def bit_planes(parts: np.ndarray, planes: int) -> np.ndarray:
    """Rows of integers as bytes ``[row, plane, group of eight]``, in two's
    complement, the lowest plane first."""
    rows, size = parts.shape
    padded = np.zeros((rows, -(-size // 8) * 8), np.int64)
    padded[:, :size] = parts
    bits = (padded[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums ``[group of eight, subset, anchor]`` of the anchors' components."""
    count, size = anchors.shape
    groups = -(-size // 8)
    padded = np.zeros((groups * 8, count), np.int64)
    padded[:size] = anchors.T
    padded, sums = padded.reshape(groups, 8, count), np.zeros((groups, 256, count), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + padded[:, bit, None]
    return sums


def inner_products(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Scores ``[anchor, row]`` of bit planes and subset sums."""
    out = np.empty((sums.shape[2], len(planes)), np.int64)
    for start in range(0, len(planes), _ROWS):
        part, total = planes[start : start + _ROWS], None
        for plane in reversed(range(planes.shape[1])):
            added = sum(table[part[:, plane, group]] for group, table in enumerate(sums))
            # The highest plane holds the signs.
            total = -added if total is None else (total << 1) + added
        out[:, start : start + _ROWS] = total.T
    return out


def first_places(scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores stand, the first ones among equals."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.argsort(-scores[places], kind="stable")[:k]]


Pick = Callable[[object, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple]]


def _in_blocks(found: DataFrame, anchors: DataFrame, bucket: Column, size: int, pick: Pick, result: str) -> DataFrame:
    """What ``pick`` yields for each anchor and each block of candidates of
    the same bucket; every pair meets exactly once."""

    def blocks(rows: DataFrame) -> tuple[Column, DataFrame, Column]:
        """The number of blocks by bucket, the rows, and the block of each."""
        rows = rows.withColumn("bucket", bucket)
        counts = dict(rows.groupBy("bucket").count().collect())
        number = F.array(*(F.lit(-(-counts.get(b, 0) // BLOCK)) for b in range(LABEL_BUCKETS)))[F.col("bucket")]
        return number, rows, F.pmod(F.xxhash64("vec_id"), number).cast("int")

    found_blocks, found, found_own = blocks(found)
    anchor_blocks, anchors, anchor_own = blocks(anchors)
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    found = found.filter(anchor_blocks > 0).withColumn("slice", found_own).withColumn("block", everywhere(anchor_blocks))
    anchors = anchors.filter(found_blocks > 0).withColumn("block", anchor_own).withColumn("slice", everywhere(found_blocks))
    columns = [part.split()[0] for part in result.split(", ")]

    def meet(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        if len(rows) and len(asked):
            rows = rows.sort_values("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            planes = np.frombuffer(b"".join(rows["planes"]), np.uint8).reshape(len(rows), -1, -(-size // 8))
            for start in range(0, len(asked), _ANCHORS):
                part = asked.iloc[start : start + _ANCHORS]
                scores = inner_products(planes, subset_sums(np.stack(part["parts"].to_list())))
                for anchor, row in zip(part.itertuples(), scores, strict=True):
                    out += pick(anchor, ids, labels, row)
        return pd.DataFrame(out, columns=columns)

    keys = ("bucket", "slice", "block")
    return found.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInPandas(meet, result)


def _positives(anchor: object, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
    same = np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id))
    for i in same[first_places(scores[same], POSITIVES)]:
        yield anchor.vec_id, ids[i], scores[i]


def _negatives(anchor: object, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
    other = labels != anchor.label
    for positive in anchor.positives:
        top = positive["positive_score"]
        near = np.flatnonzero(other & (scores <= top) & (100 * scores >= LEAST_PERCENT * top))
        for i in near[first_places(scores[near], NEGATIVES)]:
            yield anchor.vec_id, positive["positive_id"], ids[i], top, scores[i]


def hard_negatives(rows: DataFrame, anchors: Column) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score`` for the rows of ``whole_numbers`` that ``anchors`` picks.

    An anchor's positives are the ``POSITIVES`` other rows of its label with
    the highest scores.  With each go the first ``NEGATIVES`` rows of other
    labels that score no more than the positive and at least
    ``LEAST_PERCENT`` of it.  Ties go to smaller ids.  A negative positive
    score leaves no such range, and so no rows.
    """
    rows = written(rows, "whole-numbers")
    low, high, size = rows.agg(F.min(F.array_min("parts")), F.max(F.array_max("parts")), F.max(F.size("parts"))).first()
    low, high, size = low or 0, high or 0, size or 0
    planes = 1 + max(int(low + 1 if low < 0 else low).bit_length(), int(high).bit_length())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                packed = bit_planes(np.stack(batch["parts"].to_list()), planes)
                yield batch[["vec_id", "label"]].assign(planes=[row.tobytes() for row in packed])

    found = written(rows.mapInPandas(pack, "vec_id long, label long, planes binary"), "bit-planes")
    asked = rows.filter(anchors)
    same_label = F.pmod(F.xxhash64("label"), F.lit(LABEL_BUCKETS)).cast("int")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = (
        _in_blocks(found, asked, same_label, size, _positives, "anchor_id long, positive_id long, positive_score long")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= POSITIVES)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )
    asked = written(asked.join(positives, "vec_id"), "positives")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        _in_blocks(found, asked, F.lit(0), size, _negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= NEGATIVES)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector.

    Every seventh vector counts with the next one of the ten labels, which
    stands for mislabelled training data.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, tables_dir, "embeddings").withColumn("label", moved)
    return hard_negatives(whole_numbers(vectors), F.col("vec_id") % 100 == 0)
