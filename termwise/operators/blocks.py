"""Scoring every query against every document, block by block.

Most documents hold some word of most queries, so a join that makes one row
per query, document and shared term makes far more rows than anyone reads.
Here documents are dealt to blocks and queries to groups.  Each pair of them
meets in one task, which adds up a query's terms over the whole block at once
and passes on only what is asked for: its best documents, or their number.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.session import materialize

# Documents of a block, and the queries and results of one task; they bound
# its memory.
BLOCK_DOCUMENTS = 8192
TASK_QUERIES = 100_000
TASK_RESULTS = 8_000_000
# Terms whose weights are laid out over all documents of a block, and the
# share of these that must hold them.
DENSE_TERMS = 400
DENSE_SHARE = 1 / 16

# From weights of one term each to what is multiplied and summed, one row per sum.
Parts = Callable[[np.ndarray], np.ndarray]
# A query's key, what it wants, and what its terms come to in a block.
Met = Iterator[tuple[int, object, np.ndarray | int]]


class Block:
    """The weights of some documents, by term."""

    def __init__(self, terms: pa.ListArray, parts: Parts):
        """``terms`` lists each document's terms ``t`` and weights ``w``."""
        flat, self.size = terms.flatten(), len(terms)
        names = flat.field("t").to_numpy()
        order = np.argsort(names, kind="stable")
        names, held = names[order], np.repeat(np.arange(self.size), np.diff(terms.offsets.to_numpy()))[order]
        weights = parts(flat.field("w").to_numpy()[order])
        self.sums, (names, starts, sizes) = len(weights), np.unique(names, return_index=True, return_counts=True)
        self.rows = {t: (held[a : a + n], weights[:, a : a + n]) for t, a, n in zip(names.tolist(), starts, sizes, strict=True)}
        self.dense = {}
        for i in np.argsort(-sizes)[:DENSE_TERMS]:
            if sizes[i] >= DENSE_SHARE * self.size:
                self.dense[int(names[i])] = row = np.zeros((self.sums, self.size))
                held, values = self.rows[int(names[i])]
                row[:, held] = values

    def met(self, terms: list[int], weights: np.ndarray) -> np.ndarray:
        """Each sum over a query's terms, for every document."""
        total = np.zeros((self.sums, self.size))
        for t, weight in zip(terms, weights.T[:, :, None], strict=True):
            if t in self.dense:
                total += self.dense[t] if (weight == 1).all() else self.dense[t] * weight
            elif t in self.rows:
                held, values = self.rows[t]
                total[:, held] += values * weight
        return total


class Holders:
    """The documents that hold each term: as bits for common terms, by place
    for rare ones."""

    def __init__(self, terms: pa.ListArray, parts: Parts):
        names, documents = terms.flatten().field("t").to_numpy(), np.repeat(np.arange(len(terms)), np.diff(terms.offsets.to_numpy()))
        order = np.argsort(names, kind="stable")
        names, starts = np.unique(names[order], return_index=True)
        self.words, self.common, self.rare = -(-len(terms) // 64), {}, {}
        for name, held in zip(names.tolist(), np.split(documents[order], starts[1:]), strict=False):
            if len(held) < self.words:
                self.rare[name] = held
            else:
                marks = np.zeros(64 * self.words, bool)
                marks[held] = True
                self.common[name] = np.packbits(marks, bitorder="little").view(np.uint64)

    def met(self, terms: list[int], weights: np.ndarray) -> int:
        """How many documents hold any of a query's terms."""
        union = np.zeros(self.words, np.uint64)
        for t in terms:
            if t in self.common:
                union |= self.common[t]
            elif t in self.rare:
                held = self.rare[t]
                np.bitwise_or.at(union.view(np.uint8), held >> 3, (1 << (held & 7)).astype(np.uint8))
        return int(np.bitwise_count(union).sum())


def _meet(
    q_weighted: DataFrame, weights: DataFrame, of_query: Parts, of_document: Parts, answers: Callable[[pa.Array, Met], list], schema: str, results: Column | None = None, kind: type = Block
) -> DataFrame:
    """What ``answers`` makes of the queries that meet each block, given the
    ids of its documents in ascending order.

    ``q_weighted`` has ``query, term, q_weight, wants``, the last one equal in
    all rows of a query; ``weights`` has ``doc_id, term, weight``.  A query gets
    at most ``results`` rows from a block, or one.  Blocks are of the given
    ``kind``, which decides what a query's terms come to in them.
    """
    asked = materialize(q_weighted.select("term").distinct().select("term", F.monotonically_increasing_id().alias("t")), "asked-terms")
    listed = lambda weight: F.collect_list(F.struct("t", F.col(weight).alias("w"))).alias("terms")
    documents = materialize(weights.join(asked, "term").groupBy("doc_id").agg(listed("weight")), "document-terms")
    queries = materialize(q_weighted.join(asked, "term").groupBy("query").agg(F.first("wants").alias("wants"), listed("q_weight")), "query-terms")

    blocks = -(-documents.count() // BLOCK_DOCUMENTS) or 1
    n, rows = queries.agg(F.count("*"), F.coalesce(F.sum(F.lit(1) if results is None else results), F.lit(0))).first()
    tasks = 4 * weights.sparkSession.sparkContext.defaultParallelism
    groups = max(-(-n // TASK_QUERIES), -(-rows // TASK_RESULTS), min(n, -(-tasks // blocks)), 1)
    columns = [c.split()[0] for c in schema.split(", ")]

    def meet(documents: pa.Table, queries: pa.Table) -> pa.Table:
        documents = documents.sort_by("doc_id").combine_chunks()
        block = kind(documents["terms"].combine_chunks(), of_document)
        terms = queries["terms"].combine_chunks()
        names, ends = terms.flatten().field("t").to_numpy().tolist(), terms.offsets.to_numpy().tolist()
        parts = of_query(terms.flatten().field("w").to_numpy())
        keys = zip(queries["query"].to_pylist(), queries["wants"].to_pylist(), ends, ends[1:], strict=False)
        met = ((query, wants, block.met(names[a:b], parts[:, a:b])) for query, wants, a, b in keys)
        return pa.table(answers(documents["doc_id"].combine_chunks(), met), columns)

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    pair = ["block", "group"]
    left = documents.withColumn("block", dealt("doc_id", blocks)).withColumn("group", every(groups))
    right = queries.withColumn("group", dealt("query", groups)).withColumn("block", every(blocks))
    left, right = (side.repartition(blocks * groups, *pair).groupBy(*pair) for side in (left, right))
    return left.cogroup(right).applyInArrow(meet, schema)


def best_documents(
    q_weighted: DataFrame,
    weights: DataFrame,
    of_query: Parts,
    of_document: Parts,
    score: Callable[[np.ndarray], np.ndarray],
    ascending: bool = True,
    decimals: int = 9,
) -> DataFrame:
    """``query, doc_id, score``: from each block as many of a query's best
    documents as it ``wants``, so the best of all are among them.

    ``score`` turns the sums into scores; those that are not finite are left
    out.  Scores equal to ``decimals`` go by the smaller ``doc_id``.
    """

    def best(names: pa.Array, met: Met) -> list:
        keys, places, scores = [], [np.empty(0, np.int64)], [np.empty(0)]
        for query, depth, sums in met:
            with np.errstate(all="ignore"):
                found = score(sums)
            near = np.flatnonzero(np.isfinite(found))
            if depth < len(near):
                order = found[near] if ascending else -found[near]
                # All that could round to the last one's score.
                first = order <= np.partition(order, depth - 1)[depth - 1] + 2 * 10.0**-decimals
                near = near[first][np.argsort(np.round(order[first], decimals), kind="stable")[:depth]]
            keys.append(np.full(len(near), query))
            places.append(near)
            scores.append(found[near])
        return [pa.array(np.concatenate([np.empty(0, np.int64), *keys])), names.take(pa.array(np.concatenate(places))), pa.array(np.concatenate(scores))]

    results = F.least("wants", F.lit(BLOCK_DOCUMENTS))
    return _meet(q_weighted, weights, of_query, of_document, best, "query long, doc_id string, score double", results)


def places(
    q_weighted: DataFrame,
    weights: DataFrame,
    of_query: Parts,
    of_document: Parts,
    score: Callable[[np.ndarray], np.ndarray],
    ascending: bool = True,
    decimals: int = 9,
) -> DataFrame:
    """``query, documents, place``: how many documents have a score, and where
    among them the one stands that a query ``wants``: its ``doc_id`` and
    ``score``.  Order and ties are those of :func:`best_documents`."""
    sign = 1 if ascending else -1

    def count(names: pa.Array, met: Met) -> list:
        ids, found = names.to_pylist(), []
        for query, own, sums in met:
            with np.errstate(all="ignore"):
                scores = score(sums)
            order, mine = np.round(sign * scores, decimals), np.round(sign * own["score"], decimals)
            before = np.count_nonzero(order < mine) + np.count_nonzero(order[: bisect_left(ids, own["doc_id"])] == mine)
            found.append((query, np.count_nonzero(np.isfinite(scores)), before))
        return [pa.array(column) for column in np.array(found, np.int64).reshape(-1, 3).T]

    counts = _meet(q_weighted, weights, of_query, of_document, count, "query long, documents long, before long")
    return counts.groupBy("query").agg(F.sum("documents").alias("documents"), (F.sum("before") + 1).alias("place"))


def document_counts(q_terms: DataFrame, weights: DataFrame) -> DataFrame:
    """``query, documents``: how many documents hold any term of each query
    (``query, term``); queries without any are left out."""

    def count(names: pa.Array, met: Met) -> list:
        found = [(query, number) for query, _, number in met]
        return [pa.array([query for query, _ in found], pa.int64()), pa.array([n for _, n in found], pa.int64())]

    ones = lambda w: np.ones((1, len(w)))
    asked = q_terms.select("query", "term", F.lit(1.0).alias("q_weight"), F.lit(1).alias("wants"))
    counts = _meet(asked, weights, ones, ones, count, "query long, documents long", kind=Holders)
    return counts.groupBy("query").agg(F.sum("documents").alias("documents")).filter("documents > 0")
