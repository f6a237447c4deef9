"""Approximate nearest neighbours by cosine, with an inverted multi-index.

Vectors are scaled to length one and cut into two halves, and each half is
quantised by its own small codebook, so a pair of centroids names a cell.  A
query visits cells in the order of their summed distance, which a heap yields
without looking at all pairs, until it has met enough vectors; those are
reranked by exact cosine.

Equal vectors are indexed once, with the few smallest ids that a result can
show.  The cells of one left centroid are reranked together, in slices of
bounded size, so no task holds more than a slice of vectors and of queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termwise.llm.steps import partitions_for, read, written

NEAREST = 5
QUERY_EVERY = 50

# Vectors that the codebooks are fitted on, at most.
SAMPLE = 20_000
# Centroids of each half, at most.
CENTROIDS = 64
# Share of all vectors that a query meets, and the least number.  Vectors
# without clusters need a large share; for clustered ones 0.02 will do.
VISITED_SHARE = 0.42
MIN_VISITED = 1000
# Vectors, and queries, that one task compares.
SLICE = 8192


def _fit(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's algorithm."""
    rng = np.random.default_rng(7)
    centroids = points[rng.choice(len(points), k, replace=False)].copy()
    for _ in range(rounds):
        nearest = _distances(points, centroids).argmin(1)
        sums, sizes = np.zeros_like(centroids), np.bincount(nearest, minlength=k)
        np.add.at(sums, nearest, points)
        used = sizes > 0
        centroids[used] = sums[used] / sizes[used, None]
    return centroids


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    # Scaling by the largest component first keeps the square in range.
    rows /= np.abs(rows).max(1)[:, None]
    return rows / np.sqrt((rows**2).sum(1))[:, None]


def visit_order(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by the sum of their distances, smallest first."""
    a, b = left.argsort(kind="stable"), right.argsort(kind="stable")
    heap, pushed = [(left[a[0]] + right[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in pushed:
                pushed.add((x, y))
                heapq.heappush(heap, (left[a[x]] + right[b[y]], x, y))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector``: the vectors that have a direction.

    Left out are null and zero vectors, those with null or non-finite
    components, those without an id, and those whose length is not the
    commonest one.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )
    sizes = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("vector") == (sizes[0] if sizes else 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, visited_share: float = VISITED_SHARE) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each of ``queries`` its ``k``
    nearest among ``vectors`` but itself (both ``vec_id, vector``)."""
    spark = vectors.sparkSession
    # Equal vectors become one, with as many ids as one result can show.
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    distinct = written(
        vectors.distinct()
        .withColumn("n", F.row_number().over(by_id))
        .filter(F.col("n") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "distinct-vectors",
    )
    count = distinct.count()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = _units(distinct.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toPandas()["vector"])
    half = (sample.shape[1] + 1) // 2
    cells = int(np.clip(np.sqrt(count), 1, CENTROIDS))
    books = [_fit(part, min(cells, len(part))) for part in (sample[:, :half], sample[:, half:])]
    width = len(books[1])

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                units = _units(batch["vector"])
                i, j = (_distances(p, b).argmin(1) for p, b in zip((units[:, :half], units[:, half:]), books, strict=True))
                yield batch.assign(left=i, right=j)

    indexed = written(distinct.mapInPandas(code, "vector array<double>, ids array<long>, left long, right long"), "vector-cells")
    # At most CENTROIDS squared counts, whatever the number of vectors.
    sizes = np.zeros((len(books[0]), width), np.int64)
    for i, j, n in indexed.groupBy("left", "right").count().collect():
        sizes[i, j] = n
    enough = max(MIN_VISITED, int(count * visited_share))
    slices = -(-sizes.sum(1) // SLICE)
    query_slices = max(1, -(-queries.count() // SLICE))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            units = _units(batch["vector"])
            left, right = (_distances(p, b) for p, b in zip((units[:, :half], units[:, half:]), books, strict=True))
            for n, (query, vector) in enumerate(zip(batch["vec_id"], batch["vector"], strict=True)):
                met, cells = 0, {}
                for i, j in visit_order(left[n], right[n]):
                    if sizes[i, j]:
                        cells.setdefault(i, []).append(j)
                        met += sizes[i, j]
                    if met >= enough:
                        break
                rows = [(i, s, rights) for i, rights in cells.items() for s in range(slices[i])]
                yield pd.DataFrame({"query_id": query, "query": [vector] * len(rows), "left": [r[0] for r in rows], "slice": [r[1] for r in rows], "rights": [r[2] for r in rows]})

    n_slices = F.array(*(F.lit(int(n)) for n in slices))[F.col("left").cast("int")]
    stored = indexed.withColumn("slice", F.pmod(F.xxhash64("vector"), n_slices)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_slices - 1))))
    visits = (
        queries.repartition(partitions_for(vectors))
        .mapInPandas(visit, "query_id long, query array<double>, left long, slice long, rights array<long>")
        .withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(query_slices)).cast("int"))
    )

    def rerank(key: tuple, found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(asked):
            units, wanted = _units(found["vector"]), _units(asked["query"])
            ids, right = found["ids"].to_numpy(), found["right"].to_numpy()
            for query, unit, rights in zip(asked["query_id"], wanted, asked["rights"], strict=True):
                visited = np.zeros(width, bool)
                visited[rights] = True
                rows = np.flatnonzero(visited[right])
                rough = units[rows] @ unit
                if len(rows) > k + 1:
                    rows = rows[rough >= np.partition(rough, -k - 1)[-k - 1] - 1e-9]
                # Summed row by row, so that equal vectors score alike.
                scores = (units[rows] * unit).sum(1)
                near = [(-score, v, query) for score, i in zip(scores, rows, strict=True) for v in ids[i] if v != query]
                out += heapq.nsmallest(k, near)
        return pd.DataFrame({"query_id": [r[2] for r in out], "vec_id": [r[1] for r in out], "score": [-r[0] for r in out]})

    keys = ("left", "slice", "part")
    found = stored.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(rerank, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = usable(read(spark, tables_dir, "embeddings"))
    return nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0).distinct())
