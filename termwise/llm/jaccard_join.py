"""Documents whose word shingles overlap, joined by PartEnum signatures.

Two sets of similar size that are similar enough differ in at most ``k``
shingles.  Cut the shingle domain into ``n`` parts, more than ``k``, and they
agree on at least ``n - k`` parts entirely.  So a set has one signature per
subset of ``t`` parts, for a ``t`` up to ``n - k``, and similar sets share the
signatures of all subsets of the parts that they agree on.  Small sets, which
have few shingles in a part, are signed by large subsets.

Signatures that only hold shingles of widespread passages would link sets that
have little else in common.  Each set leaves out those with the fewest rare
shingles, always fewer than similar sets are sure to share.

Equal sets are one node from the start.  Nodes joined by shared signatures
form families.  Chains of signatures make some of them large, so these are
first divided by a mark of one byte for each part: similar sets agree on most
parts, and the marks are far shorter than the texts.  Each family is then
compared in blocks of bounded size, which report only what connects it, never
all pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.components import components
from termwise.llm.hashing import blocks, in_parts, mix, run_hashes, runs, unblocked, word_hashes
from termwise.llm.steps import partitions_for, read, row_key, written

# Documents and characters (or marks) that one task compares with as many others.
BLOCK_DOCUMENTS = 1000
BLOCK_CHARACTERS = 4 << 20
_COLUMNS = 4096

# Counters that tell common shingles from rare ones.
COUNTERS = 1 << 18
# Parts, and parts in a signature, for sets up to 0, 1, 2 ... shingles apart;
# then pairs of parts, and from some size on single ones.
_SMALL = [(1, 1), (8, 7), (8, 6), (7, 4), (7, 3), (8, 3)]
_MOST_PAIRED = 12


def _folded(text: str | None) -> np.ndarray:
    """A text's bytes, A-Z in lower case."""
    return np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)


def shingle_set(text: str | None, k: int) -> np.ndarray:
    """Sorted distinct hashes of the ``k``-word shingles, A-Z in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    words = word_hashes(_folded(text))
    return np.unique(run_hashes(words, min(k, len(words)))) if len(words) else words


def set_key(shingles: np.ndarray) -> int:
    """The same for equal sets; never 0 for a set that has members."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64))[0] >> np.uint64(1)) or 1


def size_band(size: int, percent: int) -> int:
    """Bands of sizes; similar sets lie in the same or in neighbouring ones."""
    band, top = 0, 1
    while size > top:
        band, top = band + 1, max(top + 1, top * 100 // percent)
    return band


def most_apart(band: int, percent: int) -> int:
    """In how many shingles two similar sets differ at most, if they are of a
    band and of the same one or the one below."""
    top = 1
    for _ in range(band):
        top = max(top + 1, top * 100 // percent)
    return 2 * top * (100 - percent) // (100 + percent)


def enumeration(apart: int) -> tuple[int, int]:
    """Into how many parts the domain is cut, and how many of them a signature
    takes.  Larger subsets tell sets apart better, but there are more of them."""
    if apart < len(_SMALL):
        return _SMALL[apart]
    return (apart + 3, 2) if apart <= _MOST_PAIRED else (apart + 1 + -(-apart // 4), 1)


@functools.cache
def _subsets(parts: int, size: int) -> np.ndarray:
    """A column for each subset of ``size`` parts, a row for each part."""
    chosen = np.array(list(combinations(range(parts), size)))
    return (chosen == np.arange(parts)[:, None, None]).any(2).astype(np.uint64)


def _part_sums(shingles: np.ndarray, total: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of a set begin and end, and a hash of what each holds;
    ``total`` has the running sums of the set's mixed shingles."""
    borders = np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)
    cuts = np.concatenate([[0], np.searchsorted(shingles, borders), [len(shingles)]])
    return cuts, mix(total[cuts[1:]] - total[cuts[:-1]] + mix(np.arange(parts, dtype=np.uint64)))


def _running_sums(shingles: np.ndarray) -> np.ndarray:
    return np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(0x5BD1E995)))])


def part_marks(shingles: np.ndarray, percent: int) -> tuple[int, bytes, bytes]:
    """A set's band, and one byte per part for this band and for the next."""
    total, own = _running_sums(shingles), size_band(len(shingles), percent)
    sums = (_part_sums(shingles, total, enumeration(most_apart(band, percent))[0])[1] for band in (own, own + 1))
    return own, *((x >> np.uint64(56)).astype(np.uint8).tobytes() for x in sums)


def signatures(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """A set's signatures, for its band and for the next one.

    ``common`` marks shingles, by their last bits, that many documents have.
    Subsets that similar sets agree on hold the same rare shingles in both, so
    the fullest of them is among those that both keep.
    """
    out, total = [], _running_sums(shingles)
    rare = np.concatenate([[0], np.cumsum(~common[_slots(shingles)])]).astype(np.uint64)
    own = size_band(len(shingles), percent)
    for band in (own, own + 1):
        apart = most_apart(band, percent)
        parts, size = enumeration(apart)
        cuts, sums = _part_sums(shingles, total, parts)
        full = rare[cuts[1:]] - rare[cuts[:-1]]
        if size > 1:
            sums, full = sums @ _subsets(parts, size), full @ _subsets(parts, size)
        spare = comb(parts - apart, size) - 1
        out.append(mix(sums + mix(np.full(1, band, np.uint64)))[full >= np.partition(full, spare)[spare]])
    return np.concatenate(out)


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def common_shingles(documents: DataFrame, words: int) -> np.ndarray:
    """Which of ``COUNTERS`` counters, fed by all documents' shingles, got
    over twice their even share: those of passages that are widespread.

    They only guide which signatures are kept, so a shingle that shares a
    counter with a common one changes no result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, _slots(run_hashes(word_hashes(_folded(text.as_py())), words)), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["slot", "n"])

    counted = documents.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(COUNTERS, np.int64)
    out[counted["slot"]] = counted["n"]
    return out > 2 * out.mean()


def _edges(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per key its smallest node, and edges from that node to the others."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    starts, lengths = runs(keys)
    least = np.repeat(nodes[starts], lengths)
    apart = least != nodes
    pairs = np.unique(np.stack([least[apart], nodes[apart]]), axis=1) if apart.any() else np.empty((2, 0), np.uint64)
    return keys[starts], nodes[starts], pairs[0], pairs[1]


def _places(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where in the sorted ``among`` those of ``values`` stand that it has."""
    places = np.searchsorted(among, values)
    places, values = places[places < len(among)], values[places < len(among)]
    return places[among[places] == values]


def _linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` and ``right`` are similar enough, as a matrix."""
    everything = np.concatenate([*left, *right])
    shared, counts = np.unique(everything, return_counts=True)
    shared = shared[counts > 1]
    common = np.zeros((len(left), len(right)), np.float32)
    placed = [[_places(s, shared) for s in side] for side in (left, right)]
    for start in range(0, len(shared), _COLUMNS):
        parts = []
        for side in placed:
            part = np.zeros((len(side), _COLUMNS), np.float32)
            for i, columns in enumerate(side):
                a, b = np.searchsorted(columns, (start, start + _COLUMNS))
                part[i, columns[a:b] - start] = 1
            parts.append(part)
        common += parts[0] @ parts[1].T
    sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes - common)


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs ``(row, column)`` that connect whatever the matrix connects."""
    rows, columns = np.zeros(linked.shape[0], bool), np.zeros(linked.shape[1], bool)
    for first in range(len(rows)):
        todo = [] if rows[first] else [first]
        rows[first] = True
        while todo:
            row = todo.pop()
            for column in np.flatnonzero(linked[row] & ~columns):
                columns[column] = True
                yield row, column
                for other in np.flatnonzero(linked[:, column] & ~rows):
                    rows[other] = True
                    yield other, column
                    todo.append(other)


def _blocks(rows: DataFrame, size: str, *keys: str) -> DataFrame:
    """``keys, n_blocks``: into how many blocks the rows of each key are cut."""
    n = F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum(size) / BLOCK_CHARACTERS))
    return rows.groupBy(*keys).agg(n.cast("int").alias("n_blocks"))


def _meeting(rows: DataFrame) -> DataFrame:
    """Every block meets every other one and itself, in the group ``(low,
    high)``; ``own`` is the block that a row is from."""
    dealt = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    return dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "n_blocks")


def _own_block() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")


def divided(families: DataFrame, percent: int) -> DataFrame:
    """``families`` with those of several blocks divided into smaller ones.

    Two similar sets meet in the band of the larger one and agree there on all
    parts but as many as they have different shingles.  Sets that agree with
    no other one on so many parts are left out.
    """
    # There are at most as many as blocks of documents.
    crowded = F.broadcast(written(_blocks(families, "characters", "family").filter("n_blocks > 1").select("family"), "crowded"))
    if crowded.isEmpty():
        return families
    large = families.join(crowded, "family")
    sides = [large.select("family", "node", (F.col("band") + i).alias("band"), F.lit(i == 1).alias("below"), F.col(c).alias("marks")) for i, c in enumerate(("marks", "next_marks"))]
    marked = sides[0].unionByName(sides[1]).withColumn("size", F.length("marks"))
    met = _meeting(marked.join(_blocks(marked, "size", "family", "band"), ["family", "band"]).withColumn("own", _own_block()))

    def agree(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, band, low, high = key
        sides = [group[group["own"] == block] for block in (low, high)]
        if not all(map(len, sides)):
            return pd.DataFrame({"a": [], "b": []})
        apart = most_apart(band, percent)
        least = enumeration(apart)[0] - apart
        a, b = (np.frombuffer(b"".join(side["marks"]), np.uint8).reshape(len(side), -1) for side in sides)
        alike = np.stack([np.count_nonzero(b == marks, axis=1) >= least for marks in a])
        # Two sets of the band below have met there.
        alike &= ~np.logical_and.outer(*(side["below"].to_numpy(bool) for side in sides))
        nodes = [side["node"].to_numpy() for side in sides]
        return pd.DataFrame([(nodes[0][i], nodes[1][j]) for i, j in _forest(alike)], columns=["a", "b"])

    smaller = components(met.groupBy("family", "band", "low", "high").applyInPandas(agree, "a long, b long"))
    parted = large.drop("family").join(smaller.withColumnRenamed("component", "family"), "node")
    return families.join(crowded, "family", "left_anti").unionByName(parted)


def similar_documents(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Classes of documents connected by a Jaccard similarity of ``percent``.

    Returns ``row, doc_id, n_shingles, component, component_id, n_links`` for
    every row; ``row`` is ``row_key("doc_id", "text")``.  ``component`` tells
    classes apart even where ids repeat or are null, and is null for texts
    without words.  The class is named by its smallest ``doc_id``; ``n_links`` counts the other documents that this one
    is similar to.  Texts without words are alone.
    """
    buckets = 4 * partitions_for(documents)
    common = common_shingles(documents, words)
    measured = "row long, doc_id long, characters long, n_shingles long, node long, band int, marks binary, next_marks binary"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, "text")):
            sets = [shingle_set(text.as_py(), words) for text in batch["text"]]
            sizes, nodes = pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())
            marks = zip(*(part_marks(s, percent) if len(s) else (None, None, None) for s in sets), strict=True)
            columns = [batch["row"], batch["doc_id"], batch["characters"], sizes, nodes, *map(pa.array, marks, (pa.int32(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in measured.split(", ")])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, "text")):
            sets = [s for text in batch["text"] if len(s := shingle_set(text.as_py(), words))]
            if sets:
                marks = [signatures(s, percent, common) for s in sets]
                owners = np.repeat(np.array([set_key(s) for s in sets], np.uint64), [len(m) for m in marks])
                # Of each signature only one node goes on; edges join the rest to it.
                marks, owners, a, b = _edges(np.concatenate(marks), owners)
                packed = blocks(marks, buckets, owners)
                rest = [b""] * (len(packed) - 1)
                edges = [pa.array([side.tobytes(), *rest], pa.binary()) for side in (a, b)]
                yield pa.RecordBatch.from_arrays([packed["bucket"], packed["keys"], packed["values0"], *edges], ["bucket", "keys", "nodes", "a", "b"])

    def meet(table: pa.Table) -> pa.Table:
        _, _, *met = _edges(unblocked(table, "keys"), unblocked(table, "nodes"))
        known = (unblocked(table, side) for side in ("a", "b"))
        return pa.table({name: np.concatenate(sides).astype(np.int64) for name, *sides in zip(("a", "b"), met, known, strict=True)})

    # Signatures take more room than the texts, so they are made for the
    # exchange and never written.
    keyed = documents.select(row_key("doc_id", "text").alias("row"), F.col("doc_id").cast("long"), F.length("text").cast("long").alias("characters"), "text")
    rows = written(keyed.mapInArrow(measure, measured), "shingle-sets")
    signed = documents.select("text").mapInArrow(sign, "bucket long, keys binary, nodes binary, a binary, b binary")
    families = components(signed.groupBy("bucket").applyInArrow(meet, "a long, b long"))

    of_node = [F.first(c).alias(c) for c in ("characters", "band", "marks", "next_marks")]
    nodes = rows.filter("node IS NOT NULL").groupBy("node").agg(F.min("row").alias("row"), F.count("*").alias("copies"), *of_node)
    chosen = written(families.join(nodes, "node").withColumnRenamed("component", "family"), "families")
    chosen = written(divided(chosen, percent).select("family", "node", "row", "characters", "copies"), "divided-families")
    texts = documents.select(row_key("doc_id", "text").alias("row"), "text")
    # Families grow with the corpus, so their side is never broadcast.
    placed = chosen.join(_blocks(chosen, "characters", "family"), "family").withColumn("own", _own_block())
    dealt = _meeting(placed.hint("merge").join(texts, "row").dropDuplicates(["node"])).select("family", "low", "high", "own", "node", "copies", "text")

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        low, high = key[1], key[2]
        sides = []
        for block in (low, high):
            part = group[group["own"] == block]
            sides.append((part["node"].to_numpy(), part["copies"].to_numpy(), [shingle_set(t, words) for t in part["text"]]))
        (a, a_copies, a_sets), (b, b_copies, b_sets) = sides
        if not len(a) or not len(b):
            return pd.DataFrame({"a": [], "b": [], "links": []})
        linked = _linked(a_sets, b_sets, percent)
        edges = [(a[i], b[j], 0) for i, j in _forest(linked)]
        if low == high:
            np.fill_diagonal(linked, False)
            links = list(zip(a, a, linked @ b_copies, strict=True))
        else:
            links = [*zip(a, a, linked @ b_copies, strict=True), *zip(b, b, a_copies @ linked, strict=True)]
        return pd.DataFrame([*edges, *links], columns=["a", "b", "links"])

    links = written(dealt.groupBy("family", "low", "high").applyInPandas(compare, "a long, b long, links long"), "links")
    classes = components(links.filter("a != b").select("a", "b"))
    counts = links.filter("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = (
        rows.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
        .join(classes, "node", "left")
        .join(counts, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("node", "component", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.join(named, "node", "left").select(
        "row", "doc_id", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to: four-word
    shingles, a similarity of 0.85."""
    return similar_documents(read(spark, tables_dir, "documents"), words=4, percent=85).drop("row", "component")
