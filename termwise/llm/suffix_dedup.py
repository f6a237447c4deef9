"""Removing byte strings that occur more than once in a corpus, by
distributed prefix doubling.

Sorting every suffix of a large corpus is out of reach, so positions are
sampled by content: of each stretch of text the place of its smallest hash,
which is the same wherever the text occurs.  The phrase up to the next place
is a position's first rank.  Ranks are then paired with those at growing
offsets, each pair gets a new rank, and positions whose rank is unique drop
out, until the offsets pass the threshold.  Neighbourhoods that are equal
throughout are settled on the way; of those that share a rank but differ,
every window is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.hashing import blocks, byte_run_hashes, in_parts, mix, runs, span_hashes, text_bytes, unblocked, window_minima
from termwise.llm.steps import partitions_for, read, row_key, written

WINDOW_BYTES = 400

# A position has the smallest of SPREAD neighbouring hashes, each of
# 2 ** MARK_DOUBLINGS bytes.
SPREAD = 128
MARK_DOUBLINGS = 4

# Long texts are sampled in parts of so many bytes.
PART_BYTES = 4 << 20

# A sampled position: the text's row, the windows that the position stands for
# (from ``first`` on, ``windows`` in number), the ranks at the next offsets
# (0 where they reach beyond one of those windows), a hash of all text that
# the windows cover, and what is known of them.
_OFFSETS = ("second", "third")
_POSITION = np.dtype([("row", "i8"), ("first", "u4"), ("windows", "u1"), *((c, "u8") for c in _OFFSETS), ("whole", "u8"), ("state", "u1")])
_OPEN, _REPEATED, _DONE = 0, 1, 2

_WINDOW = np.dtype([("row", "i8"), ("start", "u4"), ("settled", "?")])
_FOUND = "row long, first long, last long, repeated boolean, rank long, second long, third long, whole long"


def _sampled(data: np.ndarray, row: int, base: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First ranks and positions of one part of a text, for the windows that
    start in the part."""
    marks = window_minima(byte_run_hashes(data, MARK_DOUBLINGS), SPREAD)
    starts, counts = runs(marks)
    at = marks[starts]
    covered = np.minimum(starts + counts, min(PART_BYTES, len(data) - window + 1)) - starts
    n = int(np.count_nonzero(covered > 0))
    out = np.zeros(n, _POSITION)
    out["row"], out["first"], out["windows"] = row, base + starts[:n], covered[:n]
    out["whole"] = span_hashes(data, starts[:n], (starts + covered)[:n] + window - 1)
    # What lies within this reach of a position lies within all its windows.
    reach = at[:n] + window - 2 * (SPREAD - 1) - (1 << MARK_DOUBLINGS)
    ahead = np.append(at, np.full(4, len(data) + window))
    place = np.arange(n)
    for column, (start, end) in zip(_OFFSETS, ((1, 2), (2, 4)), strict=True):
        inside = ahead[place + end] <= reach
        out[column][inside] = span_hashes(data, ahead[place + start][inside], ahead[place + end][inside])
    return span_hashes(data, at[:n], np.minimum(ahead[1 : n + 1], len(data))), out


def sample(data: np.ndarray, row: int, window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First ranks and positions of a text; a text shorter than a window has
    none."""
    for base in range(0, len(data) - window + 1, PART_BYTES):
        yield _sampled(data[base : base + PART_BYTES + window + 4 * SPREAD], row, base, window)


def _by_kind(keys: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys and positions by key and neighbourhood; which positions come
    first of their kind, and which kinds are known to repeat."""
    order = np.lexsort((found["first"], found["row"], found["whole"], keys))
    keys, found = keys[order], found[order]
    kind = np.concatenate([[True], (keys[1:] != keys[:-1]) | (found["whole"][1:] != found["whole"][:-1])])[: len(keys)]
    first = np.flatnonzero(kind)
    lengths = np.diff(first, append=len(keys))
    last = first + lengths - 1
    several = (found["row"][first] != found["row"][last]) | (found["first"][first] != found["first"][last])
    if len(first):
        several |= np.maximum.reduceat(found["state"], first) == _REPEATED
    return keys, found, kind, np.repeat(several, lengths)


def _rows(found: np.ndarray, repeated: np.ndarray, ranks: np.ndarray | None = None) -> pa.Table:
    first = found["first"].astype(np.int64)
    columns = {"row": found["row"], "first": first, "last": first + found["windows"] - 1, "repeated": repeated}
    named = {"rank": ranks, "second": found["second"], "third": found["third"], "whole": found["whole"]}
    columns |= {n: pa.nulls(len(found), pa.int64()) if ranks is None else v.view(np.int64) for n, v in named.items()}
    return pa.table(columns)


def first_ranks(documents: DataFrame, window: int) -> DataFrame:
    """Windows that repeat with all their neighbours (``rank`` null), and one
    position of each kind where a first rank has several kinds."""
    buckets = 4 * partitions_for(documents)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, "text")):
            ranks, found = [np.empty(0, np.uint64)], [np.empty(0, _POSITION)]
            for row, text in zip(batch["row"].to_pylist(), batch["text"], strict=True):
                for keys, positions in sample(text_bytes(text.as_py()), row, window):
                    ranks.append(keys)
                    found.append(positions)
            keys, positions, leads, several = _by_kind(np.concatenate(ranks), np.concatenate(found))
            # Of a kind that repeats here, one position goes on for all; the
            # others are done and need not meet under their common key.
            positions["state"] = np.where(several, np.where(leads, _REPEATED, _DONE), _OPEN)
            done = positions["state"] == _DONE
            keys[done] = mix(positions["row"][done].view(np.uint64))
            packed = blocks(keys, buckets, positions)
            yield pa.RecordBatch.from_arrays(packed.columns, ["bucket", "keys", "found"])

    def meet(table: pa.Table) -> pa.Table:
        keys, found = unblocked(table, "keys"), unblocked(table, "found", _POSITION)
        done = found["state"] == _DONE
        keys, left, leads, several = _by_kind(keys[~done], found[~done])
        first, kinds = runs(keys)
        mixed = leads & np.repeat(np.add.reduceat(leads, first) > 1, kinds) if len(keys) else leads
        repeated = np.concatenate([found[done], left[several]])
        return pa.concat_tables([_rows(repeated, np.ones(len(repeated), bool)), _rows(left[mixed], several[mixed], keys[mixed])])

    scanned = documents.select(row_key("doc_id", "text").alias("row"), "text").mapInArrow(scan, "bucket long, keys binary, found binary")
    return scanned.groupBy("bucket").applyInArrow(meet, _FOUND)


def doubled(positions: DataFrame, offset: str) -> DataFrame:
    """One round of doubling: rank positions by their rank and the one at
    ``offset``, and drop those that share the pair with no other kind."""
    pairs = (
        positions.groupBy("rank", offset)
        .agg(F.min("whole").alias("least"), F.max("whole").alias("most"))
        .filter("least != most")
        .select("rank", offset, F.xxhash64("rank", offset).alias("new"))
    )
    return positions.join(pairs, ["rank", offset]).drop("rank", offset).withColumnRenamed("new", "rank")


def repeated_windows(documents: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``row, spans, starts``: the windows of each text that also start
    elsewhere, as ranges ``(first, last)`` and as packed single starts."""
    ranked = written(first_ranks(documents, window), "ranks")
    positions = ranked.filter("rank IS NOT NULL")
    for offset in _OFFSETS:
        positions = doubled(positions, offset)
    asked = positions.groupBy("row").agg(F.collect_list(F.struct("first", "last", "repeated")).alias("asked"))

    buckets = 4 * partitions_for(documents)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, "text")):
            keys, values = [np.empty(0, np.uint64)], [np.empty(0, _WINDOW)]
            for row, text, wanted in zip(batch["row"].to_pylist(), batch["text"], batch["asked"], strict=True):
                data = text_bytes(text.as_py())
                for first, last, settled in zip(*(wanted.values.field(c).to_pylist() for c in ("first", "last", "repeated")), strict=True):
                    starts = np.arange(last - first + 1)
                    keys.append(span_hashes(data[first : last + window], starts, starts + window))
                    found = np.empty(len(starts), _WINDOW)
                    found["row"], found["start"], found["settled"] = row, first + starts, settled
                    values.append(found)
            packed = blocks(np.concatenate(keys), buckets, np.concatenate(values))
            yield pa.RecordBatch.from_arrays(packed.columns, ["bucket", "keys", "found"])

    def settle(table: pa.Table) -> pa.Table:
        keys, found = unblocked(table, "keys"), unblocked(table, "found", _WINDOW)
        order = np.lexsort((found["start"], found["row"], keys))
        keys, found = keys[order], found[order]
        first, lengths = runs(keys)
        last = first + lengths - 1
        again = (found["row"][first] != found["row"][last]) | (found["start"][first] != found["start"][last])
        if len(first):
            again |= np.logical_or.reduceat(found["settled"], first)
        hits = np.sort(found[np.repeat(again, lengths) & ~found["settled"]], order=["row", "start"])
        first, lengths = runs(hits["row"])
        starts = [hits["start"][a : a + n].tobytes() for a, n in zip(first.tolist(), lengths.tolist(), strict=True)]
        return pa.table({"row": hits["row"][first], "starts": pa.array(starts, pa.binary())})

    texts = documents.select(row_key("doc_id", "text").alias("row"), "text")
    windows = texts.join(asked, "row").mapInArrow(expand, "bucket long, keys binary, found binary")
    single = written(windows.groupBy("bucket").applyInArrow(settle, "row long, starts binary"), "windows")
    spans = ranked.filter("rank IS NULL").groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return spans.join(single.groupBy("row").agg(F.collect_list("starts").alias("starts")), "row", "full")


def without_repeats(documents: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text's UTF-8 bytes
    without any string of ``window`` bytes that also starts elsewhere.

    Null and empty texts have no bytes.  Rows that repeat both id and text
    count as one document.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, "text")):
            rows = []
            for text, spans, starts in zip(batch["text"], batch["spans"], batch["starts"], strict=True):
                data = text_bytes(text.as_py())
                change = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    np.add.at(change, spans.values.field("first").to_numpy(), 1)
                    np.add.at(change, spans.values.field("last").to_numpy() + window, -1)
                if starts.is_valid:
                    single = np.frombuffer(b"".join(starts.as_py()), "u4").astype(np.int64)
                    np.add.at(change, single, 1)
                    np.add.at(change, single + window, -1)
                covered = np.cumsum(change[:-1]) > 0
                begun = int(np.count_nonzero(covered[1:] & ~covered[:-1])) + int(covered[:1].sum())
                rows.append((len(data), int(covered.sum()), begun, data[~covered].tobytes()))
            columns = list(zip(*rows, strict=True))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            arrays = [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    keyed = documents.select(F.col("doc_id").cast("long"), "text", row_key("doc_id", "text").alias("row"))
    rows = keyed.join(repeated_windows(documents, window), "row", "left").drop("row")
    return rows.mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many stand in repeated strings, in how
    many stretches, and a digest of the bytes kept."""
    kept = without_repeats(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
