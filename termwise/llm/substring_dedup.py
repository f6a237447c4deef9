"""Removing passages of words that an earlier document already has.

An index of the whole corpus would fit no task, so passages are dealt to
shards by content: each window of words goes by the smallest hash among its
short word runs, which is the same wherever the window occurs.  Neighbouring
windows with one mark form a passage.  Of equal passages all but those of the
first document go at once; a passage whose mark stands in no other kind of
passage repeats nowhere else.  The rest are indexed, each shard in its own
FM-index, and streamed against it for the first document of every window.

A common phrase between ever different neighbours gives one mark to any number
of passages, more than a shard holds.  The passages of such a crowded mark are
cut into their windows, and these are dealt to the shards by all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.fm_index import FmIndex
from termwise.llm.hashing import blocks, in_parts, mix, run_hashes, runs, span_hashes, text_bytes, unblocked, window_minima, word_hashes, word_spans
from termwise.llm.steps import partitions_for, read, row_key, written

WINDOW_WORDS = 13
MARK_WORDS = 6
# Words that one shard indexes, about.
SHARD_WORDS = 400_000
# A mark is crowded from so many passages on, in one part of the texts or
# among what is left of all parts.
CROWDED = 256

_LAST = np.iinfo(np.int64).max


def passages(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows with the same mark: the mark, the first window
    and the number of windows of each passage."""
    hashes = run_hashes(words, MARK_WORDS)
    marks = window_minima(hashes, window - MARK_WORDS + 1)
    starts, counts = runs(marks)
    return hashes[marks[starts]], starts, counts


# A passage: its text's row and document, the windows in it, a hash of all its
# words, whether it is known to repeat an earlier document, and whether its mark
# is crowded.
_PASSAGE = np.dtype([("row", "i8"), ("doc_id", "i8"), ("start", "u4"), ("count", "u1"), ("whole", "u8"), ("done", "?"), ("crowded", "?")])


def _by_kind(keys: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and passages by key, kind and document; marks those passages done
    whose kind an earlier document has."""
    order = np.lexsort((found["doc_id"], found["whole"], keys))
    keys, found = keys[order], found[order]
    if len(keys):
        first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (found["whole"][1:] != found["whole"][:-1])]))
        least = np.repeat(found["doc_id"][first], np.diff(first, append=len(keys)))
        found["done"] |= found["doc_id"] > least
    return keys, found


def _spread(keys: np.ndarray, found: np.ndarray, which: np.ndarray) -> None:
    """Give passages that need not meet under their common key another one."""
    keys[which] = mix(found["row"][which].view(np.uint64))


def shared_passages(documents: DataFrame, window: int) -> DataFrame:
    """``row, start, count, done, crowded``: passages that an earlier document
    has whole (``done``), and those whose mark other kinds of passage share."""
    buckets = 4 * partitions_for(documents)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, "text")):
            marks, passed = [np.empty(0, np.uint64)], [np.empty(0, _PASSAGE)]
            for row, doc_id, text in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"], strict=True):
                words = word_hashes(text_bytes(text.as_py()))
                keys, starts, counts = passages(words, window)
                found = np.zeros(len(keys), _PASSAGE)
                found["row"], found["doc_id"], found["start"], found["count"] = row, doc_id, starts, counts
                found["whole"] = span_hashes(words, starts, starts + counts + window - 1)
                marks.append(keys)
                passed.append(found)
            keys, found = _by_kind(np.concatenate(marks), np.concatenate(passed))
            left = np.flatnonzero(~found["done"])
            first, lengths = runs(keys[left])
            found["crowded"][left] = np.repeat(lengths > CROWDED, lengths)
            # One passage of a crowded mark stays under it, to tell the other parts.
            apart = found["done"] | found["crowded"]
            apart[left[first]] = False
            _spread(keys, found, apart)
            packed = blocks(keys, buckets, found)
            yield pa.RecordBatch.from_arrays(packed.columns, ["bucket", "keys", "found"])

    def meet(table: pa.Table) -> pa.Table:
        keys, found = unblocked(table, "keys"), unblocked(table, "found", _PASSAGE)
        done = found["done"]
        keys, left = _by_kind(keys[~done], found[~done])
        first, lengths = runs(keys)
        mixed = left["whole"][first] != left["whole"][first + lengths - 1]
        told = np.logical_or.reduceat(left["crowded"], first) if len(first) else mixed
        left["crowded"] = np.repeat(told | (lengths > CROWDED), lengths)
        out = np.concatenate([found[done], left[left["done"] | np.repeat(mixed | told, lengths)]])
        flags = {name: pa.array(out[name]) for name in ("done", "crowded")}
        return pa.table({"row": out["row"], "start": out["start"].astype(np.int64), "count": out["count"].astype(np.int64), **flags})

    rows = documents.select(row_key("doc_id", "text").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"), "text")
    return rows.mapInArrow(mark, "bucket long, keys binary, found binary").groupBy("bucket").applyInArrow(meet, "row long, start long, count long, done boolean, crowded boolean")


def dealt_passages(documents: DataFrame, asked: DataFrame, window: int) -> DataFrame:
    """``shard, row, start, doc_id, words``: the passages ``asked`` (``row,
    start, crowded``), dealt to shards.

    Windows of crowded marks come without a row, many packed into ``words``.
    Of those that are equal in one part of the texts only the first document's
    meet the other parts', so no shard fills up with one common window.
    """
    wanted = asked.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_set(F.when(F.col("crowded"), F.col("start"))).alias("crowded"))
    # About as many words as a passage has on average.
    shards = max(1, asked.count() * (window + 5) // SHARD_WORDS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, "text")):
            out: list[list] = [[] for _ in range(5)]
            singles = [np.empty(0, _PASSAGE)]
            for row, doc_id, text, chosen, crowded in zip(*(batch[c].to_pylist() for c in ("row", "doc_id")), *(batch[c] for c in ("text", "starts", "crowded")), strict=True):
                words = word_hashes(text_bytes(text.as_py()))
                marks, starts, counts = passages(words, window)
                split = np.isin(starts, crowded.values.to_numpy())
                if split.any():
                    at = np.flatnonzero(np.repeat(split, counts))
                    found = np.zeros(len(at), _PASSAGE)
                    found["row"], found["doc_id"], found["start"], found["count"] = row, doc_id, at, 1
                    found["whole"] = span_hashes(words, at, at + window)
                    singles.append(found)
                which = np.isin(starts, chosen.values.to_numpy()) & ~split
                for key, start, count in zip((marks[which] % np.uint64(shards)).tolist(), starts[which].tolist(), counts[which].tolist(), strict=True):
                    for column, value in zip(out, (key, row, start, doc_id, words[start : start + count + window - 1].tobytes()), strict=True):
                        column.append(value)
            found = np.concatenate(singles)
            keys, found = _by_kind(found["whole"], found)
            _spread(keys, found, found["done"])
            packed = blocks(keys, shards, found)
            none = [None] * len(packed)
            for column, values in zip(out, (packed["bucket"].to_pylist(), none, none, none, packed["values0"].to_pylist()), strict=True):
                column.extend(values)
            arrays = [pa.array(c, k) for c, k in zip(out, [pa.int64()] * 4 + [pa.binary()], strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["shard", "row", "start", "doc_id", "words"])

    rows = documents.select(row_key("doc_id", "text").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"), "text")
    return rows.join(wanted.hint("merge"), "row").mapInArrow(cut, "shard long, row long, start long, doc_id long, words binary")


def first_holders(documents: DataFrame, asked: DataFrame, window: int) -> DataFrame:
    """``row, start, first``: for the passages ``asked`` (``row, start,
    crowded``), the smallest ``doc_id`` among them that has each of their windows.

    Of crowded marks there is a row for every window that an earlier document
    has, and ``first`` is only known to come before.
    """

    def repeated(table: pa.Table) -> pa.Table:
        found = unblocked(table, "words", _PASSAGE)
        done = found["done"]
        _, left = _by_kind(found["whole"][~done], found[~done])
        out = np.concatenate([found[done], left[left["done"]]])
        firsts = pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1), pa.int32()), pa.array(np.full(len(out), -_LAST)))
        return pa.table({"row": out["row"], "start": out["start"].astype(np.int64), "first": firsts})

    def search(table: pa.Table) -> pa.Table:
        single = repeated(table.filter(table["row"].is_null()))
        table = table.filter(table["row"].is_valid())
        if not len(table):
            return single
        sequences = [np.frombuffer(w.as_py(), np.uint64) for w in table["words"]]
        owners, lengths = table["doc_id"].to_numpy(), np.array([len(s) for s in sequences])
        # All passages are streamed as one, but for windows over a border.
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        inside = np.flatnonzero(within >= window - 1)
        _, first = FmIndex(sequences, owners).first_owners(np.concatenate(sequences), window, inside)
        offsets = np.concatenate([[0], np.cumsum(lengths - window + 1)])
        firsts = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(first[inside]))
        return pa.concat_tables([single, pa.table({"row": table["row"], "start": table["start"], "first": firsts})])

    return dealt_passages(documents, asked, window).groupBy("shard").applyInArrow(search, "row long, start long, first array<long>")


def without_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text without the words in
    windows that start in a document with a smaller id, joined by spaces.

    Null and empty texts have no words; texts shorter than a window stay.
    """
    shared = written(shared_passages(documents, window), "shared-passages")
    firsts = written(first_holders(documents, shared.filter("NOT done").select("row", "start", "crowded"), window), "first-holders")
    # Documents before all others hold what is done.
    whole = shared.filter("done").select("row", "start", F.array_repeat(F.lit(-_LAST), F.col("count").cast("int")).alias("first"))
    found = firsts.unionByName(whole).groupBy("row").agg(F.collect_list(F.struct("start", "first")).alias("found"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, "text")):
            totals, removed, kept = [], [], []
            for doc_id, text, found in zip(batch["doc_id"].to_pylist(), batch["text"], batch["found"], strict=True):
                data = text_bytes(text.as_py())
                begins, ends = word_spans(data)
                change = np.zeros(len(begins) + 1, np.int64)
                if found.is_valid:
                    parts = found.values
                    counts = parts.field("first").value_lengths().to_numpy()
                    firsts = parts.field("first").flatten().to_numpy()
                    within = np.arange(len(firsts)) - np.repeat(np.cumsum(counts) - counts, counts)
                    at = (np.repeat(parts.field("start").to_numpy(), counts) + within)[firsts < (_LAST if doc_id is None else doc_id)]
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                covered = np.cumsum(change)[:-1] > 0
                totals.append(len(begins))
                removed.append(int(covered.sum()))
                # Each kept word goes on with the one byte after it, as a space.
                spaced, inside = np.append(data, np.uint8(0x20)), np.zeros(len(data) + 2, np.int8)
                spaced[ends] = 0x20
                inside[begins[~covered]] += 1
                inside[ends[~covered] + 1] -= 1
                kept.append(spaced[np.cumsum(inside[:-1], dtype=np.int8) > 0][:-1].tobytes())
            columns = [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    keyed = documents.select(F.col("doc_id").cast("long"), "text", row_key("doc_id", "text").alias("row"))
    rows = keyed.join(found.hint("merge"), "row", "left").drop("row")
    return rows.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string")


def deduplicated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a
    digest of the words kept."""
    kept = without_repeats(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
