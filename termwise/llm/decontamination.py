"""Finding benchmark passages in training documents.

An item is searched as windows of consecutive words.  A window is a set of
short shingles that all must occur, so it is enough to look where its rarest
shingle occurs: only that one is joined with the documents.  What is left is
bounded by the words that a document has before and after the place, and then
compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.steps import read, row_key, written

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# Shingles looked for in one pass over the documents (about 200 MB of
# memory a task); a larger benchmark takes more passes.
MAX_SHINGLES = 1_000_000

# ASCII digits and letters, and everything outside ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

_WINDOWS = "item_id string, size int, at int, shingle string, before string, after string"
_PLACES = "row long, n_words long, places array<struct<pos: int, shingle: string, before: string, after: string>>"


def words(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z in lower case."""
    return _WORD.findall((text or "").encode("utf-8", "replace").lower())


def _joined(parts: list[bytes]) -> str:
    return b" ".join(parts).decode("utf-8", "replace")


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row for each shingle of each distinct window of each item, with
    the words of the window ``before`` it and from it on (``after``).

    An item shorter than a window is one window; one without words has none.
    Items without an id count as one item with an empty id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found = words(text)
                for start in range(max(1, len(found) - window + 1) if found else 0):
                    part = found[start : start + window]
                    k = min(SHINGLE_WORDS, len(part))
                    for at in range(len(part) - k + 1):
                        rows.add((item or "", len(part), at, *map(_joined, (part[at : at + k], part[:at], part[at:]))))
            kinds = [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.string()]
            columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["item_id", "size", "at", "shingle", "before", "after"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(cut, _WINDOWS).distinct()


def shingle_places(documents: DataFrame, shingles: list[str], window: int = WINDOW_WORDS) -> DataFrame:
    """Every document's word count, and where any of ``shingles`` stands in
    it, with the words around that a window could cover."""
    by_size: dict[int, set[tuple[bytes, ...]]] = defaultdict(set)
    for s in shingles:
        parts = tuple(s.encode().split(b" "))
        by_size[len(parts)].add(parts)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("pos", pa.int32()), ("shingle", pa.string()), ("before", pa.string()), ("after", pa.string())]))
        for batch in batches:
            counts, places = [], []
            for text in batch["text"]:
                found = words(text.as_py())
                counts.append(len(found))
                places.append(
                    [
                        (i, _joined(found[i : i + k]), _joined(found[max(0, i - window) : i]), _joined(found[i : i + window]))
                        for k, wanted in by_size.items()
                        for i, s in enumerate(zip(*(found[j:] for j in range(k)), strict=False))
                        if s in wanted
                    ]
                )
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(counts, pa.int64()), pa.array(places, kind)], ["row", "n_words", "places"])

    return documents.select(row_key("doc_id", "text").alias("row"), "text").mapInArrow(find, _PLACES)


def _covered(spans: Column) -> Column:
    """How many words sorted ``(start, end)`` spans cover."""
    state = F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("n"))
    step = lambda s, x: F.struct(
        F.greatest(s["at"], x["end"]).alias("at"),
        (s["n"] + F.greatest(x["end"] - F.greatest(s["at"], x["start"]), F.lit(0))).cast("long").alias("n"),
    )
    return F.aggregate(spans, state, step, lambda s: s["n"])


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``row, n_words, hits, items``: for each distinct document row, the
    spans of words that item windows cover, and those items.

    ``row`` is ``row_key("doc_id", "text")``.  Null and empty texts have no
    words and no hits.
    """
    windows = written(item_windows(items, window), "item-windows")
    shingles = windows.select("shingle").distinct()
    passes = max(1, -(-shingles.count() // MAX_SHINGLES))
    part = F.pmod(F.xxhash64("shingle"), F.lit(passes))
    scanned = [
        shingle_places(documents, [r[0] for r in shingles.filter(part == i).collect()], window) for i in range(passes)
    ]
    scans = [written(s, "shingle-places") for s in scanned]
    places = scans[0]
    for more in scans[1:]:
        places = places.unionByName(more)
    found = places.select("row", F.inline("places"))

    # The rarest shingle of each window; a window with an absent one is nowhere.
    frequency = found.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = (
        windows.join(frequency, "shingle", "left")
        .withColumn("window", F.when(F.col("before") == "", F.col("after")).otherwise(F.concat_ws(" ", "before", F.col("after"))))
        .groupBy("item_id", "window", "size")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "shingle", "before", "after")).alias("rarest"))
        .filter("rarest.n > 0")
        .select("item_id", "size", "rarest.at", "rarest.shingle", F.col("rarest.before").alias("left"), F.col("rarest.after").alias("right"))
    )
    # Words are compared whole: a space ends each one on both sides.
    spaced = lambda words: F.concat(F.lit(" "), words, F.lit(" "))
    hits = (
        found.join(rarest, "shingle")
        .filter("pos >= at")
        .filter(spaced(F.col("before")).endswith(spaced(F.col("left"))) | (F.col("left") == ""))
        .filter(spaced(F.col("after")).startswith(spaced(F.col("right"))))
        .select("row", "item_id", (F.col("pos") - F.col("at")).alias("start"), (F.col("pos") - F.col("at") + F.col("size")).alias("end"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("hits"), F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    return scans[0].select("row", "n_words").distinct().join(hits, "row", "left")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages,
    and of how many items."""
    documents = read(spark, tables_dir, "documents")
    found = contamination(documents, read(spark, tables_dir, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce(_covered(F.col("hits")), F.lit(0).cast("long"))
    return (
        documents.select("doc_id", row_key("doc_id", "text").alias("row"))
        .join(found, "row")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
        )
    )
