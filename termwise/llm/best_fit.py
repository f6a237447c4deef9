"""Packing documents whole into as few token sequences as possible.

Best-two-fit works on how many documents there are of each length, not on the
documents.  A sequence is filled greedily, longest first.  If room is left,
its shortest document gives way to two that are still unpacked and fill the
larger gap more tightly.  A filling is repeated for as long as there are
documents for it, so the plan takes the same time for any number of them, and
all of them are packed together, not in groups.

Spark then numbers the documents of each length, and the plan says where the
n-th document of a length goes.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from termwise.llm.hashing import in_parts
from termwise.llm.remembered import Remembered
from termwise.llm.steps import read, written

SEQUENCE_LENGTH = 4096
END_OF_TEXT = 1
# Text encoded at a time.
BATCH_BYTES = 2 << 20
# Pieces of one length that one task numbers.
PART_PIECES = 200_000

PIECE = "doc_id long, piece int, start long, length long, ids binary"


# A word and the ASCII signs behind it, which are always encoded apart.
_WORD = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]*)")


@functools.cache
def word_encoder(path: str) -> Remembered:
    """Ids of text without spaces, as unsigned 32-bit integers.

    The vocabulary in ``path`` must drop white space and case, as word-level
    BPE does; then the parts of a text between spaces can be encoded one by
    one, and a word once for all its capitals and signs.
    """
    # A Spark task has one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    words = Remembered(lambda parts: [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)])

    def encode_all(parts: list[str]) -> Iterator[bytes]:
        found = [m.groups() if (m := _WORD.fullmatch(part.lower() if part.isascii() else part)) else (part,) for part in parts]
        return map(b"".join, words.encoded(found))

    return Remembered(encode_all)


def tokenised_pieces(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``PIECE`` rows: each document's ids and the end-of-text id.

    Only documents longer than ``length`` are cut, into pieces of that length
    and a last one with the rest.  Null and empty texts are one piece with the
    end id alone.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_encoder(tokenizer)
        for batch in (part for whole in batches for part in in_parts(whole, "text", BATCH_BYTES)):
            rows: list[list] = [[], [], [], [], []]
            encoded = words.encoded([(text or "").replace("\n", " ").split(" ") for text in batch["text"].to_pylist()])
            for doc_id, parts in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                ids = b"".join(parts) + end
                for n, start in enumerate(range(0, len(ids) // 4, length)):
                    piece = ids[4 * start : 4 * (start + length)]
                    for column, value in zip(rows, (doc_id, n, start, len(piece) // 4, piece), strict=True):
                        column.append(value)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


def filling(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """The next sequence: how many documents of which length go into it.

    ``counts[n]`` documents of length ``n`` are unpacked; at least one is.
    """
    lengths, room, taken = np.flatnonzero(counts), capacity, {}
    at = len(lengths)
    while room and at:
        # The longest that fits and is shorter than those taken before.
        at = min(at, int(np.searchsorted(lengths, room, "right"))) - 1
        if at < 0:
            break
        longest = int(lengths[at])
        taken[longest] = min(int(counts[longest]), room // longest)
        room -= taken[longest] * longest
    if room:
        shortest = min(taken)
        left = counts[: room + shortest + 1].copy()
        for length, n in taken.items():
            left[length : length + 1] -= n
        lengths = np.flatnonzero(left)
        # With each document the longest other one that fits beside it.
        others = np.searchsorted(lengths, room + shortest - lengths, "right") - 1
        others -= (others == np.arange(len(lengths))) & (left[lengths] < 2)
        sums = np.where(others >= 0, lengths + lengths[others], 0) if len(lengths) else np.zeros(1, int)
        best = int(sums.argmax())
        if sums[best] > shortest:
            taken[shortest] -= 1
            for length in (int(lengths[best]), int(lengths[others[best]])):
                taken[length] = taken.get(length, 0) + 1
    return {length: n for length, n in taken.items() if n}


def plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where documents go: rows ``length, first, sequence, uses, offset``.

    From the ``first``-th document of a length on, ``uses`` of them go into
    each sequence from ``sequence`` on, starting there at ``offset``.  Rows are
    sorted; their number depends on the capacity, not on the counts.
    """
    counts, given, rows, sequence = counts.copy(), np.zeros_like(counts), [], 0
    while counts.any():
        taken, offset = filling(counts, capacity), 0
        times = min(int(counts[length]) // n for length, n in taken.items())
        for length, n in taken.items():
            rows.append((length, given[length], sequence, n, offset))
            offset += n * length
            given[length] += times * n
            counts[length] -= times * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` each one goes to.

    ``length`` must be from 1 to ``capacity``.  All other columns pass
    through, but for any of the two new names; equal rows are packed one by
    one.  An empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    # The number makes every row distinct, so hot lengths can be split evenly.
    numbered = written(pieces.withColumn("_number", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in numbered.groupBy("length").count().collect():
        counts[length] = n
    parts = int(-(-counts.sum() // PART_PIECES)) or 1
    dealt = numbered.withColumn("_part", F.pmod(F.xxhash64("_number"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "_part").count().select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("_number")
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(sizes, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))

    lengths, first, sequence, uses, offset = plan(counts, capacity).T
    # Lengths and ranks as one number that sorts like the plan.
    starts = (lengths << 48) + first

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[name].to_numpy() for name in ("length", "_rank"))
            at = np.searchsorted(starts, (length << 48) + rank, "right") - 1
            nth = rank - first[at]
            places = sequence[at] + nth // uses[at], offset[at] + nth % uses[at] * length
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), *map(pa.array, places)], [*columns, "sequence_id", "offset"])

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.select(*columns, "_rank").mapInArrow(place, schema)


def packed_whole_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per piece of a document: where it was cut, a CRC-32 of its ids,
    and its place in sequences of 4096."""
    pieces = tokenised_pieces(read(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
