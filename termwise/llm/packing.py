"""Packing tokenised documents into training sequences of one length.

Documents are cut into pieces of at most the sequence length.  Pieces are
dealt to random groups, and every group packs its own by first-fit
decreasing: longest first, each into the first sequence with room.  A
tournament tree over the room left in each sequence finds that one in
logarithmic time.  Spark sorts the pieces and hands only their lengths to the
packing, so a Python worker holds the tree and never any tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.hashing import in_parts
from termwise.llm.steps import partitions_for, read, row_key

SEQUENCE_LENGTH = 2048
END_OF_TEXT = 1
GROUP_DOCUMENTS = 20_000
# Text encoded at a time.
BATCH_BYTES = 2 << 20

PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"

# How this byte-level vocabulary splits text before merging, and its one
# special token, which texts may spell out.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPECIAL = "<|endoftext|>"


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file: base64 token and id per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_SPECIAL: len(ranks)})


class Tournament:
    """The room left in each sequence, under a tree of maxima.

    ``place`` takes the leftmost sequence with enough room; there is always
    one, as the tree doubles when none is left.
    """

    def __init__(self, capacity: int):
        self.capacity, self.leaves, self.room = capacity, 1, [capacity, capacity]

    def _grow(self) -> None:
        n, room = self.leaves, [0] * (4 * self.leaves)
        room[2 * n : 3 * n] = self.room[n:]
        room[3 * n :] = [self.capacity] * n
        for i in range(2 * n - 1, 0, -1):
            room[i] = max(room[2 * i], room[2 * i + 1])
        self.leaves, self.room = 2 * n, room

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece and the offset at which it starts there."""
        if self.room[1] < length:
            self._grow()
        room, i = self.room, 1
        while i < self.leaves:
            i *= 2
            if room[i] < length:
                i += 1
        sequence, offset = i - self.leaves, self.capacity - room[i]
        room[i] -= length
        while i > 1:
            i //= 2
            most = max(room[2 * i], room[2 * i + 1])
            if room[i] == most:
                break
            room[i] = most
        return sequence, offset


def tokenised_pieces(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every document's ids, then the end-of-text id, cut every ``length``.

    ``ids`` holds a piece's token ids as unsigned little-endian 32-bit
    integers.  Null and empty texts are one piece with the end id alone.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer)
        for batch in (part for whole in batches for part in in_parts(whole, "text", BATCH_BYTES)):
            rows: list[list] = [[], [], [], [], []]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4").tobytes() + end
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start : 4 * (start + length)]
                    for column, value in zip(rows, (doc_id, start, len(piece) // 4, total, piece), strict=True):
                        column.append(value)
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds, strict=True)], ["doc_id", "start", "length", "doc_tokens", "ids"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE)


def pack(pieces: DataFrame, groups: int, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` each one goes to.

    Pieces are dealt to ``groups`` at random, by a hash of what they are, so
    a repeated run gives the same sequences.
    """

    def first_fit(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        group, tree = None, None
        for dealt, lengths in batches:
            sequences, offsets = np.empty(len(dealt), np.int64), np.empty(len(dealt), np.int64)
            for i, (g, n) in enumerate(zip(dealt, lengths, strict=True)):
                if g != group:
                    group, tree = g, Tournament(length)
                sequence, offsets[i] = tree.place(n)
                sequences[i] = sequence * groups + g
            yield pd.DataFrame({"sequence_id": sequences, "offset": offsets})

    # Where a piece goes depends on those before it, so Spark must keep their order.
    place = F.pandas_udf(first_fit, "sequence_id long, offset long").asNondeterministic()
    dealt = pieces.withColumn("pack_group", F.pmod(row_key("doc_id", "start", "ids"), F.lit(groups)).cast("long"))
    return (
        dealt.repartition(partitions_for(pieces), "pack_group")
        .sortWithinPartitions("pack_group", F.desc("length"), "doc_id", "start")
        .withColumn("place", place("pack_group", "length"))
        .select(*pieces.columns, "place.sequence_id", "place.offset")
    )


def packed_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """All documents packed, in one group per ``GROUP_DOCUMENTS``."""
    groups = max(1, -(-documents.count() // GROUP_DOCUMENTS))
    return pack(tokenised_pieces(documents, tokenizer), groups)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per piece of a document: where it was cut, a CRC-32 of its
    ids, and its place in the packed sequences."""
    packed = packed_documents(read(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
