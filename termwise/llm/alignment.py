"""Aligning the tokens that two tokenizers cut the same text into.

Both kinds of token end at byte offsets that only grow.  Merging the two lists
of ends finds where both tokenizers cut: there a group of tokens on one side
stands for a group on the other.  The merge is divided by the merge-path
method.  Binary searches along diagonals split the ends of a batch of texts
into pieces of equal work that need nothing of each other, however long or
short the single texts are.  Every piece reports the ends it has on both
sides, and pairs that a border parts are joined afterwards.

How often two ids end together in the corpus tells which ids correspond.
Their number is bounded by the vocabularies: of two tokens that end together
the shorter one's bytes end the longer one, so there are at most about as many
pairs as bytes in all entries, some hundred thousand.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termwise.llm.hashing import in_parts
from termwise.llm.remembered import Remembered
from termwise.llm.steps import read, written

# Words whose ids are kept; with both kinds of ids each takes about 600 bytes.
# A batch of texts has some 50,000, and those that recur most are in every one.
KEPT_WORDS = 150_000

# Ends that one piece merges.
PIECE_ENDS = 1 << 16
_BATCH_BYTES = 2 << 20

ALIGNMENT = "doc_id long, n_a long, n_b long, n_groups long, links binary, groups string"


def byte_level_entries(path: str) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary.

    Such a file spells printable Latin-1 bytes as themselves, and the others,
    in order, as the characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    spelled = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    tokenizer = Tokenizer.from_file(path)
    return [bytes(spelled.get(c, 0) for c in tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]


def piece_entries(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a piece vocabulary with byte fallback."""
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


class TokenizerPair:
    """The ids of both tokenizers for a space and a text.

    Neither tokenizer joins a space to what stands before it, so text is
    encoded from one space to the next, and what recurs only once.
    """

    def __init__(self, byte_level: str, pieces: str):
        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        self.a_bytes, self.b_bytes = byte_level_entries(byte_level), piece_entries(self.b)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in entries], np.int64) for entries in (self.a_bytes, self.b_bytes))
        self.parts = Remembered(self.exactly, KEPT_WORDS)

    def exactly(self, spaced: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        """Both lists of ids for texts that start with a space; None where
        either one's bytes differ from the text."""
        in_a = self.a.encode_batch_fast(spaced, add_special_tokens=False)
        in_b = self.b.encode([text[1:] for text in spaced], num_threads=1)
        for text, a, b in zip(spaced, in_a, in_b, strict=True):
            whole = b"".join(map(self.b_bytes.__getitem__, b)) == b"".join(map(self.a_bytes.__getitem__, a.ids)) == text.encode()
            yield (array("i", a.ids).tobytes(), array("i", b).tobytes()) if whole else None

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes]]:
        """Both lists of ids per text; empty where it does not come back whole."""
        encoded = self.parts.encoded([re.split(r"(?<=\S)(?= )", f" {text}") if text else [] for text in texts])
        for text, parts in zip(texts, encoded, strict=True):
            if None in parts:
                yield next(self.exactly([f" {text}"])) or (b"", b"")
            else:
                yield b"".join([a for a, _ in parts]), b"".join([b for _, b in parts])


@functools.cache
def tokenizer_pair(byte_level: str, pieces: str) -> TokenizerPair:
    # A Spark task has one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenizerPair(byte_level, pieces)


def merge_borders(a: np.ndarray, b: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """How much of ``a`` and of ``b`` comes before each border between pieces
    of ``most`` values of their merge; of equal values that of ``a`` is first."""
    diagonals = np.append(np.arange(0, len(a) + len(b), most), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (todo := low < high).any():
        middle = (low + high) // 2
        earlier = np.zeros(len(diagonals), bool)
        earlier[todo] = a[middle[todo]] <= b[(diagonals - middle - 1)[todo]]
        low, high = np.where(earlier, middle + 1, low), np.where(todo & ~earlier, middle, high)
    return low, diagonals - low


def common_ends(a: np.ndarray, b: np.ndarray, most: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both have; each one
    grows strictly."""
    in_a, in_b = [], []
    i, j = merge_borders(a, b, most)
    for i0, i1, j0, j1 in zip(i[:-1], i[1:], j[:-1], j[1:], strict=True):
        left, right = a[i0:i1], b[j0:j1]
        place = np.searchsorted(right, left)
        both = np.flatnonzero(place < len(right))
        both = both[right[place[both]] == left[both]]
        in_a.append(i0 + both)
        in_b.append(j0 + place[both])
        # The border may stand between two equal ends; no other pair has them.
        if i1 and j1 < len(b) and a[i1 - 1] == b[j1]:
            in_a.append(np.array([i1 - 1]))
            in_b.append(np.array([j1]))
    return tuple(np.concatenate([np.empty(0, np.int64), *x]) for x in (in_a, in_b))


class Aligned:
    """The tokens of a batch of texts, and where both kinds of them end."""

    def __init__(self, texts: pa.Array, pair: TokenizerPair):
        ids = list(pair.encode(texts.to_pylist()))
        self.a, self.b = (np.frombuffer(b"".join(side), np.int32) for side in zip(*ids, strict=True))
        # Tokens before the end of each text.
        self.text_a, self.text_b = (np.cumsum([len(x) // 4 for x in side]) for side in zip(*ids, strict=True))
        self.last_a, self.last_b = common_ends(np.cumsum(pair.a_sizes[self.a]), np.cumsum(pair.b_sizes[self.b]))
        # Links before the end of each text; its last one is where it ends.
        self.text_links = np.searchsorted(self.last_a, self.text_a)
        self.pairs = self.a[self.last_a].astype(np.int64) << 32 | self.b[self.last_b]

    def groups(self, digits_a: np.ndarray, digits_b: np.ndarray) -> Iterator[str]:
        """Per text the groups of ids that stand for each other."""
        a, b = self.last_a + 1, self.last_b + 1
        sizes_a, sizes_b = np.diff(a, prepend=0), np.diff(b, prepend=0)
        # A group's tokens of one kind, then those of the other.
        place_a = np.arange(len(self.a)) + np.repeat(b - sizes_b, sizes_a)
        place_b = np.arange(len(self.b)) + np.repeat(a, sizes_b)
        letters = np.zeros((len(self.a) + len(self.b), digits_a.shape[1] + 1), np.uint8)
        for place, ids, digits, last, sign in ((place_a, self.a, digits_a, self.last_a, "|"), (place_b, self.b, digits_b, self.last_b, ";")):
            letters[place, :-1] = digits[ids]
            letters[place, -1] = ord(",")
            letters[place[last], -1] = ord(sign)
        used = letters != 0
        ends = np.append(0, np.cumsum(used.sum(1)))[self.text_a + self.text_b]
        joined = letters[used].tobytes().decode("ascii")
        for start, end in zip([0, *ends[:-1]], ends, strict=True):
            yield joined[start : max(start, end - 1)]


def _digits(count: int, width: int) -> np.ndarray:
    """The decimal digits of the numbers below ``count``, zeros behind them."""
    return np.array([str(i) for i in range(count)], f"S{width}").view(np.uint8).reshape(count, width)


def alignments(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``ALIGNMENT`` rows: how the tokens of each document's text correspond.

    ``byte_level`` and ``pieces`` are the files of a byte-level tokenizer and
    of a piece model; both encode a space and the text.  ``groups`` lists, as
    ``a,a|b;a|b,b``, the ids between offsets where both end.  The last ids of
    each group are linked: ``links`` has them as 64-bit integers, the first
    one times 2 ** 32 plus the second.

    Null and empty texts, and those that a tokenizer changes, have no tokens:
    zeros, no links and an empty string.  Every row is treated by itself, also
    where ids are null or repeated.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level, pieces)
        sizes = len(pair.a_bytes), len(pair.b_bytes)
        digits = [_digits(n, len(str(max(sizes)))) for n in sizes]
        for batch in (part for whole in batches for part in in_parts(whole, "text", _BATCH_BYTES)):
            found = Aligned(batch["text"], pair)
            counts = [pa.array(np.diff(ends, prepend=0)) for ends in (found.text_a, found.text_b, found.text_links)]
            links = [part.tobytes() for part in np.split(found.pairs, found.text_links[:-1])]
            columns = [batch["doc_id"], *counts, pa.array(links, pa.binary()), pa.array(list(found.groups(*digits)), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in ALIGNMENT.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNMENT)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, n``: how often the corpus links the same two ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, "links", _BATCH_BYTES)):
            counted = np.unique(np.frombuffer(b"".join(batch["links"].to_pylist()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, counted)], ["link", "n"])

    return aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Rows of ``alignments`` with ``count_sum`` and ``n_best`` for ``links``.

    ``count_sum`` adds up how often the corpus has each of a row's links;
    ``n_best`` says how many of them lead to the id that their second one is
    linked with most often, ties included.  ``aligned`` is read twice, so it
    should be a written table.
    """
    counts = link_counts(aligned).orderBy("link").toPandas()
    known, often = (counts[c].to_numpy(np.int64) for c in ("link", "n"))
    second = known & 0xFFFFFFFF
    most = np.zeros(second.max(initial=0) + 1, np.int64)
    np.maximum.at(most, second, often)
    best = often == most[second]
    columns = [c for c in aligned.columns if c != "links"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, "links", _BATCH_BYTES)):
            links = batch["links"].to_pylist()
            place = np.searchsorted(known, np.frombuffer(b"".join(links), np.int64))
            ends = np.cumsum([len(x) // 8 for x in links])
            sums = [pa.array(np.diff(np.append(0, np.cumsum(x[place]))[ends], prepend=0)) for x in (best, often)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), *sums], [*columns, "n_best", "count_sum"])

    schema = StructType([*aligned.select(*columns).schema, StructField("n_best", LongType()), StructField("count_sum", LongType())])
    return aligned.mapInArrow(add, schema)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer correspond in
    every document; the groups as a SHA-256."""
    folder = os.environ["TOKENIZER_DIR"]
    rows = alignments(read(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(written(rows.withColumn("groups_sha256", digest).drop("groups"), "alignments")).withColumn("n_links", F.col("n_groups"))
