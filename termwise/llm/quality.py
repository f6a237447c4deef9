"""A quality classifier trained by co-training.

Two classifiers look at different sides of a document: one at its words, the
other at its metadata and layout.  Over several rounds each labels the
unlabelled documents that it is most sure of, and the other learns from
them.  Their scores are calibrated on documents that neither was trained on
and combined into one probability.  This is done for good quality and for
clean language; a document is worth keeping if it has both.

Training takes a bounded sample of rows; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.hashing import SPACES, in_parts, word_hashes
from termwise.llm.steps import read

# Rows used for training, at most.
LABELLED = 8000
UNLABELLED = 4000
ROUNDS = 3
SURE = 0.98
KEEP_FROM = 0.5
# Text whose features are held at a time; they take several times its size.
BATCH_BYTES = 2 << 20

# How many standard errors apart a feature's shares in the two classes must be.
_TELLING = 4.0
_BITS = 20
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_CLASSES = {
    "upper": np.arange(0x41, 0x5B),
    "digit": np.arange(0x30, 0x3A),
    "space": np.flatnonzero(SPACES),
    "line": np.array([0x0A]),
    "symbol": np.flatnonzero(~_LETTERS & ~SPACES),
}


def _numbered(hashes: np.ndarray) -> np.ndarray:
    return np.unique(hashes >> np.uint64(64 - _BITS)).astype(np.int32)


def content_features(text: str | None) -> np.ndarray:
    """Which words and which runs of symbols a text has, as numbers."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    return _numbered(np.concatenate([word_hashes(data, ~_LETTERS), word_hashes(data, _LETTERS | SPACES)]))


def metadata_features(text: str | None, lang: str | None, source: str | None) -> np.ndarray:
    """Language, source, and what a text looks like without reading it:
    length, shares of kinds of characters, length and variety of words."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    counts, size = np.bincount(data, minlength=256), max(1, len(data))
    words = word_hashes(data)
    values = {f"{name}:{round(30 * np.sqrt(counts[which].sum() / size))}" for name, which in _CLASSES.items()}
    values |= {f"size:{size.bit_length()}", f"word:{round(2 * size / max(1, len(words)))}"}
    values |= {f"variety:{round(10 * len(np.unique(words)) / max(1, len(words)))}", f"lang:{lang}", f"source:{source}"}
    return _numbered(word_hashes(np.frombuffer("\n".join(sorted(values)).encode(), np.uint8), SPACES))


@dataclass
class Rows:
    """Sets of feature numbers, one after the other."""

    features: list[np.ndarray]

    def __post_init__(self) -> None:
        self.sizes = np.array([len(f) for f in self.features], np.int64)
        self.flat = np.concatenate([*self.features, np.empty(0, np.int32)]).astype(np.int64)
        self.owner = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.owner, weights[self.flat], len(self.sizes)) + bias


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit(rows: Rows, good: np.ndarray, steps: int = 100, rate: float = 0.3, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression over sets of features, with AdaGrad steps.

    Both classes weigh alike.  Only features that clearly tell the classes
    apart take part, so chance words of long texts don't add up.
    """
    n, sizes = 1 << _BITS, (max(1, good.sum()), max(1, (~good).sum()))
    counts = [np.bincount(rows.flat[which[rows.owner]], minlength=n) for which in (good, ~good)]
    overall = (counts[0] + counts[1]) / len(good)
    error = np.sqrt(overall * (1 - overall) * (1 / sizes[0] + 1 / sizes[1])) + 1e-12
    telling = (np.abs(counts[0] / sizes[0] - counts[1] / sizes[1]) > _TELLING * error) & (counts[0] + counts[1] >= 5)
    chosen = np.flatnonzero(telling)
    used = telling[rows.flat]
    flat, owner = np.searchsorted(chosen, rows.flat[used]), rows.owner[used]
    share = np.where(good, 0.5 / sizes[0], 0.5 / sizes[1])
    weights, squares = np.zeros(len(chosen) + 1), np.full(len(chosen) + 1, 1e-8)
    for _ in range(steps):
        off = (_probability(np.bincount(owner, weights[flat], len(good)) + weights[-1]) - good) * share
        slope = np.append(np.bincount(flat, off[owner], len(chosen)), off.sum()) + decay * weights
        squares += slope**2
        weights -= rate * slope / np.sqrt(squares)
    out = np.zeros(n)
    out[chosen] = weights[:-1]
    return out, float(weights[-1])


def _combined(scores: np.ndarray, good: np.ndarray, steps: int = 500) -> np.ndarray:
    """Slopes and offset that turn the two scores into one log-odds."""
    x = np.column_stack([scores, np.ones(len(scores))])
    scale = np.abs(x).mean(0) + 1e-9
    w = np.zeros(3)
    for _ in range(steps):
        error = _probability(x / scale @ w) - good
        w -= 1.0 * (x / scale).T @ error / len(good) + 1e-4 * w
    return w / scale


@dataclass
class Model:
    weights: list[np.ndarray]
    biases: list[float]
    combination: np.ndarray

    def probability(self, views: list[Rows]) -> np.ndarray:
        scores = [v.scores(w, b) for v, w, b in zip(views, self.weights, self.biases, strict=True)]
        return _probability(np.column_stack([*scores, np.ones(len(scores[0]))]) @ self.combination)


def co_train(views: list[list[np.ndarray]], good: np.ndarray, pool: list[list[np.ndarray]], rounds: int = ROUNDS) -> Model:
    """Train on labelled rows (``views`` and whether each is ``good``) and an
    unlabelled ``pool``.  A fifth of the labelled rows only calibrates."""
    held = np.arange(len(good)) % 5 == 0
    train = [[f for f, h in zip(view, held, strict=True) if not h] for view in views]
    taught: list[dict[int, bool]] = [{}, {}]
    unlabelled = [Rows(view) for view in pool]
    models: list[tuple[np.ndarray, float]] = []
    for turn in range(rounds):
        models = [
            fit(Rows(train[v] + [pool[v][i] for i in taught[v]]), np.concatenate([good[~held], np.array([*taught[v].values()], bool)]))
            for v in (0, 1)
        ]
        if turn + 1 < rounds:
            for v in (0, 1):
                sure = _probability(unlabelled[v].scores(*models[v]))
                taught[1 - v].update({int(i): bool(sure[i] > 0.5) for i in np.flatnonzero(np.abs(sure - 0.5) > SURE - 0.5)})
    scores = [Rows([f for f, h in zip(view, held, strict=True) if h]).scores(*m) for view, m in zip(views, models, strict=True)]
    return Model([m[0].astype(np.float32) for m in models], [m[1] for m in models], _combined(np.column_stack(scores), good[held]))


def _views(batch: pa.RecordBatch) -> list[list[np.ndarray]]:
    texts = batch["text"].to_pylist()
    others = zip(texts, batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)
    return [[content_features(t) for t in texts], [metadata_features(*row) for row in others]]


def train(documents: DataFrame, labels: DataFrame) -> list[Model]:
    """A model for each label that the sample has both values of: good
    quality (1), and not toxic (0).  Labels may lack either value."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = pa.list_(pa.int32())
            views = [pa.array(view, kind) for view in _views(batch)]
            yield pa.RecordBatch.from_arrays([batch["fine"], batch["clean"], *views], ["fine", "clean", "content", "metadata"])

    order = F.xxhash64("doc_id")
    known = (
        labels.filter("doc_id IS NOT NULL")
        .select("doc_id", (F.col("quality") == 1).alias("fine"), (F.col("toxic") == 0).alias("clean"))
        .orderBy(order, "fine", "clean")
        .limit(LABELLED)
    )
    others = documents.select("doc_id").filter("doc_id IS NOT NULL").orderBy(order).limit(UNLABELLED).join(known, "doc_id", "left_anti")
    # At most LABELLED + UNLABELLED ids.
    chosen = F.broadcast(known.unionByName(others, allowMissingColumns=True))
    texts = documents.select("doc_id", "text", "lang", "source").join(chosen, "doc_id")
    rows = texts.mapInArrow(describe, "fine boolean, clean boolean, content array<int>, metadata array<int>").toArrow()
    views = [[np.asarray(f.values, np.int32) for f in rows[c]] for c in ("content", "metadata")]
    part = lambda which: [[f for f, w in zip(view, which, strict=True) if w] for view in views]
    models = []
    for label in ("fine", "clean"):
        known_rows = np.array([v is not None for v in rows[label].to_pylist()], bool)
        good = np.array([v for v in rows[label].to_pylist() if v is not None], bool)
        if good.any() and not good.all():
            models.append(co_train(part(known_rows), good, part(~known_rows)))
    return models


def scored(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``keep_probability``: how likely each one is both of
    good quality and clean.  A label without examples of both values has no
    say."""
    name = "keep_probability"
    models = documents.sparkSession.sparkContext.broadcast(train(documents, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, "text", BATCH_BYTES)):
            views = [Rows(view) for view in _views(batch)]
            found = np.ones(len(batch))
            for model in models.value:
                found *= model.probability(views)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, name])

    documents = documents.drop(name)
    return documents.mapInArrow(score, T.StructType([*documents.schema, T.StructField(name, T.DoubleType())]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being worth keeping, and the decision."""
    documents = read(spark, tables_dir, "documents")
    found = scored(documents.select("doc_id", "text", "lang", "source"), read(spark, tables_dir, "labels"))
    return found.select("doc_id", "keep_probability", (F.col("keep_probability") >= KEEP_FROM).alias("keep"))
