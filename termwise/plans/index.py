"""The saved index: build it once, read it from every query.

``build_index`` scans the corpus folder once and writes these tables under
one build folder:

``stop_words``     the normalised stop set the corpus was analysed with
``token_counts``   ``(doc_id, token, is_stop, n, size_bytes)``: raw token counts
                   per document; an empty document keeps one row with a NULL
                   token and ``n = 0`` so that it still counts in ``N``
``documents``      ``(doc_id, size_bytes, tokens, stop_tokens, length)``
``dictionary``     ``(token, term)`` for every distinct surviving token
``counts``         ``(doc_id, term, n, length)``
``quarantine``     listed files under the folder that are not documents, with why
``terms``          ``(term, df, cf, idf, n_docs)`` with ``idf = log10(1 + N / df)``
``weights``        ``(doc_id, term, n, weight)``, ``weight = n / length * idf``
``norms``          ``(doc_id, norm)``: Euclidean length of each TF-IDF vector
``stats``          one row of corpus totals
``settings``       folder, stemming flag, stemmer name and input files; written
                   last, so its presence marks a complete build

Each table is written and read back before the next is derived from it:
that cuts the lineage (a lost executor only recomputes from the last
written table) and gives the planner real sizes for its join choices.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termwise.functions.text import bytes_as_text, words_of_text
from termwise.operators.analysis import (
    identity_dictionary,
    mark_stop_words,
    stem_dictionary,
    stop_word_set,
)
from termwise.operators.sizing import spread_by
from termwise.session import work_dir
from termwise.sources.corpus import DEFAULT_FOLDER, normalize_folder, require_folder, scan_corpus, scan_quarantine
from termwise.sources.tables import input_versions

STEMMER_NAME = "english-snowball-porter2"
# Layout version of a build folder; part of the reuse key, so builds written
# by an older layout are never mistaken for current ones.
INDEX_FORMAT = 3
INDEX_TABLES = (
    "stop_words",
    "token_counts",
    "documents",
    "dictionary",
    "counts",
    "terms",
    "weights",
    "norms",
    "stats",
)


@dataclass(frozen=True)
class AnalysisSettings:
    """How text is analysed; saved with the index and reused for queries."""

    folder: str = DEFAULT_FOLDER
    stemming: bool = True

    @property
    def stemmer(self) -> str:
        return STEMMER_NAME if self.stemming else "none"

    def to_json(self) -> dict:
        return {"folder": normalize_folder(self.folder), "stemming": self.stemming, "stemmer": self.stemmer}


@dataclass
class SavedIndex:
    """Handle on a complete index build folder."""

    spark: SparkSession
    location: str
    settings: AnalysisSettings
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.location}/{name}")
        return self._cache[name]

    @property
    def documents(self) -> DataFrame:
        return self.table("documents")

    @property
    def dictionary(self) -> DataFrame:
        return self.table("dictionary")

    @property
    def counts(self) -> DataFrame:
        return self.table("counts")

    @property
    def terms(self) -> DataFrame:
        return self.table("terms")

    @property
    def weights(self) -> DataFrame:
        return self.table("weights")

    @property
    def norms(self) -> DataFrame:
        return self.table("norms")

    @property
    def stats(self) -> DataFrame:
        return self.table("stats")

    @property
    def stop_words(self) -> DataFrame:
        return self.table("stop_words")

    @property
    def token_counts(self) -> DataFrame:
        return self.table("token_counts")

    def n_docs(self):
        """``N`` as a scalar-subquery column."""
        return self.documents.agg(F.count(F.lit(1))).scalar()


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def token_count_rows(docs: DataFrame, stop_set: DataFrame) -> DataFrame:
    """Raw per-document token counts with a stop-word flag.

    Documents are hash-partitioned by ``doc_id`` once (moving raw bytes is
    cheaper than moving token rows), so the per-document counting that
    follows needs no further shuffle.
    """
    spread = spread_by(docs, "doc_id")
    words = spread.select("doc_id", "size_bytes", F.explode_outer(words_of_text(bytes_as_text("content"))).alias("word"))
    # Counted first, so stop words are looked up once per distinct token.
    counts = words.groupBy("doc_id", F.lower("word").alias("token")).agg(
        F.count("word").alias("n"), F.max("size_bytes").alias("size_bytes")
    )
    return mark_stop_words(counts, stop_set).select("doc_id", "token", "is_stop", "n", "size_bytes")


def documents_table(token_counts: DataFrame) -> DataFrame:
    """Per-document sizes: bytes, tokens, stop tokens and length ``L``."""
    return token_counts.groupBy("doc_id").agg(
        F.max("size_bytes").alias("size_bytes"),
        F.sum("n").cast("bigint").alias("tokens"),
        F.sum(F.when(F.col("is_stop"), F.col("n")).otherwise(0)).cast("bigint").alias("stop_tokens"),
        F.sum(F.when(~F.col("is_stop"), F.col("n")).otherwise(0)).cast("bigint").alias("length"),
    )


def kept_token_counts(token_counts: DataFrame) -> DataFrame:
    return token_counts.filter(~F.col("is_stop") & F.col("token").isNotNull()).select("doc_id", "token", "n")


def term_counts_table(kept: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(doc_id, term, n, length)``: tokens merged by stem, per document.

    One shuffle by ``doc_id`` serves both the per-(document, term) sum and
    the per-document length.
    """
    by_doc = spread_by(kept.join(dictionary, "token"), "doc_id")
    counts = by_doc.groupBy("doc_id", "term").agg(F.sum("n").cast("bigint").alias("n"))
    return counts.withColumn("length", F.sum("n").over(Window.partitionBy("doc_id")).cast("bigint"))


def terms_table(counts: DataFrame, n_docs) -> DataFrame:
    """``(term, df, cf, idf, n_docs)``; ``n_docs`` is a column holding ``N``."""
    agg = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("n").cast("bigint").alias("cf"))
    return with_idf(agg, n_docs)


def with_idf(terms: DataFrame, n_docs) -> DataFrame:
    """Add ``idf`` and ``N`` (as ``n_docs``) to a ``(term, df, ...)`` table."""
    return terms.withColumn("idf", F.log10(F.lit(1.0) + n_docs / F.col("df"))).withColumn(
        "n_docs", n_docs.cast("bigint")
    )


def weights_table(counts: DataFrame, terms: DataFrame) -> DataFrame:
    joined = counts.join(terms.select("term", "idf"), "term")
    return joined.select(
        "doc_id", "term", "n", (F.col("n") / F.col("length") * F.col("idf")).alias("weight")
    )


def norms_table(weights: DataFrame) -> DataFrame:
    return weights.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))


def stats_table(documents: DataFrame, terms: DataFrame, dictionary: DataFrame) -> DataFrame:
    doc_totals = documents.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("length") > 0, 1)).alias("documents_with_terms"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_terms"),
    )
    return doc_totals.select(
        "*",
        terms.agg(F.count(F.lit(1))).scalar().alias("vocabulary_size"),
        dictionary.agg(F.count(F.lit(1))).scalar().alias("distinct_tokens"),
    )


def build_index(
    spark: SparkSession,
    corpus_files: DataFrame,
    stop_words: DataFrame,
    location: str,
    settings: AnalysisSettings = AnalysisSettings(),
    sources: list[str] | None = None,
) -> SavedIndex:
    """Scan, analyse, count and weight the corpus; write the index tables
    under ``location`` (which must not exist yet)."""
    folder = normalize_folder(settings.folder)
    require_folder(corpus_files, folder)
    docs = scan_corpus(corpus_files, folder, check_folder=False)
    _write(scan_quarantine(corpus_files, folder), f"{location}/quarantine")

    stop = _write(stop_word_set(stop_words), f"{location}/stop_words")
    token_counts = _write(token_count_rows(docs, stop), f"{location}/token_counts")
    documents = _write(documents_table(token_counts), f"{location}/documents")
    kept = kept_token_counts(token_counts)
    make_dict = stem_dictionary if settings.stemming else identity_dictionary
    dictionary = _write(make_dict(kept), f"{location}/dictionary")
    counts = _write(term_counts_table(kept, dictionary), f"{location}/counts")
    n_docs = documents.agg(F.count(F.lit(1))).scalar()
    terms = _write(terms_table(counts, n_docs), f"{location}/terms")
    weights = _write(weights_table(counts, terms), f"{location}/weights")
    _write(norms_table(weights), f"{location}/norms")
    _write(stats_table(documents, terms, dictionary), f"{location}/stats")
    meta = dict(settings.to_json(), sources=sorted(sources or []), build=location.rsplit("/", 1)[-1])
    write_settings(spark, location, meta)
    return SavedIndex(spark, location, settings)


def _digest(parts: list[str]) -> str:
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:16]


def find_index(spark: SparkSession, base: str) -> SavedIndex | None:
    """The newest complete build under ``base``, or None."""
    try:
        rows = (
            spark.read.text(f"{base}/*/settings")
            .select(F.col("value"), F.col("_metadata.file_path").alias("file"))
            .collect()
        )
    except AnalysisException:
        return None
    if not rows:
        return None
    best = max(rows, key=lambda r: r["file"])
    meta = json.loads(best["value"])
    location = best["file"].rsplit("/settings/", 1)[0]
    return SavedIndex(spark, location, AnalysisSettings(meta["folder"], meta["stemming"]))


def reuse_or_build(spark: SparkSession, key_parts: list[str], build) -> SavedIndex:
    """Return the complete saved build for ``key_parts``, or call
    ``build(location)`` to write a new one.

    Builds live under the shared work folder, keyed by their inputs and
    settings; each build writes into a folder of its own and is only used
    once its settings marker exists.
    """
    base = f"{work_dir(spark)}/termwise-index/{_digest([f'format={INDEX_FORMAT}', *key_parts])}"
    found = find_index(spark, base)
    if found is not None:
        return found
    stamp = spark.range(1).select(F.date_format(F.current_timestamp(), "yyyyMMddHHmmssSSS")).first()[0]
    return build(f"{base}/build-{stamp}-{uuid.uuid4().hex[:8]}")


def write_settings(spark: SparkSession, location: str, meta: dict) -> None:
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "settings string").coalesce(1).write.mode(
        "errorifexists"
    ).text(f"{location}/settings")


def open_index(
    spark: SparkSession,
    corpus_files: DataFrame,
    stop_words: DataFrame,
    settings: AnalysisSettings = AnalysisSettings(),
) -> SavedIndex:
    """Reuse the saved index of these inputs and settings, or build it."""
    sources = input_versions(corpus_files) + input_versions(stop_words)
    key = sources + [json.dumps(settings.to_json(), sort_keys=True)]
    return reuse_or_build(
        spark, key, lambda location: build_index(spark, corpus_files, stop_words, location, settings, sources)
    )


def load_index(spark: SparkSession, location: str) -> SavedIndex:
    """Open a build folder written by :func:`build_index`."""
    meta = json.loads(spark.read.text(f"{location}/settings").first()[0])
    return SavedIndex(spark, location.rstrip("/"), AnalysisSettings(meta["folder"], meta["stemming"]))
