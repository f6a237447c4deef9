"""Corpus and index jobs.

Each job takes the Spark session and the folder holding the input tables
and returns a DataFrame.  Jobs that need analysed text open the saved index
(built on first use, reused while the inputs and settings are unchanged)
instead of re-analysing the corpus.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from termwise.operators import analysis, stats, weighting
from termwise.operators.sizing import spread_by
from termwise.plans.index import AnalysisSettings, SavedIndex, open_index
from termwise.session import fresh_dir
from termwise.sources import corpus, tables

log = logging.getLogger(__name__)


def corpus_index(spark: SparkSession, tables_dir: str, stemming: bool = True, folder: str = corpus.DEFAULT_FOLDER) -> SavedIndex:
    """The saved index of the corpus folder in ``tables_dir``."""
    return open_index(
        spark,
        tables.corpus_files(spark, tables_dir),
        tables.stop_words(spark, tables_dir),
        AnalysisSettings(folder=folder, stemming=stemming),
    )


def _docs(spark: SparkSession, tables_dir: str, folder: str = corpus.DEFAULT_FOLDER) -> DataFrame:
    return corpus.scan_corpus(tables.corpus_files(spark, tables_dir), folder)


# --- sources -----------------------------------------------------------------


def corpus_scan(spark: SparkSession, tables_dir: str, folder: str = corpus.DEFAULT_FOLDER) -> DataFrame:
    """Documents of the corpus folder with their raw bytes."""
    return _docs(spark, tables_dir, folder)


def scan_quarantine(spark: SparkSession, tables_dir: str, folder: str = corpus.DEFAULT_FOLDER) -> DataFrame:
    """Files under the corpus folder that are not documents, with why."""
    return corpus.scan_quarantine(tables.corpus_files(spark, tables_dir), folder)


def stop_word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised stop set every analysis uses."""
    return analysis.stop_word_set(tables.stop_words(spark, tables_dir))


# --- analysis ----------------------------------------------------------------


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences ``(doc_id, pos, token)`` of every document."""
    return analysis.document_tokens(_docs(spark, tables_dir))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences that are not stop words, with original positions."""
    stop = analysis.stop_word_set(tables.stop_words(spark, tables_dir))
    return analysis.drop_stop_words(analysis.document_tokens(_docs(spark, tables_dir)), stop)


def stem_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus dictionary: each distinct surviving token and its stem."""
    return corpus_index(spark, tables_dir).dictionary


def _term_occurrences(spark: SparkSession, tables_dir: str, idx: SavedIndex) -> DataFrame:
    # Spread documents first: tokenizing multiplies rows, and per-document
    # regrouping (clean_documents) then finds its rows already in place.
    docs = spread_by(_docs(spark, tables_dir, idx.settings.folder), "doc_id")
    kept = analysis.drop_stop_words(analysis.document_tokens(docs), idx.stop_words)
    return analysis.occurrences_to_terms(kept, idx.dictionary)


def term_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per surviving term occurrence ``(doc_id, pos, term)``."""
    idx = corpus_index(spark, tables_dir)
    return _term_occurrences(spark, tables_dir, idx).select("doc_id", "pos", "term")


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its ordered stemmed terms (``[]`` when none)."""
    idx = corpus_index(spark, tables_dir)
    return analysis.cleaned_sequences(idx.documents, _term_occurrences(spark, tables_dir, idx))


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.document_lengths(corpus_index(spark, tables_dir).documents)


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_index(spark, tables_dir).stats


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.vocabulary(corpus_index(spark, tables_dir).terms)


# --- counts and weights --------------------------------------------------------


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_index(spark, tables_dir).counts.select("doc_id", "term", "n")


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.term_frequency(corpus_index(spark, tables_dir).counts)


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.document_frequency(corpus_index(spark, tables_dir).terms)


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.inverted_index(corpus_index(spark, tables_dir).counts)


def posting_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.posting_lists(corpus_index(spark, tables_dir).counts)


def collection_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.collection_frequency(corpus_index(spark, tables_dir).terms)


def term_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.term_idf(corpus_index(spark, tables_dir).terms)


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weights, recomputed from the counts with the index's N and df."""
    idx = corpus_index(spark, tables_dir)
    return weighting.tfidf(idx.counts, idx.n_docs(), idx.terms)


def build_index(spark: SparkSession, tables_dir: str, folder: str = corpus.DEFAULT_FOLDER) -> DataFrame:
    """Build (or reuse) the saved index; returns its weights table."""
    return corpus_index(spark, tables_dir, folder=folder).weights


def build_index_unstemmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index without stemming: terms are the surviving tokens."""
    return corpus_index(spark, tables_dir, stemming=False).weights


def document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weighting.sparse_vectors(corpus_index(spark, tables_dir).weights, "weight")


def document_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_index(spark, tables_dir).norms


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weighting.document_keywords(corpus_index(spark, tables_dir).weights)


# --- reports -----------------------------------------------------------------


def top_terms_by_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    idx = corpus_index(spark, tables_dir)
    return stats.top_terms_by_df(idx.terms, idx.n_docs())


def rare_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    idx = corpus_index(spark, tables_dir)
    return stats.rare_terms(idx.counts, idx.terms)


def stem_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.stem_families(corpus_index(spark, tables_dir).dictionary)


def empty_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.empty_documents(corpus_index(spark, tables_dir).documents)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.duplicate_documents(_docs(spark, tables_dir))


def document_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.document_length_histogram(corpus_index(spark, tables_dir).documents)


def stop_word_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.stop_word_share(corpus_index(spark, tables_dir).documents)


# --- export ------------------------------------------------------------------

VECTOR_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField(
            "vector",
            T.ArrayType(T.StructType([T.StructField("term", T.StringType()), T.StructField("weight", T.DoubleType())])),
        ),
    ]
)
COUNT_VECTOR_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField(
            "vector",
            T.ArrayType(T.StructType([T.StructField("term", T.StringType()), T.StructField("n", T.LongType())])),
        ),
    ]
)
TERMS_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.StringType()), T.StructField("terms", T.ArrayType(T.StringType()))]
)


def write_json_lines(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as JSON lines to the new folder ``path`` and return the
    rows read back with ``schema``.  Fails if ``path`` exists: exports go to
    a new folder each time rather than deleting an earlier one."""
    df.write.json(path)
    return df.sparkSession.read.schema(schema).json(path)


def export_index_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one JSON record per document with its term weights (and, in a
    sibling folder, its raw counts); returns the weight records as written."""
    idx = corpus_index(spark, tables_dir)
    target = fresh_dir(spark, "export-index")
    write_json_lines(weighting.sparse_vectors(idx.counts, "n"), f"{target}/counts", COUNT_VECTOR_SCHEMA)
    out = write_json_lines(weighting.sparse_vectors(idx.weights, "weight"), f"{target}/weights", VECTOR_SCHEMA)
    log.info("index exported to %s", target)
    return out


def export_corpus_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned corpus as JSON lines; returns the records written."""
    target = fresh_dir(spark, "export-corpus")
    out = write_json_lines(clean_documents(spark, tables_dir), target, TERMS_SCHEMA)
    log.info("cleaned corpus exported to %s", target)
    return out


# --- reference SQL --------------------------------------------------------------
# Plain SQL statements of what some of the jobs above return, over the input
# tables registered as views under their names; the tests compare each job
# with its statement.

CORPUS_SCAN_SQL = """
SELECT file_name AS doc_id, content, octet_length(content) AS size_bytes FROM corpus_files
WHERE path = 'corpus/' || file_name AND ends_with(file_name, '.txt') AND content IS NOT NULL
"""

SCAN_QUARANTINE_SQL = """
WITH under AS (SELECT * FROM corpus_files WHERE starts_with(path, 'corpus/')),
classified AS (
    SELECT path, file_name,
        CASE WHEN path <> 'corpus/' || file_name OR contains(file_name, '/') THEN 'subfolder'
             WHEN NOT ends_with(file_name, '.txt') THEN 'suffix'
             WHEN content IS NULL THEN 'unreadable' END AS reason
    FROM under)
SELECT * FROM classified WHERE reason IS NOT NULL
"""

STOP_WORD_LIST_SQL = r"""
SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word FROM stop_words
"""
