"""Corpus statistics over the index tables: frequencies, postings and the
per-term and per-document reports derived from them.

All functions take index tables (``counts``, ``terms``, ``documents``,
``dictionary``, ``token_counts``) and return DataFrames; none collects
data to the driver.  Top-N reports use ``row_number`` over a global order,
which Spark plans as a bounded top-N (``TakeOrderedAndProject``) rather
than a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def term_frequency(counts: DataFrame) -> DataFrame:
    """``tf = n / L`` for every (document, term)."""
    return counts.select("doc_id", "term", (F.col("n") / F.col("length")).alias("tf"))


def document_frequency(terms: DataFrame) -> DataFrame:
    return terms.select("term", "df")


def collection_frequency(terms: DataFrame) -> DataFrame:
    return terms.select("term", "cf", "df")


def term_idf(terms: DataFrame) -> DataFrame:
    return terms.select("term", "df", "idf")


def inverted_index(counts: DataFrame) -> DataFrame:
    """Postings as ``(term, doc_id)`` rows."""
    return counts.select("term", "doc_id")


def posting_lists(counts: DataFrame) -> DataFrame:
    """One sorted ``doc_ids`` list per term.

    A list is as long as the term's df; this view is for export and lookup
    of a bounded set of terms, the row form stays the working format.
    """
    return counts.groupBy("term").agg(F.array_sort(F.collect_list("doc_id")).alias("doc_ids"))


def vocabulary(terms: DataFrame) -> DataFrame:
    return terms.select("term")


def ranked_top(df: DataFrame, n: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """First ``n`` rows by ``order`` with a 1-based rank column."""
    w = Window.orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)


def top_terms_by_df(terms: DataFrame, n_docs: Column, n: int = 100) -> DataFrame:
    top = ranked_top(terms, n, [F.col("df").desc(), F.col("term").asc()])
    return top.select("rank", "term", "df", (F.col("df") / n_docs).alias("share"))


def rare_terms(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Terms held by exactly one document, with that document and count."""
    single = terms.filter(F.col("df") == 1).select("term")
    return counts.join(single, "term", "left_semi").select("term", "doc_id", "n")


def stem_families(dictionary: DataFrame) -> DataFrame:
    fam = dictionary.groupBy("term").agg(
        F.array_sort(F.collect_set("token")).alias("tokens"), F.count(F.lit(1)).alias("variants")
    )
    return fam.filter(F.col("variants") >= 2)


def document_lengths(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "length")


def empty_documents(documents: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("size_bytes") == 0, F.lit("empty"))
        .when(F.col("tokens") == 0, F.lit("no_tokens"))
        .otherwise(F.lit("stop_words_only"))
    )
    return documents.filter(F.col("length") == 0).select("doc_id", "size_bytes", "tokens", reason.alias("reason"))


def document_length_histogram(documents: DataFrame) -> DataFrame:
    """Documents per power-of-two length bucket: 0 for empty, else
    ``floor(log2(L)) + 1`` (computed exactly from the bit length)."""
    bits = F.length(F.bin(F.col("length")))
    bucket = F.when(F.col("length") == 0, F.lit(0)).otherwise(bits).cast("int")
    return (
        documents.groupBy(bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
    )


def stop_word_share(documents: DataFrame) -> DataFrame:
    return documents.filter(F.col("tokens") > 0).select(
        "doc_id", "tokens", "stop_tokens", (F.col("stop_tokens") / F.col("tokens")).alias("share")
    )


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Documents whose raw bytes equal another document's.

    Grouping is by a content fingerprint (SHA-256 and length) so the bytes
    themselves are never shuffled; the aggregate is partial, so a large
    group of copies costs no more than a small one.
    """
    keyed = docs.select("doc_id", F.sha2(F.col("content"), 256).alias("_sha"), F.length("content").alias("_len"))
    groups = (
        keyed.groupBy("_sha", "_len")
        .agg(F.min("doc_id").alias("keeper"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )
    return keyed.join(groups, ["_sha", "_len"]).select("doc_id", "keeper", "copies")
