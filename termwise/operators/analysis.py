"""Text analysis as corpus-wide jobs.

Documents become token rows (``doc_id, pos, token``): maximal runs of
ASCII letters, digits and ``_`` in the raw bytes, lower-cased.  Stop words
are removed before stemming, keeping each surviving token's position in
the full token sequence.  Stemming is done once per distinct token (the
corpus dictionary) and joined back, instead of once per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.stemmer import stem_tokens
from termwise.functions.text import normalize_word, tokens_of_bytes, tokens_of_text
from termwise.operators.sizing import broadcast_if_small


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct normalised stop words ``(word)``: edge white space removed,
    lower-cased; the empty string is kept when listed."""
    return stop_words.select(normalize_word("word").alias("word")).filter(F.col("word").isNotNull()).distinct()


def _stop_side(stop_set: DataFrame) -> DataFrame:
    return broadcast_if_small(stop_set.select(F.col("word").alias("_stop")))


def document_tokens(docs: DataFrame, id_col: str = "doc_id", content_col: str = "content") -> DataFrame:
    """One row per token occurrence: ``(id, pos, token)``; ``pos`` 0-based.

    ``content`` may be binary (raw file bytes) or a string.
    """
    dtype = dict(docs.dtypes)[content_col]
    arr = tokens_of_bytes(content_col) if dtype == "binary" else tokens_of_text(content_col)
    return docs.select(id_col, F.posexplode(arr).alias("pos", "token"))


def drop_stop_words(tokens: DataFrame, stop_set: DataFrame) -> DataFrame:
    """Token rows whose token is not a stop word; positions are kept."""
    stop = _stop_side(stop_set)
    return tokens.join(stop, tokens["token"] == stop["_stop"], "left_anti")


def mark_stop_words(tokens: DataFrame, stop_set: DataFrame) -> DataFrame:
    """Token rows with an ``is_stop`` flag."""
    stop = _stop_side(stop_set)
    return tokens.join(stop, tokens["token"] == stop["_stop"], "left").select(
        *[tokens[c] for c in tokens.columns], stop["_stop"].isNotNull().alias("is_stop")
    )


def stem_dictionary(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """``(token, term)`` for the distinct values of ``token_col``.

    Materialise the result (write it or checkpoint it) before joining or
    filtering on ``term``.
    """
    distinct = tokens.select(F.col(token_col).alias("token")).filter(F.col("token").isNotNull()).distinct()
    return stem_tokens(distinct, "token", "term")


def identity_dictionary(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """``(token, term)`` with term equal to token, for indexes without stemming."""
    return (
        tokens.select(F.col(token_col).alias("token"))
        .filter(F.col("token").isNotNull())
        .distinct()
        .select("token", F.col("token").alias("term"))
    )


def occurrences_to_terms(kept: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace each surviving token by its term: ``(id, pos, term)``."""
    return kept.join(dictionary, "token").drop("token")


def cleaned_sequences(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document with its terms in position order (``[]`` when none)."""
    seqs = terms.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("pos", "term"))).alias("_seq"))
    return (
        docs.select(id_col)
        .join(seqs, id_col, "left")
        .select(id_col, F.coalesce(F.transform("_seq", lambda s: s["term"]), F.array().cast("array<string>")).alias("terms"))
    )
