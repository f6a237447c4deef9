"""Batch keyword retrieval over a saved index.

A whole table of queries is answered in one plan.  Queries are analysed
like documents (same tokenizer, stop set and stemmer).  Work is keyed by
query, not by request: the batch jobs score each distinct analysed query
(texts differing only in case or spacing share one), and results fan back
out to every request with a join, so a text asked by a third of all
requests costs no more than any other.

The best documents are found by scoring queries against blocks of documents
(:mod:`termwise.operators.blocks`), which return only their own best.  Jobs
that return every score do the same, with no end to the lists.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise.functions.text import tokens_of_text
from termwise.operators.analysis import drop_stop_words, identity_dictionary, stem_dictionary
from termwise.operators.blocks import best_documents, document_counts
from termwise.operators.sizing import broadcast_if_small, is_small, spread_by
from termwise.session import materialize

# Score precision at which two scores count as tied (then doc_id decides).
TIE_DECIMALS = 9
DEFAULT_K = 5


def query_tokens(queries: DataFrame, key: str = "qkey", text: str = "text") -> DataFrame:
    """``(key, pos, token)`` for every token of every query text."""
    return queries.select(key, F.posexplode(tokens_of_text(text)).alias("pos", "token"))


def query_term_counts(
    queries: DataFrame, stop_set: DataFrame, stemming: bool = True, key: str = "qkey", scratch: str | None = None
) -> DataFrame:
    """``(key, term, qn)``: analysed query terms with their counts (double).

    ``queries`` has columns ``key`` and ``text``; NULL text gives no terms.
    """
    kept = drop_stop_words(query_tokens(queries, key), stop_set)
    make_dict = stem_dictionary if stemming else identity_dictionary
    # Written out first: the stemmer is a long chain of projections that
    # filters on ``term`` must not be pushed through.
    dictionary = materialize(make_dict(kept), "query-dictionary", scratch)
    return (
        kept.join(dictionary, "token")
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).cast("double").alias("qn"))
    )


def with_df(q_terms: DataFrame, terms: DataFrame) -> DataFrame:
    """Query terms with the corpus ``df`` (0 for unknown terms) and ``idf``."""
    return q_terms.join(terms.select("term", "df", "idf"), "term", "left").select(
        *q_terms.columns,
        F.coalesce(F.col("df"), F.lit(0)).cast("bigint").alias("df"),
        F.coalesce(F.col("idf"), F.lit(0.0)).alias("idf"),
    )


def count_weights(q_terms: DataFrame, terms: DataFrame) -> DataFrame:
    """Overlap-scorer query weights: ``qn`` for known terms, 0 otherwise."""
    j = with_df(q_terms, terms)
    known = F.col("df") > 0
    return j.select(*q_terms.columns, known.alias("known"), F.when(known, F.col("qn")).otherwise(0.0).alias("q_weight"))


def idf_weights(q_terms: DataFrame, terms: DataFrame) -> DataFrame:
    """Cosine-scorer query weights: ``qn * log10(1 + N / df)``, 0 when unknown."""
    j = with_df(q_terms, terms)
    return j.select(*q_terms.columns, (F.col("qn") * F.col("idf")).alias("q_weight"))


def answerability(q_terms: DataFrame, terms: DataFrame, key: str = "qkey") -> DataFrame:
    """Per query key: distinct terms, unknown terms, and whether it is answered."""
    j = with_df(q_terms, terms)
    return j.groupBy(key).agg(
        F.count(F.lit(1)).alias("terms"), F.count(F.when(F.col("df") == 0, 1)).alias("unknown")
    ).select(key, "terms", "unknown", ((F.col("terms") > 0) & (F.col("unknown") == 0)).alias("answerable"))


def answerable_terms(q_terms: DataFrame, terms: DataFrame, key: str = "qkey", ignore_unknown: bool = False) -> DataFrame:
    """Terms of the queries the search answers.

    By default a query is answered only when every term is known; with
    ``ignore_unknown`` its unknown terms are dropped instead.
    """
    if ignore_unknown:
        return q_terms.join(terms.select("term"), "term", "left_semi")
    ok = answerability(q_terms, terms, key).filter("answerable").select(key)
    return q_terms.join(ok, key, "left_semi")


# Number of slices a term's postings are cut into when the query side is
# too large to broadcast: the output of a common term (every query holding
# it times every document holding it) is then spread over this many tasks.
POSTING_SLICES = 32


def matches(q_weighted: DataFrame, weights: DataFrame, key: str = "qkey") -> DataFrame:
    """One row per (query, document, shared term) with both weights.

    The join output is far larger than either input (a common term pairs
    every query holding it with every document holding it).  When the
    query side is provably small it is broadcast, so the work follows the
    index's partitions.  Otherwise both sides are shuffled on
    ``(term, slice)``: postings are cut into slices by document and each
    query term is copied to every slice, so no single task produces a hot
    term's whole output.
    """
    d = weights.select("doc_id", "term", F.col("weight").alias("d_weight"))
    q = q_weighted.select(key, "term", "q_weight")
    # Only postings of terms that are asked for are moved.
    asked = broadcast_if_small(q.select("term").distinct())
    d = d.join(asked, "term", "left_semi")
    if is_small(q):
        # With the postings hash-partitioned by document, the broadcast join
        # keeps that partitioning: sums per (query, document) then need no
        # shuffle, and ranking only moves each partition's best few rows.
        joined = spread_by(d, "doc_id").join(F.broadcast(q), "term")
    else:
        sliced_d = d.withColumn("_slice", F.pmod(F.xxhash64("doc_id"), F.lit(POSTING_SLICES)))
        sliced_q = q.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(POSTING_SLICES - 1))))
        joined = sliced_d.join(sliced_q, ["term", "_slice"])
    return joined.select(key, "doc_id", "term", "q_weight", "d_weight")


def query_norms(q_weighted: DataFrame, key: str = "qkey") -> DataFrame:
    return q_weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("q_weight") * F.col("q_weight"))).alias("qnorm"))


def rank_top_k(scores: DataFrame, k: int | Column = DEFAULT_K, ascending: bool = True, key: str = "qkey") -> DataFrame:
    """First ``k`` documents per query; scores equal to 9 decimals tie and
    go to the smaller ``doc_id``.  NULL scores are not ranked."""
    s = F.round("score", TIE_DECIMALS)
    w = Window.partitionBy(key).orderBy(s.asc() if ascending else s.desc(), F.col("doc_id").asc())
    return (
        scores.filter(F.col("score").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(key, "rank", "doc_id", "score")
    )


# What blocks sum for either score, and how the sums make it.
OVERLAP = (
    lambda q: np.stack([q, q * q, np.ones(len(q))]),
    lambda d: np.stack([d, np.ones(len(d)), d * d]),
    lambda sums: np.sqrt(sums[0]) / (np.sqrt(sums[1]) * np.sqrt(sums[2])),
)
# A cosine cannot exceed 1; rounding can push equal directions just past it.
COSINE = (
    lambda q: q[None, :],
    lambda d: d[None, :],
    lambda sums: np.where(sums[0] > 0, np.minimum(sums[0], 1.0), np.nan),
)


def unit_queries(q_weighted: DataFrame, key: str = "qkey") -> DataFrame:
    return q_weighted.join(query_norms(q_weighted, key), key).withColumn("q_weight", F.try_divide("q_weight", "qnorm"))


def unit_documents(weights: DataFrame, norms: DataFrame) -> DataFrame:
    return weights.join(norms, "doc_id").select("doc_id", "term", F.try_divide("weight", "norm").alias("weight"))


# As a depth: all documents.
EVERY = 2**31 - 1


def _with_depth(q_weighted: DataFrame, depth: int | DataFrame, key: str) -> DataFrame:
    """Query weights as blocks take them; ``depth`` is one number, or a table
    ``(key, depth)`` of the queries to answer."""
    q = q_weighted.select(F.col(key).alias("query"), "term", "q_weight")
    if isinstance(depth, DataFrame):
        return q.join(depth.select(F.col(key).alias("query"), F.col("depth").alias("wants")), "query")
    return q.withColumn("wants", F.lit(depth))


def candidates(q_terms: DataFrame, weights: DataFrame, key: str = "qkey") -> DataFrame:
    """Documents holding any query term, with the number of terms shared."""
    asked = _with_depth(q_terms.withColumn("q_weight", F.lit(1.0)), EVERY, key)
    ones = lambda w: np.ones((1, len(w)))
    shared = best_documents(asked, weights, ones, ones, lambda sums: np.where(sums[0] > 0, sums[0], np.nan))
    return shared.select(F.col("query").alias(key), "doc_id", F.col("score").cast("bigint").alias("shared"))


def candidate_counts(q_terms: DataFrame, weights: DataFrame, key: str = "qkey") -> DataFrame:
    """``(key, candidates)``: how many documents hold any of a query's terms."""
    counts = document_counts(q_terms.select(F.col(key).alias("query"), "term"), weights)
    return counts.select(F.col("query").alias(key), F.col("documents").alias("candidates"))


def overlap_scores(q_weighted: DataFrame, weights: DataFrame, key: str = "qkey", depth: int | DataFrame = EVERY) -> DataFrame:
    """``sqrt(sum q*d) / (sqrt(sum q^2) * sqrt(sum d^2))`` over shared terms;
    smaller is a better match.

    With a ``depth``, or one per query as ``(key, depth)``, only documents
    that can be among a query's first are returned.
    """
    best = best_documents(_with_depth(q_weighted, depth, key), weights, *OVERLAP, decimals=TIE_DECIMALS)
    return best.withColumnRenamed("query", key)


def cosine_scores(q_weighted: DataFrame, weights: DataFrame, norms: DataFrame, key: str = "qkey", depth: int | DataFrame = EVERY) -> DataFrame:
    """Cosine of the query and document TF-IDF vectors; larger is better.

    Norms are over the full vectors (the query's over all its weights);
    ``depth`` is as in :func:`overlap_scores`.
    """
    asked = _with_depth(unit_queries(q_weighted, key), depth, key)
    best = best_documents(asked, unit_documents(weights, norms), *COSINE, ascending=False, decimals=TIE_DECIMALS)
    return best.withColumnRenamed("query", key)


def overlap_top(q_weighted: DataFrame, weights: DataFrame, depth: int | DataFrame = DEFAULT_K, key: str = "qkey") -> DataFrame:
    """The first documents per query by overlap score; ``depth`` may differ by
    query, as ``(key, depth)``."""
    scores = overlap_scores(q_weighted, weights, key, depth)
    if not isinstance(depth, DataFrame):
        return rank_top_k(scores, depth, key=key)
    # Spark cuts lists before it shuffles them only where a depth is a constant.
    deepest = depth.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    return rank_top_k(scores, deepest, key=key).join(depth, key).filter(F.col("rank") <= F.col("depth")).drop("depth")


def cosine_top(q_weighted: DataFrame, weights: DataFrame, norms: DataFrame, depth: int = DEFAULT_K, key: str = "qkey") -> DataFrame:
    """The first documents per query by cosine."""
    return rank_top_k(cosine_scores(q_weighted, weights, norms, key, depth), depth, ascending=False, key=key)


def shared_terms(pairs: DataFrame, q_weighted: DataFrame, weights: DataFrame, key: str = "qkey") -> DataFrame:
    """``pairs`` of a query and a document, with one row per term that both
    hold and both its weights; only these documents' terms are joined."""
    held = weights.select("doc_id", "term", F.col("weight").alias("d_weight"))
    return pairs.join(q_weighted.select(key, "term", "q_weight"), key).join(held, ["doc_id", "term"])
