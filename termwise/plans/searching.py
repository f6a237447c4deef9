"""Batch search and request-log jobs over the saved index.

Requests are de-duplicated by ``request_id``; all text work (analysis,
gating, scoring, ranking) happens once per distinct query text and is
joined back to the requests at the end.  ``query_id`` is the request id.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termwise.functions.text import tokens_of_bytes, tokens_of_text
from termwise.functions.time import utc_day
from termwise.operators import requests as rq
from termwise.operators import retrieval as rt
from termwise.operators.analysis import drop_stop_words, identity_dictionary, stem_dictionary, stop_word_set
from termwise.operators.sizing import broadcast_if_small, spread_by
from termwise.operators.snippets import SNIPPET_WORDS, best_passages
from termwise.operators.spelling import closest_words
from termwise.plans.index import AnalysisSettings, SavedIndex
from termwise.plans.indexing import corpus_index
from termwise.session import fresh_dir, materialize, work_dir
from termwise.sources import tables
from termwise.sources.corpus import scan_corpus

log = logging.getLogger(__name__)

# Tasks that share the requests for one term.
LIST_COPIES = 8

RANKED = ["query_id", "rank", "doc_id", "score"]


class RequestBatch:
    """The de-duplicated request log and its per-text analysis against one index.

    The analysis (text keys, per-text term counts, term-bag representatives
    and the requests with their keys) is written once and read back.  For a
    log read from files it is saved under the work folder, keyed by the
    index build and the log's files, and reused by later jobs over the same
    log; otherwise it goes to ``scratch`` (or new folders).
    """

    def __init__(self, index: SavedIndex, requests: DataFrame, scratch: str | None = None):
        self.index = index
        self.requests = rq.dedupe_requests(requests)
        saved = None if scratch is not None else _saved_analysis(index, requests)
        tables = saved if saved is not None else _analyse(index, self.requests, scratch)
        # Only representatives' terms are scored; results reach every text
        # through ``rep``.
        self.keys, self.term_counts, self.representative, self.keyed_requests = tables

    @property
    def by_request(self) -> DataFrame:
        """``(query_id, qkey)`` for every request whose text has terms."""
        return self.keyed_requests.filter(F.col("qkey").isNotNull()).select(
            F.col("request_id").alias("query_id"), "qkey"
        )

    def per_request(self, per_text: DataFrame) -> DataFrame:
        """Fan per-text rows out to every request with those terms."""
        return self.by_request.join(per_text, "qkey").drop("qkey")

    def answered_terms(self, ignore_unknown: bool = False) -> DataFrame:
        return rt.answerable_terms(self.term_counts, self.index.terms, ignore_unknown=ignore_unknown)

    def overlap_top(self, k: int | DataFrame = rt.DEFAULT_K, ignore_unknown: bool = False) -> DataFrame:
        qw = rt.count_weights(self.answered_terms(ignore_unknown), self.index.terms)
        return rt.overlap_top(qw, self.index.weights, k)

    def cosine_top(self, k: int = rt.DEFAULT_K) -> DataFrame:
        qw = rt.idf_weights(self.answered_terms(), self.index.terms)
        return rt.cosine_top(qw, self.index.weights, self.index.norms, k)

    def answerability(self) -> DataFrame:
        """Per request: distinct terms, unknown terms, answerable."""
        per_text = rt.answerability(self.term_counts, self.index.terms)
        return (
            self.keyed_requests.select(F.col("request_id").alias("query_id"), "qkey")
            .join(per_text, "qkey", "left")
            .select(
                "query_id",
                F.coalesce("terms", F.lit(0)).cast("bigint").alias("terms"),
                F.coalesce("unknown", F.lit(0)).cast("bigint").alias("unknown"),
                F.coalesce("answerable", F.lit(False)).alias("answerable"),
            )
        )

    def answers(self) -> DataFrame:
        """Each request answered to its own depth (``top_k``, default 5)."""
        asked = self.keyed_requests.select(
            F.col("request_id").alias("query_id"), "qkey", rq.requested_k().alias("k")
        ).filter(F.col("k").isNotNull() & F.col("qkey").isNotNull())
        # Each text is ranked only as deep as its own deepest request.
        top = self.overlap_top(asked.groupBy("qkey").agg(F.max("k").alias("depth")))
        return asked.join(top, "qkey").filter(F.col("rank") <= F.col("k")).select(*RANKED)

    def rejections(self) -> DataFrame:
        """Requests the search does not answer, with the first reason."""
        ans = self.answerability()
        req = self.keyed_requests.select(F.col("request_id").alias("query_id"), "query_text", "top_k")
        j = req.join(ans, "query_id")
        reason = (
            F.when(rq.requested_k().isNull(), F.lit("bad_top_k"))
            .when(F.col("terms") == 0, F.lit("no_terms"))
            .when(F.col("unknown") > 0, F.lit("unknown_term"))
        )
        return j.select(
            F.col("query_id").alias("request_id"), reason.alias("reason"), F.col("unknown").alias("unknown_terms")
        ).filter(F.col("reason").isNotNull())


def _representatives(text_terms: DataFrame) -> DataFrame:
    """``(qkey, rep)``: texts that analyse to the same terms and counts (case
    or spacing variants) share the smallest of their keys as ``rep``."""
    bags = text_terms.groupBy("qkey").agg(
        F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct("term", "qn")))), 256).alias("_bag")
    )
    return bags.select("qkey", F.min("qkey").over(Window.partitionBy("_bag")).alias("rep"))


def _keyed(requests: DataFrame, keys: DataFrame, reps: DataFrame) -> DataFrame:
    """The requests with ``tkey``, the key of their text (NULL for NULL
    text), and ``qkey``, the representative key of its terms (NULL when the
    text has no terms)."""
    text_keys = keys.select(F.col("qkey").alias("tkey"), F.col("text").alias("query_text"))
    rep_keys = reps.select(F.col("qkey").alias("tkey"), F.col("rep").alias("qkey"))
    return requests.join(text_keys, "query_text", "left").join(rep_keys, "tkey", "left")


def _analyse(index: SavedIndex, requests: DataFrame, folder: str | None) -> tuple[DataFrame, ...]:
    """Text keys, the term counts of representative texts, representatives
    and keyed requests, each written once (under ``folder`` when given) and
    read back."""
    keys = materialize(rq.query_keys(requests), "keys", folder)
    terms = materialize(
        rt.query_term_counts(keys, index.stop_words, index.settings.stemming, scratch=folder), "terms", folder
    )
    reps = materialize(_representatives(terms), "representatives", folder)
    scored = terms.join(reps.filter(F.col("qkey") == F.col("rep")).select("qkey"), "qkey", "left_semi")
    scored = materialize(scored, "scored-terms", folder)
    keyed = materialize(_keyed(requests, keys, reps), "keyed-requests", folder)
    return keys, scored, reps, keyed


ANALYSIS_LAYOUT = ["keys", "scored-terms", "representatives", "keyed-requests"]


def _saved_analysis(index: SavedIndex, requests: DataFrame) -> tuple[DataFrame, ...] | None:
    """Saved analysis (see :func:`_analyse`) of a file-backed request log,
    built on first use; None when the log is not read from files."""
    if requests.isStreaming:
        return None
    files = tables.input_versions(requests)
    if not files:
        return None
    spark = requests.sparkSession
    digest = hashlib.sha1("\n".join([index.location, *ANALYSIS_LAYOUT, *files]).encode("utf-8")).hexdigest()[:16]
    base = f"{work_dir(spark)}/termwise-queries/{digest}"
    try:
        done = spark.read.text(f"{base}/*/_complete").select(F.col("_metadata.file_path").alias("f")).collect()
    except AnalysisException:
        done = []
    if done:
        folder = max(r["f"] for r in done).rsplit("/_complete/", 1)[0]
        return tuple(spark.read.parquet(f"{folder}/{name}") for name in ANALYSIS_LAYOUT)
    folder = f"{base}/build-{uuid.uuid4().hex[:12]}"
    analysed = _analyse(index, rq.dedupe_requests(requests), folder)
    spark.createDataFrame([("ok",)], "v string").coalesce(1).write.text(f"{folder}/_complete")
    return analysed


@dataclass(frozen=True)
class _Analysis:
    """What analysing requests needs of an index: no corpus."""

    stop_words: DataFrame
    settings: AnalysisSettings
    location: str


def _analysed_requests(spark: SparkSession, tables_dir: str) -> RequestBatch:
    """The request log's analysis for jobs that never look at the corpus."""
    listed = tables.stop_words(spark, tables_dir)
    settings = AnalysisSettings()
    location = "\n".join([*tables.input_versions(listed), str(settings.to_json())])
    return RequestBatch(_Analysis(stop_word_set(listed), settings, location), tables.search_requests(spark, tables_dir))


def _batch(spark: SparkSession, tables_dir: str) -> RequestBatch:
    return RequestBatch(corpus_index(spark, tables_dir), tables.search_requests(spark, tables_dir))


# --- search ------------------------------------------------------------------


def search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five documents per request by the overlap score (ascending)."""
    b = _batch(spark, tables_dir)
    return b.per_request(b.overlap_top()).select(*RANKED)


def rank_top_k(spark: SparkSession, tables_dir: str, k: int = rt.DEFAULT_K) -> DataFrame:
    """First ``k`` documents per query by ascending overlap score."""
    b = _batch(spark, tables_dir)
    return b.per_request(b.overlap_top(k)).select(*RANKED)


def search_ignore_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap search that skips unknown query terms."""
    b = _batch(spark, tables_dir)
    return b.per_request(b.overlap_top(ignore_unknown=True)).select(*RANKED)


def search_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five documents per request by TF-IDF cosine (descending)."""
    b = _batch(spark, tables_dir)
    return b.per_request(b.cosine_top()).select(*RANKED)


def answer_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request answered to the depth it asked for; rejected requests
    are written, with their reason, to a quarantine folder."""
    b = _batch(spark, tables_dir)
    target = fresh_dir(spark, "rejected-requests")
    b.rejections().write.parquet(target)
    log.info("rejected requests written to %s", target)
    return b.answers()


def score_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-five result, the weights of every shared term."""
    b = _batch(spark, tables_dir)
    qw = rt.count_weights(b.answered_terms(), b.index.terms)
    top = materialize(rt.overlap_top(qw, b.index.weights).select("qkey", "rank", "doc_id"), "served")
    parts = rt.shared_terms(top, qw, b.index.weights)
    return b.per_request(parts).select("query_id", "rank", "doc_id", "term", "q_weight", "d_weight")


def result_snippets(spark: SparkSession, tables_dir: str, width: int = SNIPPET_WORDS) -> DataFrame:
    """For each top-five result the passage that matches the query best.

    Only documents that are served are read again, each once for all queries.
    """
    b = _batch(spark, tables_dir)
    top = materialize(b.overlap_top().select("qkey", "rank", "doc_id"), "served")
    served = broadcast_if_small(top.select("doc_id").distinct())
    docs = scan_corpus(tables.corpus_files(spark, tables_dir), b.index.settings.folder).join(served, "doc_id", "left_semi")
    words = materialize(spread_by(docs, "doc_id").select("doc_id", tokens_of_bytes("content").alias("words")), "served-words")
    # Stop words are not in the dictionary, so they never match.
    asked = b.index.dictionary.join(b.term_counts.select("term").distinct(), "term", "left_semi")
    found = words.select("doc_id", F.posexplode("words").alias("pos", "token")).join(asked, "token")
    wanted = top.select("qkey", "doc_id").join(b.term_counts.select("qkey", "term"), "qkey")
    best = best_passages(found.join(wanted, ["doc_id", "term"]), ["qkey", "doc_id"], width)
    passage = F.array_join(F.slice("words", F.col("start") + 1, width), " ")
    shown = best.join(words, "doc_id").select("qkey", "doc_id", "start", "matched", passage.alias("snippet"))
    return b.per_request(top.join(shown, ["qkey", "doc_id"])).select("query_id", "rank", "doc_id", "start", "matched", "snippet")


# --- query analysis --------------------------------------------------------------


def query_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _analysed_requests(spark, tables_dir)
    return b.per_request(b.term_counts).select("query_id", "term", "qn")


def query_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return b.per_request(rt.count_weights(b.term_counts, b.index.terms)).select("query_id", "term", "known", "q_weight")


def query_weights_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return b.per_request(rt.idf_weights(b.term_counts, b.index.terms)).select("query_id", "term", "q_weight")


def postings_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting list of every query term; NULL for terms no document holds.

    Lists are built only for terms that some query asks for.  They are joined
    last, so a list is moved a few times, not once for each request.
    """
    b = _batch(spark, tables_dir)
    asked = b.term_counts.select("term").distinct()
    lists = (
        b.index.counts.join(asked, "term", "left_semi")
        .groupBy("term")
        .agg(F.array_sort(F.collect_list("doc_id")).alias("doc_ids"))
    )
    # Each list goes to several tasks, as common terms are asked for most.
    copies = lists.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(LIST_COPIES - 1))))
    wanted = b.per_request(b.term_counts.select("qkey", "term")).withColumn("copy", F.pmod(F.xxhash64("query_id"), F.lit(LIST_COPIES)).cast("int"))
    spread = spread_by(wanted, "term", "copy")
    return spread.join(spread_by(copies, "term", "copy").hint("merge"), ["term", "copy"], "left").select("query_id", "term", "doc_ids")


def answerable_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch(spark, tables_dir).answerability()


def candidate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    # Every score is a row for each request, so requests are scored one by
    # one: that is cheaper than moving the scores of their texts to them.
    return rt.candidates(b.per_request(b.answered_terms()), b.index.weights, "query_id").select("query_id", "doc_id", "shared")


def overlap_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    asked = b.per_request(rt.count_weights(b.answered_terms(), b.index.terms))
    return rt.overlap_scores(asked, b.index.weights, "query_id").select("query_id", "doc_id", "score")


def cosine_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    asked = b.per_request(rt.idf_weights(b.answered_terms(), b.index.terms))
    return rt.cosine_scores(asked, b.index.weights, b.index.norms, "query_id").select("query_id", "doc_id", "score")


def search_explain_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, what answering it costs: documents scored, postings read,
    and the share of postings that its commonest term brings.

    Requests that the search does not answer score nothing.
    """
    b = _batch(spark, tables_dir)
    answered = b.answered_terms()
    work = (
        rt.with_df(answered, b.index.terms)
        .groupBy("qkey")
        .agg(F.sum("df").alias("postings"), F.min(F.struct((-F.col("df")).alias("less"), "term")).alias("top"))
    )
    scored = rt.candidate_counts(answered, b.index.weights)
    out = b.keyed_requests.select(F.col("request_id").alias("query_id"), "qkey").join(work.join(scored, "qkey"), "qkey", "left")
    return out.select(
        "query_id",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
        F.col("top.term").alias("top_term"),
        (-F.col("top.less") / F.col("postings")).alias("top_share"),
    )


# --- request-log reports ---------------------------------------------------------


def request_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.dedupe_requests(tables.search_requests(spark, tables_dir))


def _text_problems(b: RequestBatch) -> DataFrame:
    # A text without terms has no ``qkey``.
    reason = (
        F.when(F.col("query_text").isNull(), F.lit("null_text"))
        .when(rq.is_blank("query_text"), F.lit("blank_text"))
        .when(rq.requested_k().isNull(), F.lit("bad_top_k"))
        .when(F.col("qkey").isNull(), F.lit("no_terms"))
    )
    return b.keyed_requests.select("request_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that cannot be answered as asked; also written to a
    quarantine folder."""
    b = _analysed_requests(spark, tables_dir)
    target = fresh_dir(spark, "request-quarantine")
    _text_problems(b).write.parquet(target)
    log.info("request quarantine written to %s", target)
    return spark.read.parquet(target)


def zero_result_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch(spark, tables_dir).rejections()


def popular_queries(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    req = rq.dedupe_requests(tables.search_requests(spark, tables_dir))
    texts = req.select(rq.normalized_text("query_text").alias("text"), "submitted_at").filter(
        F.col("text").isNotNull() & (F.col("text") != "")
    )
    per_text = texts.groupBy("text").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("submitted_at").alias("first_seen"),
        F.max("submitted_at").alias("last_seen"),
    )
    w = Window.orderBy(F.col("requests").desc(), F.col("text").asc())
    return (
        per_text.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("rank", "text", "requests", "first_seen", "last_seen")
    )


def query_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _analysed_requests(spark, tables_dir)
    per_text = b.term_counts.groupBy("qkey").agg(F.sum("qn").cast("bigint").alias("terms"))
    per_req = b.keyed_requests.select("qkey").join(per_text, "qkey", "left")
    return per_req.groupBy(F.coalesce("terms", F.lit(0)).cast("bigint").alias("terms")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def query_term_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    toks = b.keys.select(F.col("qkey").alias("tkey"), F.size(tokens_of_text("text")).cast("bigint").alias("tokens"))
    known = (
        rt.with_df(b.term_counts, b.index.terms)
        .groupBy("qkey")
        .agg(F.count(F.lit(1)).alias("terms"), F.count(F.when(F.col("df") > 0, 1)).alias("known"))
    )
    out = b.keyed_requests.select("request_id", "tkey", "qkey").join(toks, "tkey", "left").join(known, "qkey", "left")
    terms = F.coalesce("terms", F.lit(0)).cast("bigint")
    return out.select(
        "request_id",
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        terms.alias("terms"),
        F.coalesce("known", F.lit(0)).cast("bigint").alias("known"),
        F.when(terms > 0, F.coalesce("known", F.lit(0)) / terms).alias("coverage"),
    )


def daily_request_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    ans = b.answerability().withColumnRenamed("query_id", "request_id")
    j = b.keyed_requests.join(ans, "request_id")
    text = rq.normalized_text("query_text")
    return j.groupBy(utc_day("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct(F.when(text != "", text)).alias("distinct_texts"),
        F.count(F.when(F.col("answerable"), 1)).alias("answerable"),
    )


def top_documents_served(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    served = _batch(spark, tables_dir).answers().groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("served"), F.count(F.when(F.col("rank") == 1, 1)).alias("requests_at_rank_1")
    )
    w = Window.orderBy(F.col("served").desc(), F.col("doc_id").asc())
    return (
        served.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("rank", "doc_id", "served", "requests_at_rank_1")
    )


def unknown_query_terms(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    b = _batch(spark, tables_dir)
    unknown = rt.with_df(b.term_counts, b.index.terms).filter(F.col("df") == 0).select("qkey", "term")
    per_text = b.by_request.groupBy("qkey").agg(F.count(F.lit(1)).alias("_r"))
    per_term = unknown.join(per_text, "qkey").groupBy("term").agg(F.sum("_r").cast("bigint").alias("requests"))
    w = Window.orderBy(F.col("requests").desc(), F.col("term").asc())
    return (
        per_term.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select("rank", "term", "requests")
    )


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word that requests hold and the corpus lacks, the closest
    word it has, and how many requests that would help."""
    b = _batch(spark, tables_dir)
    texts = b.keys.select(F.col("qkey").alias("tkey"), F.explode(F.array_distinct(tokens_of_text("text"))).alias("token"))
    words = materialize(drop_stop_words(texts, b.index.stop_words), "request-words")
    make_dictionary = stem_dictionary if b.index.settings.stemming else identity_dictionary
    stems = materialize(make_dictionary(words.join(b.index.dictionary, "token", "left_anti")), "request-stems")
    unknown = stems.join(b.index.terms, "term", "left_anti").select(F.col("token").alias("word"))
    known = b.index.dictionary.join(b.index.terms.select("term", "df"), "term").select(F.col("token").alias("word"), "df")
    closest = materialize(closest_words(unknown, known), "closest-words")
    asked = b.keyed_requests.groupBy("tkey").count()
    requests = words.join(asked, "tkey").groupBy(F.col("token").alias("word")).agg(F.sum("count").alias("requests"))
    return closest.join(requests, "word").select("word", "suggestion", "distance", "requests")


# --- reference SQL --------------------------------------------------------------
# Plain SQL statements of what some of the jobs above return, over the input
# tables registered as views under their names; the tests compare each job
# with its statement.

REQUEST_DEDUP_SQL = "SELECT DISTINCT request_id, query_text, top_k, submitted_at FROM search_requests"

_WHITE_SPACE_RE2 = r"[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

POPULAR_QUERIES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM search_requests),
t AS (
    SELECT regexp_replace(regexp_replace(lower(query_text), '{_WHITE_SPACE_RE2}', ' ', 'g'), '^ | $', '', 'g') AS text,
        submitted_at
    FROM r WHERE query_text IS NOT NULL),
per_text AS (
    SELECT text, count(*) AS requests, min(submitted_at) AS first_seen, max(submitted_at) AS last_seen
    FROM t WHERE text <> '' GROUP BY text),
ranked AS (SELECT *, row_number() OVER (ORDER BY requests DESC, text ASC) AS rank FROM per_text)
SELECT rank, text, requests, first_seen, last_seen FROM ranked WHERE rank <= 100
"""

QUERY_LENGTH_DISTRIBUTION_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM search_requests),
s AS (SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS w FROM stop_words),
t AS (SELECT request_id, unnest(regexp_extract_all(query_text, '[A-Za-z0-9_]+')) AS tok FROM r),
k AS (SELECT request_id, count(*) AS n FROM t WHERE lower(tok) NOT IN (SELECT w FROM s) GROUP BY request_id)
SELECT coalesce(k.n, 0) AS terms, count(*) AS requests FROM r LEFT JOIN k USING (request_id) GROUP BY 1
"""
