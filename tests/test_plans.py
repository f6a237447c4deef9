"""Plan choices must not change results: the sliced (non-broadcast) scoring
join, and the number of shuffle partitions used to build the index."""

import pytest

from termwise.operators import retrieval
from termwise.plans import searching
from termwise.plans.index import AnalysisSettings, build_index
from termwise.session import fresh_dir
from termwise.sources import tables


def test_sliced_join_gives_the_broadcast_results(spark, odd_dir, monkeypatch):
    broadcast = searching.search_cosine(spark, odd_dir).collect()
    monkeypatch.setattr(retrieval, "is_small", lambda df, max_rows=0: False)
    sliced = searching.search_cosine(spark, odd_dir).collect()
    a = sorted(broadcast, key=lambda r: (r.query_id, r.rank))
    b = sorted(sliced, key=lambda r: (r.query_id, r.rank))
    assert [(r.query_id, r.rank, r.doc_id) for r in a] == [(r.query_id, r.rank, r.doc_id) for r in b]
    assert all(x.score == pytest.approx(y.score, rel=1e-12) for x, y in zip(a, b))


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_index_does_not_depend_on_partitioning(spark, odd_dir, partitions):
    files, stop = tables.corpus_files(spark, odd_dir), tables.stop_words(spark, odd_dir)
    base = build_index(spark, files, stop, fresh_dir(spark, "test-index"), AnalysisSettings())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        other = build_index(spark, files, stop, fresh_dir(spark, "test-index"), AnalysisSettings())
        got = {(r.doc_id, r.term): (r.n, r.weight) for r in other.weights.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want = {(r.doc_id, r.term): (r.n, r.weight) for r in base.weights.collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], rel=1e-12) for k in want)


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [searching.search, searching.search_cosine, searching.answer_request_log, searching.score_breakdown],
)
def test_search_plans_stay_in_the_jvm_without_pair_products(spark, odd_dir, job):
    plan = _plan(job(spark, odd_dir))
    assert not [f for f in FORBIDDEN if f in plan]


def test_index_build_plans_stay_in_the_jvm(spark, odd_dir):
    from termwise.operators.analysis import stem_dictionary, stop_word_set
    from termwise.plans import index as ix
    from termwise.sources import corpus

    docs = corpus.scan_corpus(tables.corpus_files(spark, odd_dir))
    counts = ix.token_count_rows(docs, stop_word_set(tables.stop_words(spark, odd_dir)))
    for df in (counts, stem_dictionary(ix.kept_token_counts(counts))):
        plan = _plan(df)
        assert not [f for f in FORBIDDEN if f in plan]
