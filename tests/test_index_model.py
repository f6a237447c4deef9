"""The index and search jobs against the plain-Python model, on whole tables."""

import math

import pyarrow.parquet as pq
import pytest
from plain_model import Index, scan, stop_set

from termwise.plans import indexing, searching


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    files = _rows(folder, "corpus_files")
    stop = stop_set(r["word"] for r in _rows(folder, "stop_words"))
    return folder, files, stop, Index(scan(files), stop)


def test_build_index_matches_model(spark, case):
    folder, _, _, model = case
    got = {(r.doc_id, r.term): (r.n, r.weight) for r in indexing.build_index(spark, folder).collect()}
    assert set(got) == set(model.weights)
    for key, (n, w) in got.items():
        assert n == model.counts[key[0]][key[1]]
        assert math.isclose(w, model.weights[key], rel_tol=1e-9)


def test_stats_and_dictionary(spark, case):
    folder, _, _, model = case
    s = indexing.corpus_stats(spark, folder).first()
    assert s.documents == model.N
    assert s.total_terms == sum(len(v) for v in model.terms_of.values())
    assert s.vocabulary_size == len(model.df)
    assert s.distinct_tokens == len(model.dictionary)
    got = {r.token: r.term for r in indexing.stem_vocabulary(spark, folder).collect()}
    assert got == model.dictionary
    df = {r.term: r.df for r in indexing.document_frequency(spark, folder).collect()}
    assert df == dict(model.df)


def test_clean_documents_keep_order(spark, case):
    folder, _, _, model = case
    got = {r.doc_id: list(r.terms) for r in indexing.clean_documents(spark, folder).collect()}
    assert got == model.terms_of


def test_search_matches_model(spark, case):
    folder, _, _, model = case
    texts = {r["request_id"]: r["query_text"] for r in _rows(folder, "search_requests")}
    got = {}
    for r in searching.search(spark, folder).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.doc_id))
    for qid, text in texts.items():
        expect = model.rank(text)
        assert [d for _, d in sorted(got.get(qid, []))] == expect, (qid, text)


def test_cosine_search_matches_model(spark, case):
    folder, _, _, model = case
    texts = {r["request_id"]: r["query_text"] for r in _rows(folder, "search_requests")}
    got = {}
    for r in searching.search_cosine(spark, folder).collect():
        assert 0 < r.score <= 1 + 1e-12
        got.setdefault(r.query_id, []).append((r.rank, r.doc_id))
    for qid, text in texts.items():
        assert [d for _, d in sorted(got.get(qid, []))] == model.rank(text, scoring="cosine"), (qid, text)
