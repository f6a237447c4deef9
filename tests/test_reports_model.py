"""Report, approximation and query-analysis jobs against the plain-Python
model and against the laws their results must satisfy."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from plain_model import Index, scan, stop_set, tokens

from termwise.plans import indexing, searching


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    files = _rows(folder, "corpus_files")
    stop = stop_set(r["word"] for r in _rows(folder, "stop_words"))
    docs = scan(files)
    reqs = {r["request_id"]: r for r in _rows(folder, "search_requests")}
    return folder, docs, stop, Index(docs, stop), reqs


def _k(top_k):
    return 5 if top_k is None else (top_k if top_k > 0 else None)


def test_document_reports(spark, case):
    folder, docs, stop, m, _ = case
    lengths = {d: len(m.terms_of[d]) for d in docs}
    assert {r.doc_id: r.length for r in indexing.document_lengths(spark, folder).collect()} == lengths
    toks = {d: tokens(c) for d, c in docs.items()}
    share = {r.doc_id: (r.tokens, r.stop_tokens) for r in indexing.stop_word_share(spark, folder).collect()}
    assert share == {d: (len(t), sum(1 for x in t if x in stop)) for d, t in toks.items() if t}
    empty = {r.doc_id: r.reason for r in indexing.empty_documents(spark, folder).collect()}
    want = {}
    for d, L in lengths.items():
        if L == 0:
            want[d] = "empty" if len(docs[d]) == 0 else ("no_tokens" if not toks[d] else "stop_words_only")
    assert empty == want
    hist = {r.bucket: (r.documents, r.min_length, r.max_length) for r in indexing.document_length_histogram(spark, folder).collect()}
    buckets = defaultdict(list)
    for L in lengths.values():
        buckets[0 if L == 0 else int(math.floor(math.log2(L))) + 1].append(L)
    assert hist == {b: (len(v), min(v), max(v)) for b, v in buckets.items()}
    groups = defaultdict(list)
    for d, c in docs.items():
        groups[c].append(d)
    dup = {r.doc_id: (r.keeper, r.copies) for r in indexing.duplicate_documents(spark, folder).collect()}
    assert dup == {d: (min(g), len(g)) for g in groups.values() if len(g) > 1 for d in g}


def test_term_reports(spark, case):
    folder, _, _, m, _ = case
    rare = {r.term: (r.doc_id, r.n) for r in indexing.rare_terms(spark, folder).collect()}
    assert rare == {t: (m.postings[t][0], m.counts[m.postings[t][0]][t]) for t, df in m.df.items() if df == 1}
    top = [(r.rank, r.term, r.df) for r in indexing.top_terms_by_df(spark, folder).collect()]
    order = sorted(m.df.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert sorted(top) == [(i + 1, t, df) for i, (t, df) in enumerate(order)]
    fam = {r.term: list(r.tokens) for r in indexing.stem_families(spark, folder).collect()}
    by_term = defaultdict(list)
    for tok, term in m.dictionary.items():
        by_term[term].append(tok)
    assert fam == {t: sorted(v) for t, v in by_term.items() if len(v) > 1}
    kw = defaultdict(list)
    for r in indexing.document_keywords(spark, folder).collect():
        kw[r.doc_id].append((r.rank, r.term))
    for d, c in m.counts.items():
        if c:
            order = sorted(c, key=lambda t: (-round(m.weights[(d, t)], 9), t))[:10]
            assert [t for _, t in sorted(kw[d])] == order
    cf = {r.term: (r.cf, r.df) for r in indexing.collection_frequency(spark, folder).collect()}
    total = Counter()
    for c in m.counts.values():
        total.update(c)
    assert cf == {t: (total[t], m.df[t]) for t in m.df}


def test_request_reports(spark, case):
    folder, _, _, m, reqs = case
    q = {rid: m.query_terms(r["query_text"]) for rid, r in reqs.items()}
    answerable = {rid: bool(t) and all(m.df.get(x, 0) > 0 for x in t) for rid, t in q.items()}
    got = {r.query_id: (r.terms, r.unknown, r.answerable) for r in searching.answerable_queries(spark, folder).collect()}
    assert got == {rid: (len(t), sum(1 for x in t if m.df.get(x, 0) == 0), answerable[rid]) for rid, t in q.items()}
    zero = {r.request_id: (r.reason, r.unknown_terms) for r in searching.zero_result_requests(spark, folder).collect()}
    want = {}
    for rid, r in reqs.items():
        unknown = sum(1 for x in q[rid] if m.df.get(x, 0) == 0)
        if _k(r["top_k"]) is None:
            want[rid] = ("bad_top_k", unknown)
        elif not q[rid]:
            want[rid] = ("no_terms", unknown)
        elif unknown:
            want[rid] = ("unknown_term", unknown)
    assert zero == want
    cov = {r.request_id: (r.tokens, r.terms, r.known) for r in searching.query_term_coverage(spark, folder).collect()}
    assert cov == {
        rid: (
            len(tokens(r["query_text"].encode("utf-8"))) if r["query_text"] is not None else 0,
            len(q[rid]),
            sum(1 for x in q[rid] if m.df.get(x, 0) > 0),
        )
        for rid, r in reqs.items()
    }
    ans = defaultdict(list)
    for r in searching.answer_request_log(spark, folder).collect():
        ans[r.query_id].append((r.rank, r.doc_id))
    for rid, r in reqs.items():
        k = _k(r["top_k"])
        expect = m.rank(r["query_text"], k=k) if k else []
        assert [d for _, d in sorted(ans.get(rid, []))] == expect, rid


def test_score_breakdown_reproduces_scores(spark, case):
    folder = case[0]
    scores = {(r.query_id, r.rank): r.score for r in searching.search(spark, folder).collect()}
    parts = defaultdict(list)
    for r in searching.score_breakdown(spark, folder).collect():
        parts[(r.query_id, r.rank)].append((r.q_weight, r.d_weight))
    assert parts.keys() == scores.keys()
    for key, rows in parts.items():
        qd = sum(a * b for a, b in rows)
        value = math.sqrt(qd) / (math.sqrt(sum(a * a for a, _ in rows)) * math.sqrt(sum(b * b for _, b in rows)))
        assert value == pytest.approx(scores[key], rel=1e-9)


def test_search_cost(spark, case):
    folder, _, _, m, reqs = case
    want = {}
    for rid, r in reqs.items():
        terms = set(m.query_terms(r["query_text"]))
        if not terms or any(m.df.get(t, 0) == 0 for t in terms):
            want[rid] = (0, 0, None, None)
            continue
        postings = sum(m.df[t] for t in terms)
        top = min(terms, key=lambda t: (-m.df[t], t))
        want[rid] = (len({d for t in terms for d in m.postings[t]}), postings, top, pytest.approx(m.df[top] / postings))
    rows = searching.search_explain_plan(spark, folder).collect()
    assert len(rows) == len(want)
    assert {r.query_id: (r.candidates, r.postings, r.top_term, r.top_share) for r in rows} == want


def test_counts_and_weights(spark, case):
    folder, _, _, m, _ = case
    counts = {(d, t): n for d, c in m.counts.items() for t, n in c.items()}
    assert {(r.doc_id, r.term): r.n for r in indexing.term_counts(spark, folder).collect()} == counts
    assert {r.term for r in indexing.vocabulary(spark, folder).collect()} == set(m.df)
    assert {(r.doc_id, r.term): r.weight for r in indexing.tfidf(spark, folder).collect()} == pytest.approx(m.weights)
    assert {r.doc_id: r.norm for r in indexing.document_norms(spark, folder).collect()} == pytest.approx(m.norm)
