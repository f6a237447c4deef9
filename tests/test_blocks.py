"""Scoring by blocks of documents against all pairs in plain Python."""

import math
import random

import pyarrow as pa
import pytest
from test_golden import QUERIES, _write_tables

from termwise.operators import blocks
from termwise.operators import retrieval as rt


@pytest.fixture(scope="module")
def case(spark):
    rng = random.Random(5)
    held = {f"d{i:02}": {t: rng.choice([0.1, 0.2, 0.7]) for t in rng.sample("abcdefgh", rng.randint(1, 5))} for i in range(60)}
    asked = {q: {t: float(rng.randint(1, 2)) for t in rng.sample("abcdefgh", rng.randint(1, 3))} for q in range(30)}
    weights = spark.createDataFrame([(d, t, w) for d, row in held.items() for t, w in row.items()], "doc_id string, term string, weight double")
    queries = spark.createDataFrame([(q, t, w) for q, row in asked.items() for t, w in row.items()], "qkey long, term string, q_weight double")
    scores = {}
    for q, terms in asked.items():
        for d, row in held.items():
            if both := terms.keys() & row.keys():
                qd, qq, dd = (sum(f(terms[t], row[t]) for t in both) for f in (lambda a, b: a * b, lambda a, b: a * a, lambda a, b: b * b))
                scores.setdefault(q, {})[d] = math.sqrt(qd) / (math.sqrt(qq) * math.sqrt(dd))
    return queries, weights, scores


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_DOCUMENTS", 9)


def _first(scores, n):
    return [d for d, _ in sorted(scores.items(), key=lambda kv: (round(kv[1], 9), kv[0]))[:n]]


def test_first_documents_of_all_blocks_with_a_depth_per_query(spark, case):
    queries, weights, scores = case
    depths = {q: q % 7 + 1 for q in scores}
    found = {}
    for r in rt.overlap_top(queries, weights, spark.createDataFrame(list(depths.items()), "qkey long, depth int")).orderBy("rank").collect():
        found.setdefault(r.qkey, []).append(r.doc_id)
    assert found == {q: _first(row, depths[q]) for q, row in scores.items()}


def test_every_score_and_the_number_of_candidates(case):
    queries, weights, scores = case
    found = {(r.qkey, r.doc_id): r.score for r in rt.overlap_scores(queries, weights).collect()}
    assert found == pytest.approx({(q, d): s for q, row in scores.items() for d, s in row.items()})
    assert {r.qkey: r.candidates for r in rt.candidate_counts(queries, weights).collect()} == {q: len(row) for q, row in scores.items()}


def test_candidates_of_common_and_rare_terms(spark, monkeypatch):
    rng = random.Random(8)
    monkeypatch.setattr(blocks, "BLOCK_DOCUMENTS", 300)
    # Terms from very common to rare, so that both ways to keep them occur.
    held = {f"d{i:03}": {t for t in range(12) if rng.random() < 0.7 ** (t + 1)} for i in range(400)}
    asked = {q: set(rng.sample(range(12), rng.randint(1, 4))) for q in range(40)}
    weights = spark.createDataFrame([(d, str(t), 1.0) for d, row in held.items() for t in row], "doc_id string, term string, weight double")
    queries = spark.createDataFrame([(q, str(t)) for q, row in asked.items() for t in row], "qkey long, term string")
    found = {r.qkey: r.candidates for r in rt.candidate_counts(queries, weights).collect()}
    expected = {q: sum(1 for row in held.values() if row & terms) for q, terms in asked.items()}
    assert found == {q: n for q, n in expected.items() if n}


def test_documents_with_any_term_are_counted_as_bits():
    terms = pa.array([[{"t": t, "w": 1.0} for t in range(5) if i % (t * t * 9 + 1) == 0] for i in range(700)])
    holders = blocks.Holders(terms, None)
    assert set(holders.common) == {0, 1, 2} and set(holders.rare) == {3, 4}
    for asked in ([0], [1], [3, 4], [1, 3, 9], [2, 4]):
        assert holders.met(asked, None) == sum(any(i % (t * t * 9 + 1) == 0 for t in asked if t < 5) for i in range(700))


@pytest.fixture(scope="module")
def folder():
    return _write_tables(QUERIES)
