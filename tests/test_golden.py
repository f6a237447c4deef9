"""Hand-worked golden corpus: weights, both scorers, ties and rejected queries."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termwise.plans import indexing, searching
from termwise.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Documents, stop words and queries below are made up for the test.
DOCS = {
    "001.txt": "Ink helps drive democracy in Asia.",
    "002.txt": "The ink, the INK and the yellow ink!",
    "003.txt": "Asia limits driving; driving limits Asia.",
    "004.txt": "It is the...",
    "005.txt": "Dissuading four persons",
    "006.txt": "The ink, the INK and the yellow ink!",
}
# Files that are not documents of the folder: none may count in N.
NOT_DOCS = {"corpus/B.TXT": b"ink", "corpus/n.md": b"ink", "corpus/sub/x.txt": b"ink", "corpus/gone.txt": None}
STOP = [" The ", "in", "and", "it", "IS", "the", ""]
QUERIES = {
    1: "Ink helps drive democracy in Asia asia",
    2: "ink",
    3: "Ink bananas helps amber drive drive democracy in Asia",
    4: "in the",
    5: "yellow ink persons",
}


def _arrow_schema(name):
    types = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "timestamp": pa.timestamp("us", tz="UTC")}
    return pa.schema([(f.name, types[f.dataType.simpleString()]) for f in SCHEMAS[name].fields])


def _write_tables(queries):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = [
        {"path": f"corpus/{n}", "file_name": n, "size_bytes": len(t), "modified_at": T0, "content": t.encode()}
        for n, t in DOCS.items()
    ] + [
        {"path": p, "file_name": p.rsplit("/", 1)[-1], "size_bytes": len(c or b""), "modified_at": T0, "content": c}
        for p, c in NOT_DOCS.items()
    ]
    tables = {
        "corpus_files": files,
        "stop_words": [{"word": w} for w in STOP],
        "search_requests": [
            {"request_id": q, "query_text": t, "top_k": None, "submitted_at": T0} for q, t in queries.items()
        ],
        "corpus_changes": [],
    }
    for name, rows in tables.items():
        schema = _arrow_schema(name)
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(d, f"{name}.parquet"))
    return d


@pytest.fixture(scope="module")
def golden_dir():
    return _write_tables(QUERIES)


EXPECTED_WEIGHTS = {
    ("001.txt", "asia"): 0.120412, ("001.txt", "drive"): 0.120412, ("001.txt", "democraci"): 0.169020,
    ("001.txt", "help"): 0.169020, ("001.txt", "ink"): 0.095424,
    ("002.txt", "ink"): 0.357841, ("006.txt", "ink"): 0.357841,
    ("002.txt", "yellow"): 0.150515, ("006.txt", "yellow"): 0.150515,
    ("003.txt", "asia"): 0.200687, ("003.txt", "drive"): 0.200687, ("003.txt", "limit"): 0.281699,
    ("005.txt", "dissuad"): 0.281699, ("005.txt", "four"): 0.281699, ("005.txt", "person"): 0.281699,
}


def test_weights(spark, golden_dir):
    got = {(r.doc_id, r.term): r.weight for r in indexing.build_index(spark, golden_dir).collect()}
    assert got.keys() == EXPECTED_WEIGHTS.keys()
    for k, w in EXPECTED_WEIGHTS.items():
        assert got[k] == pytest.approx(w, abs=1e-6)
    stats = indexing.corpus_stats(spark, golden_dir).first()
    assert (stats.documents, stats.documents_with_terms, stats.total_terms, stats.vocabulary_size) == (6, 5, 22, 10)


def test_empty_document_reason(spark, golden_dir):
    rows = indexing.empty_documents(spark, golden_dir).collect()
    assert [(r.doc_id, r.reason) for r in rows] == [("004.txt", "stop_words_only")]


OVERLAP = {
    1: [("001.txt", 1.021289), ("003.txt", 1.222648), ("002.txt", 1.671687), ("006.txt", 1.671687)],
    2: [("002.txt", 1.671687), ("006.txt", 1.671687), ("001.txt", 3.237208)],
    5: [("002.txt", 1.298689), ("006.txt", 1.298689), ("005.txt", 1.884114), ("001.txt", 3.237208)],
}
COSINE = {
    1: [("001.txt", 0.954674), ("003.txt", 0.486725), ("002.txt", 0.236151), ("006.txt", 0.236151)],
    2: [("002.txt", 0.921778), ("006.txt", 0.921778), ("001.txt", 0.309208)],
    5: [("002.txt", 0.589485), ("006.txt", 0.589485), ("005.txt", 0.427224), ("001.txt", 0.129178)],
}


def _ranked(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.doc_id, round(r.score, 6)))
    return out


def test_overlap_search(spark, golden_dir):
    assert _ranked(searching.search(spark, golden_dir)) == OVERLAP


def test_cosine_search(spark, golden_dir):
    assert _ranked(searching.search_cosine(spark, golden_dir)) == COSINE


def test_ignore_unknown_answers_query_three_like_query_one(spark, golden_dir):
    got = _ranked(searching.search_ignore_unknown(spark, golden_dir))
    assert got[3] == OVERLAP[1] and got[1] == OVERLAP[1]
    assert 4 not in got


def test_rejections(spark, golden_dir):
    got = {r.request_id: (r.reason, r.unknown_terms) for r in searching.zero_result_requests(spark, golden_dir).collect()}
    assert got == {3: ("unknown_term", 2), 4: ("no_terms", 0)}


def test_top_k_is_prefix(spark, golden_dir):
    k2 = _ranked(searching.rank_top_k(spark, golden_dir, k=2))
    assert all(k2[q] == OVERLAP[q][:2] for q in OVERLAP)


# Variants of queries 2 and 5 (made up for the test): words repeated, and
# case and spacing changed.
VARIANTS = {2: "ink", 12: "INK  ink", 5: "yellow ink persons", 15: " YELLOW\tInk  PERSONS ", 25: "Yellow yellow INK ink persons Persons"}


def test_case_spacing_and_repetition_laws(spark):
    d = _write_tables(VARIANTS)
    overlap = _ranked(searching.search(spark, d))
    cosine = _ranked(searching.search_cosine(spark, d))
    assert overlap[15] == overlap[5] and cosine[15] == cosine[5]
    assert [doc for doc, _ in overlap[12]] == [doc for doc, _ in overlap[2]]
    assert cosine[12] == cosine[2]
    assert cosine[25] == cosine[5]
