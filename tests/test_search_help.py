"""Spelling suggestions, snippets and folder reading against plain code."""

import os
from collections import defaultdict

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from plain_model import Index, scan, stop_set, tokens

from termwise.operators.spelling import CLOSEST_WORDS_SQL, closest_words
from termwise.plans import searching
from termwise.sources.corpus import CorpusFolderNotFound
from termwise.sources.folder import read_folder


def closest(asked, known):
    """``word: (distance, suggestion)``, from comparing all words."""
    words = pd.DataFrame({"word": sorted(asked)}), pd.DataFrame(known.items(), columns=["word", "df"])
    with duckdb.connect() as connection:
        for name, table in zip(("asked", "known"), words, strict=True):
            connection.register(name, table)
        return {word: (distance, suggestion) for word, suggestion, distance in connection.sql(CLOSEST_WORDS_SQL).fetchall()}


@pytest.fixture(scope="module")
def odd(odd_dir):
    rows = {name: pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist() for name in ("corpus_files", "stop_words", "search_requests")}
    docs = scan(rows["corpus_files"])
    return docs, Index(docs, stop_set(r["word"] for r in rows["stop_words"])), {r["request_id"]: r for r in rows["search_requests"]}


def test_closest_words_of_every_kind(spark):
    # Short words over few letters have every kind of neighbour.
    words = ["", *"ab", *(x + y for x in "abc" for y in "abc"), "abcabc", "bcabca", "abccba", "aabbccaabb", "aabbccaab", "abbccaabbc", "x" * 300, "x" * 299 + "y"]
    known = {w: n % 3 for n, w in enumerate(words) if w}
    asked = ["a", "d", "de", "abcd", "abcab", "cabcab", "acbacb", "abbccaabb", "aabbccaabbcc", "bbccaabb", "x" * 298, "zzzzzz"]
    got = closest_words(spark.createDataFrame([(w,) for w in asked], "word string"), spark.createDataFrame(list(known.items()), "word string, df long"))
    assert {r.word: (r.distance, r.suggestion) for r in got.collect()} == closest(asked, known)


def test_keys_of_words_are_never_broadcast(spark):
    asked, known = (spark.range(20).selectExpr("concat('word', id) AS word", "id AS df") for _ in range(2))
    found = closest_words(asked.select("word"), known)
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_spelling_suggestions(spark, odd_dir, odd):
    _, model, requests = odd
    known = {token: model.df[term] for token, term in model.dictionary.items()}
    asked = defaultdict(set)
    for i, r in requests.items():
        for token in tokens((r["query_text"] or "").encode()):
            if token not in model.stop and not model.df.get(next(iter(model.query_terms(token)))):
                asked[token].add(i)
    expected = {w: (suggestion, distance, len(asked[w])) for w, (distance, suggestion) in closest(asked, known).items()}
    got = {r.word: tuple(r)[1:] for r in searching.spelling_suggestions(spark, odd_dir).collect()}
    assert expected and got == expected


@pytest.mark.parametrize("width", [20, 3])
def test_result_snippets(spark, odd_dir, odd, width):
    docs, model, requests = odd
    results = {(r.query_id, r.rank): r.doc_id for r in searching.search(spark, odd_dir).collect()}
    got = {(r.query_id, r.rank): tuple(r)[2:] for r in searching.result_snippets(spark, odd_dir, width).collect()}
    assert got.keys() == results.keys() and got
    words = {d: tokens(docs[d]) for d in set(results.values())}
    seen = {}
    for key, doc in results.items():
        query = model.query_terms(requests[key[0]]["query_text"])
        case = doc, tuple(sorted(query))
        if case not in seen:
            terms = [model.dictionary.get(w) if model.dictionary.get(w) in query else None for w in words[doc]]
            starts = [i for i, t in enumerate(terms) if t]
            matched, start = max((len(set(terms[i : i + width]) - {None}), -i) for i in starts)
            seen[case] = (doc, -start, matched, " ".join(words[doc][-start : -start + width]))
        assert got[key] == seen[case]


def test_answers_are_cut_before_the_shuffle(spark, odd_dir):
    answers = searching.answer_request_log(spark, odd_dir)
    assert "WindowGroupLimit" in answers._jdf.queryExecution().toString()


def test_a_folder_comes_back_byte_for_byte(spark, tmp_path):
    files = {
        "a.txt": b"plain", "_hidden.txt": b"\x00\xff", ".dot": b"x", "empty.txt": b"", "a b+c%20é.txt": b"odd name", "deep/er/_x/中.txt": b"1" * 70_000,
        "deep/a.txt": b"plain", "packed.gz": b"not packed",
    }
    root = tmp_path / "files +%41"
    for path, content in files.items():
        os.makedirs((root / path).parent, exist_ok=True)
        (root / path).write_bytes(content)
    for folder in (str(root), f"file:{root}/", f"file://{root}"):
        rows = read_folder(spark, folder).collect()
        assert {r.path: bytes(r.content) for r in rows} == files and len(rows) == len(files)
        assert all(r.size_bytes == len(r.content) and r.file_name == r.path.rsplit("/", 1)[-1] and r.modified_at for r in rows)
    (tmp_path / "none").mkdir()
    assert read_folder(spark, str(tmp_path / "none")).collect() == []
    with pytest.raises(CorpusFolderNotFound):
        read_folder(spark, str(tmp_path / "missing"))
