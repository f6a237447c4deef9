"""JSON export round trips, index validation and tokenizer properties."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termwise.functions.text import tokens_of_bytes
from termwise.plans import indexing
from termwise.plans.index import SavedIndex


def test_export_index_round_trip(spark, odd_dir):
    exported = {r.doc_id: [(e.term, e.weight) for e in r.vector] for r in indexing.export_index_json(spark, odd_dir).collect()}
    vectors = {r.doc_id: [(e.term, e.weight) for e in r.vector] for r in indexing.document_vectors(spark, odd_dir).collect()}
    assert exported == vectors
    assert all(v == sorted(v) for v in exported.values())


def test_export_corpus_round_trip(spark, odd_dir):
    exported = {r.doc_id: list(r.terms) for r in indexing.export_corpus_json(spark, odd_dir).collect()}
    cleaned = {r.doc_id: list(r.terms) for r in indexing.clean_documents(spark, odd_dir).collect()}
    assert exported == cleaned


class _Tampered(SavedIndex):
    """An index whose weights table has one weight changed and one row doubled."""

    def table(self, name):
        df = super().table(name)
        if name != "weights":
            return df
        first = df.orderBy("doc_id", "term").limit(1)
        bumped = first.withColumn("weight", F.col("weight") * 2)
        rest = df.join(first.select("doc_id", "term"), ["doc_id", "term"], "left_anti")
        return rest.unionByName(bumped).unionByName(rest.limit(1))


TOKEN = re.compile(rb"[A-Za-z0-9_]+")


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.binary(max_size=60), min_size=1, max_size=20))
def test_tokens_match_byte_regex(spark, contents):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(contents)], "i int, c binary")
    got = {r.i: r.t for r in df.select("i", tokens_of_bytes("c").alias("t")).collect()}
    for i, c in enumerate(contents):
        want = [m.group(0).decode("ascii").lower() for m in TOKEN.finditer(c)]
        assert got[i] == want
        assert got[i] == [t for t in got[i] if re.fullmatch(r"[a-z0-9_]+", t)]
