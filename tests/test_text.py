"""Tokenizer, stop-word and stemmer behaviour on edge cases."""

import pytest
from porter2_oracle import stem

from termwise.functions.stemmer import stem_tokens
from termwise.functions.text import tokens_of_bytes, tokens_of_text

# Inputs made up for the test.
CASES = [
    ("Don't e-mail café_2 £3.50!".encode("utf-8"), ["don", "t", "e", "mail", "caf", "_2", "3", "50"]),
    ("aKb İx".encode("utf-8"), ["a", "b", "x"]),
    ("£100 cafés".encode("latin-1"), ["100", "caf", "s"]),
    (b"", []),
    (None, []),
    (b"\xef\xbb\xbfHello\r\nWORLD\r\n", ["hello", "world"]),
]


@pytest.mark.parametrize("content,expected", CASES)
def test_tokens_of_bytes(spark, content, expected):
    df = spark.createDataFrame([(content,)], "c binary")
    assert df.select(tokens_of_bytes("c").alias("t")).first().t == expected


def test_text_and_bytes_agree(spark):
    text = "Ünïcode DRIVING drives_x 42 K"
    df = spark.createDataFrame([(text, text.encode("utf-8"))], "s string, b binary")
    row = df.select(tokens_of_text("s").alias("a"), tokens_of_bytes("b").alias("b")).first()
    assert row.a == row.b == ["n", "code", "driving", "drives_x", "42"]


KNOWN_STEMS = {
    "caresses": "caress", "ponies": "poni", "ties": "tie", "cats": "cat", "feed": "feed", "agreed": "agre",
    "plastered": "plaster", "motoring": "motor", "sing": "sing", "conflated": "conflat", "troubled": "troubl",
    "sized": "size", "hopping": "hop", "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz",
    "failing": "fail", "filing": "file", "happy": "happi", "sky": "sky", "generously": "generous",
    "consignment": "consign", "knightly": "knight", "dissuading": "dissuad", "democracy": "democraci",
    "driving": "drive", "relational": "relat", "skies": "sky", "dying": "die", "news": "news", "innings": "inning",
    "proceeding": "proceed", "communication": "communic", "arsenal": "arsenal", "gas": "gas", "by": "by",
    "test_2": "test_2", "1990s": "1990s", "crying": "cri", "sayings": "say", "abilities": "abil",
    "realize": "realiz", "realizer": "realiz", "realization": "realiz", "hoping": "hope",
}


def test_known_stems(spark):
    df = spark.createDataFrame([(w,) for w in KNOWN_STEMS], "token string")
    got = {r.token: r.term for r in stem_tokens(df).collect()}
    assert got == KNOWN_STEMS
    assert {w: stem(w) for w in KNOWN_STEMS} == KNOWN_STEMS


def test_stemmer_agrees_with_plain_python_on_corpus_vocabulary(spark, data_root):
    from termwise.plans.indexing import corpus_index

    idx = corpus_index(spark, f"{data_root}/sf0.1")
    fresh = stem_tokens(idx.dictionary.select("token"))
    rows = fresh.collect()
    assert len(rows) == idx.dictionary.count() > 10_000
    bad = [(r.token, r.term, stem(r.token)) for r in rows if stem(r.token) != r.term]
    assert bad == []
