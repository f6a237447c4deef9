"""Packing whole documents by the best-two-fit plan."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termwise.llm import best_fit


def placed(counts, capacity):
    """The plan carried out: per sequence the offsets and lengths in it."""
    plan, sequences = best_fit.plan(counts, capacity), {}
    for length, count in enumerate(counts.tolist()):
        rows = plan[plan[:, 0] == length]
        for rank in range(count):
            _, first, sequence, uses, offset = rows[np.searchsorted(rows[:, 1], rank, "right") - 1].tolist()
            sequences.setdefault(sequence + (rank - first) // uses, []).append((offset + (rank - first) % uses * length, length))
    return sequences


def one_by_one(counts, capacity):
    """The lengths in each sequence, filled document by document."""
    left, out = [n for n, count in enumerate(counts.tolist()) for _ in range(count)], []
    while left:
        room, taken = capacity, []
        for length in sorted(left, reverse=True):
            if length <= room:
                taken.append(length)
                room -= length
        for length in taken:
            left.remove(length)
        pairs = [(x + y, x) for i, x in enumerate(left) for y in left[:i] if x + y <= room + taken[-1]] if room else []
        if pairs and max(pairs)[0] > taken[-1]:
            total, longer = max((total, max(x, total - x)) for total, x in pairs)
            left.append(taken.pop())
            taken += [longer, total - longer]
            left.remove(longer)
            left.remove(total - longer)
        out.append(sum(taken))
    return out


@settings(max_examples=150, deadline=None)
@given(st.integers(3, 30).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), min_size=1, max_size=40))))
def test_the_plan_fills_sequences_like_document_by_document(case):
    capacity, lengths = case
    counts = np.bincount(lengths, minlength=capacity + 1)
    sequences = placed(counts, capacity)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) == len(one_by_one(counts, capacity))


def test_two_documents_replace_the_shortest_one():
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    # Greedily 6 and 3 leave one place; 2 and 2 leave none.
    assert best_fit.filling(counts, 10) == {6: 1, 2: 2}


def test_the_plan_does_not_grow_with_the_number_of_documents():
    lengths = np.clip(np.random.default_rng(3).lognormal(5, 1.3, 20_000).astype(int), 1, 4096)
    counts = np.bincount(lengths, minlength=4097)
    plan = best_fit.plan(counts * 10**6, 4096)
    assert len(plan) < 40_000
    assert plan[:, 2].max() + 1 <= 1.001 * (counts * np.arange(4097)).sum() * 10**6 / 4096


@pytest.fixture(scope="module")
def words():
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def test_documents_are_packed_whole(spark, odd_documents, odd_texts, words):
    tokenizer = Tokenizer.from_file(words)
    # A third of the rows has one length, and columns that clash with new ones.
    same = spark.range(100, 110).select(F.col("id").alias("doc_id"), F.lit("twice told").alias("text"))
    documents = odd_documents.select("doc_id", "text").unionByName(same).unionByName(same)
    pieces = best_fit.tokenised_pieces(documents, words, 300).withColumns({"offset": F.lit("x"), "rank": F.lit(1)})
    got = best_fit.pack(pieces, 300).collect()
    texts = dict(odd_texts) | {i: "twice told" for i in range(100, 110)}
    expected = []
    for i, text in [*texts.items(), *((i, texts[i]) for i in range(100, 110))]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, best_fit.END_OF_TEXT]
        expected += [(i, n, start, ids[start : start + 300]) for n, start in enumerate(range(0, len(ids), 300))]
    assert sorted((r.doc_id, r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted(expected)
    places = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for row in places.values():
        assert [o for o, _ in sorted(row)] == [0, *np.cumsum([n for _, n in sorted(row)])[:-1].tolist()]
        assert sum(n for _, n in row) <= 300


def test_no_documents_give_no_pieces(no_documents, words):
    assert best_fit.pack(best_fit.tokenised_pieces(no_documents, words)).collect() == []


def test_words_are_encoded_as_in_whole_texts(words):
    tokenizer, parts = Tokenizer.from_file(words), best_fit.word_encoder(words)
    for text in ["ΟΔΟΣ ΑΣ Σ", "é ́x\ń", "it's 12,5% <|endoftext|> a<|endoftext|>b", " \t x y\x1cz\r\n", "İI ŉ ﬁ"]:
        joined = b"".join(parts.encoded([text.replace("\n", " ").split(" ")])[0])
        assert np.frombuffer(joined, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
