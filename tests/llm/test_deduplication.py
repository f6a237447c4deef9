"""Deduplication and similarity against brute force over small texts."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from termwise.llm import jaccard_join, substring_dedup, suffix_dedup
from termwise.llm.hashing import window_minima

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def test_word_passages(odd_documents, odd_texts):
    words = {i: WORD.findall((t or "").encode()) for i, t in odd_texts}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    got = {r.doc_id: r for r in substring_dedup.without_repeats(odd_documents).collect()}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(w), len(gone), kept)


def test_repeated_bytes(odd_documents, odd_texts):
    data = {i: (t or "").encode() for i, t in odd_texts}
    seen = Counter(hash(b[k : k + 400]) for b in data.values() for k in range(len(b) - 399))
    got = {r.doc_id: r for r in suffix_dedup.without_repeats(odd_documents).collect()}
    for i, b in data.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 399):
            if seen[hash(b[k : k + 400])] > 1:
                gone[k : k + 400] = b"\1" * 400
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(b), sum(gone), spans, kept)


def test_similar_documents(odd_documents, odd_texts):
    sets = {}
    for i, t in odd_texts:
        w = WORD.findall((t or "").encode().lower())
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    linked = {i: {j for j, b in sets.items() if i != j and a and 100 * len(a & b) >= 85 * len(a | b)} for i, a in sets.items()}
    component = {}
    for i in sets:
        todo = [] if i in component else [i]
        while todo:
            j = todo.pop()
            if j not in component:
                component[j] = i
                todo += linked[j]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard_join.similar_documents(odd_documents, 4, 85).collect()}
    assert got == {i: (len(s), component[i], len(linked[i])) for i, s in sets.items()}


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_similar_sets_share_a_signature(share):
    common = np.random.default_rng(4).random(jaccard_join.COUNTERS) < share
    rng = np.random.default_rng(7)
    similar = 0
    for percent in (80, 85):
        for size in [*range(1, 60), 200, 1000] * 5:
            a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            for kept in range(size * percent // 100, size + 1, 1 + size // 20):
                b = np.concatenate([a[:kept], rng.integers(0, 1 << 63, rng.integers(0, size // 8 + 1), dtype=np.uint64)])
                if kept and 100 * kept >= percent * (size + len(b) - kept):
                    similar += 1
                    signs = [jaccard_join.signatures(np.unique(s), percent, common) for s in (a, b)]
                    assert np.isin(*signs).any(), (percent, size, kept, len(b))
    assert similar > 1000


def test_large_families_are_divided_into_similar_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 16)
    rng, sets = np.random.default_rng(5), []
    for size in [3, 9, 40, 300, 3000] * 12:
        base = rng.integers(0, 1 << 64, size, dtype=np.uint64)
        sets += [np.unique(base), np.unique(np.concatenate([base[size // 10 :], rng.integers(0, 1 << 64, size // 20, dtype=np.uint64)]))]
    # One family, as if signatures had chained all sets together, and a small one.
    rows = [(i // 119, i, 10, *jaccard_join.part_marks(s, 80)) for i, s in enumerate(sets)]
    schema = "family long, node long, characters long, band int, marks binary, next_marks binary"
    family = {r.node: r.family for r in jaccard_join.divided(spark.createDataFrame(rows, schema), 80).collect()}
    assert family.pop(119) == 1
    similar = lambda a, b: 5 * len(np.intersect1d(a, b)) >= 4 * len(np.union1d(a, b))
    pairs = [i for i in range(0, 118, 2) if similar(sets[i], sets[i + 1])]
    assert len(pairs) > 40 and all(family[i] == family[i + 1] for i in pairs)
    assert max(Counter(family.values()).values()) < 16


def test_similar_documents_in_many_blocks(spark, monkeypatch):
    rng, texts = np.random.default_rng(6), []
    for i in range(60):
        words = [f"made{n}" for n in rng.integers(0, 4000, 20 + 5 * i)]
        texts += [" ".join(words), " ".join([*words[:-1], "up"]), " ".join([*words[: len(words) // 2], *texts[:1]])]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").cache()
    whole = sorted(tuple(r)[1:3] + tuple(r)[4:] for r in jaccard_join.similar_documents(documents, 4, 80).collect())
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 20)
    assert sorted(tuple(r)[1:3] + tuple(r)[4:] for r in jaccard_join.similar_documents(documents, 4, 80).collect()) == whole
    assert sum(r[-1] for r in whole) >= 100


def test_empty_tables(no_documents):
    assert substring_dedup.without_repeats(no_documents).collect() == []
    assert suffix_dedup.without_repeats(no_documents).collect() == []
    assert jaccard_join.similar_documents(no_documents, 4, 85).collect() == []


def test_a_common_phrase_fills_no_shard(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 4000)
    phrase = " ".join(f"common{i}" for i in range(12))
    # Made up: every fourth text also repeats the word before the phrase, and so a window.
    texts = [(i, f"{' '.join(f'a{i}x{j}' for j in range(9))} b{i if i % 4 else 0} {phrase} {' '.join(f'c{i}x{j}' for j in range(9))}") for i in range(2000)]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(3).cache()
    asked = substring_dedup.shared_passages(documents, 13).filter("NOT done").select("row", "start", "crowded")
    sizes = [r[1] for r in substring_dedup.dealt_passages(documents, asked, 13).groupBy("shard").agg(F.sum(F.length("words"))).collect()]
    assert len(sizes) > 4 and max(sizes) < 2 * sum(sizes) / len(sizes)
    removed = {r.doc_id: r.n_removed for r in substring_dedup.without_repeats(documents).collect()}
    assert removed == {i: 13 if i and i % 4 == 0 else 0 for i in range(2000)}


def test_window_minima_of_very_long_texts():
    hashes = np.random.default_rng(3).integers(0, 1 << 64, (1 << 24) + 5000, dtype=np.uint64)
    places = window_minima(hashes, 8)
    assert len(places) == len(hashes) - 7
    for start in (0, (1 << 24) - 3000, len(hashes) - 4000):
        part = hashes[start : start + 4000]
        assert (places[start : start + 3993] == start + window_minima(part, 8)).all()
