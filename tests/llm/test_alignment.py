"""Aligned tokens of two tokenizers against a plain merge."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termwise.llm import alignment
from termwise.llm.steps import written


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)), st.integers(1, 9))
def test_pieces_of_any_size_find_the_common_ends(a, b, most):
    a, b = np.array(sorted(a), np.int64), np.array(sorted(b), np.int64)
    in_a, in_b = alignment.common_ends(a, b, most)
    assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
    i, j = alignment.merge_borders(a, b, most)
    assert (np.diff(i + j) <= most).all() and (i[-1], j[-1]) == (len(a), len(b))


def plainly(texts, files):
    """Groups and links of each text, token by token."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    entries = alignment.byte_level_entries(files[0]), alignment.piece_entries(b)
    out = {}
    for i, text in texts:
        sides = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        if text and any(b"".join(e[t] for t in ids) != f" {text}".encode() for ids, e in zip(sides, entries, strict=True)):
            sides = [[], []]
        at, groups, links = [0, 0], [], []
        group = [[], []]
        places = [0, 0]
        while places[0] < len(sides[0]) or places[1] < len(sides[1]):
            side = 0 if at[0] <= at[1] else 1
            token = sides[side][places[side]]
            places[side] += 1
            at[side] += len(entries[side][token])
            group[side].append(token)
            if at[0] == at[1]:
                links.append((group[0][-1], group[1][-1]))
                groups.append("|".join(",".join(map(str, g)) for g in group))
                group = [[], []]
        out[i] = (len(sides[0]), len(sides[1]), links, ";".join(groups))
    return out


def test_documents_equal_a_plain_merge(spark, odd_documents, odd_texts, files):
    more = ["<|endoftext|> <s> </s>", "a▁b", "\x00 \x1c\r\n x", "  two  spaces ", "中文 и é 😀😀", " "]
    texts = [*odd_texts, *enumerate(more, 100)]
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(texts[len(odd_texts) :], "doc_id long, text string"))
    expected = plainly(texts, files)
    counts = Counter(link for *_, links, _ in expected.values() for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = alignment.with_link_counts(written(alignment.alignments(documents, *files), "test-alignment"))
    got = {r.doc_id: tuple(r)[1:] for r in rows.collect()}
    assert got == {
        i: (n_a, n_b, len(links), groups, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
        for i, (n_a, n_b, links, groups) in expected.items()
    }
    assert got[101] == (0, 0, 0, "", 0, 0)


def test_no_documents_give_no_rows(no_documents, files):
    assert alignment.with_link_counts(alignment.alignments(no_documents, *files)).collect() == []


def test_counts_do_not_depend_on_how_links_are_cut(spark, odd_documents, files, monkeypatch):
    aligned = written(alignment.alignments(odd_documents, *files), "test-alignment")
    whole = sorted(map(str, alignment.with_link_counts(aligned).collect()))
    monkeypatch.setattr(alignment, "_BATCH_BYTES", 64)
    assert sorted(map(str, alignment.with_link_counts(aligned).collect())) == whole
