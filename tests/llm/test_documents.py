"""Packing, secrets, benchmark passages and the quality classifier."""

import base64
import gzip
import zlib
from collections import defaultdict
from urllib.parse import quote

import numpy as np
from termwise.llm import decontamination, packing, quality, secret_scan


def test_packing_keeps_every_token_once(odd_documents, odd_texts, tokenizer):
    encoding = packing.load_tokenizer(tokenizer)
    rows = packing.packed_documents(odd_documents, tokenizer).collect()
    texts, places = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length
        texts[r.doc_id][r.start] = ids.tolist()
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in odd_texts:
        joined = [t for start in sorted(texts[i]) for t in texts[i][start]]
        assert joined == [*encoding.encode_ordinary(text or ""), packing.END_OF_TEXT]
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_LENGTH


def test_packing_hands_only_lengths_to_python(odd_documents, tokenizer):
    pieces = packing.tokenised_pieces(odd_documents, tokenizer)
    plan = packing.pack(pieces, 2)._jdf.queryExecution().executedPlan().toString()
    assert "first_fit(pack_group#" in plan and "MapInPandas" not in plan


def test_first_fit_takes_the_leftmost_sequence_with_room():
    rng, tree, room = np.random.default_rng(1), packing.Tournament(100), []
    for length in rng.integers(1, 101, 500).tolist():
        at = next((i for i, r in enumerate(room) if r >= length), len(room))
        if at == len(room):
            room.append(100)
        assert tree.place(length) == (at, 100 - room[at])
        room[at] -= length


# The credentials below are made up for the tests.
SECRET = "password = abcDEF123456"


def test_secrets_under_layers():
    hidden = [
        quote(SECRET, safe=""),
        "".join(f"\\u{ord(c):04x}" for c in SECRET),
        base64.b64encode(SECRET.encode()).decode(),
        base64.b64encode(gzip.compress(SECRET.encode())).decode(),
        quote(base64.b64encode(base64.b64encode(gzip.compress(SECRET.encode()))).decode(), safe=""),
    ]
    for code in hidden:
        complete, _, spans = secret_scan.scan(f"é before {code} after")
        assert complete
        assert [s[:2] for s in spans] == [("assign", 9)] and spans[0][3] > 0
        assert 9 < spans[0][2] <= 9 + len(code)


def test_secrets_in_base64_broken_into_lines():
    # Made-up text around the secret, so that it crosses a line end or comes late.
    prose = " ".join(f"word{i * 7919 % 9973}" for i in range(60))
    for plain in (f"{prose[:45]} {SECRET} {prose}", f"{prose} {SECRET}"):
        for data in (plain.encode(), gzip.compress(plain.encode()), zlib.compress(plain.encode())):
            code = base64.b64encode(data).decode()
            for width, line_end in ((76, "\n"), (64, "\r\n"), (50, "\n")):
                wrapped = line_end.join(code[i : i + width] for i in range(0, len(code), width))
                for before, after in (("see: ", " end"), ("-----BEGIN DATA-----\n", "\n-----END DATA-----"), ("below\n", "\nThe end")):
                    complete, _, spans = secret_scan.scan(before + wrapped + after)
                    assert complete
                    assert [s[:2] for s in spans] == [("assign", len(before))], (width, before, spans)
                    # A stream says itself where it ends, so a word after it may count as its last line.
                    assert 0 <= spans[0][2] - len(before + wrapped) <= len("\n-----END")


def test_long_streams_are_read_whole():
    # Made-up text around secrets at many places, one of them encoded again.
    prose = " ".join(f"word{i * 7919 % 9973}" for i in range(300))
    inner = base64.b64encode(f"{prose[:900]} {SECRET}".encode()).decode()
    for hidden in (SECRET, inner):
        for place in range(0, 2000, 97):
            plain = f"{prose[:place]} {hidden} {prose}"
            code = base64.b64encode(gzip.compress(plain.encode())).decode()
            wrapped = "\n".join(code[i : i + 76] for i in range(0, len(code), 76))
            for text in (code, wrapped):
                complete, _, spans = secret_scan.scan(text, max_decoded=1500)
                assert complete and [s[:3] for s in spans] == [("assign", 0, len(text))], (place, spans)


def test_open_secrets_and_odd_texts(spark):
    key, digest = "AKIA" + "B2" * 6, "0123456789abcdef" * 2
    rows = [(1, f"{key} Token: short {digest}"), (2, None), (3, ""), (4, "secret=token :abcdefgh1")]
    found = spark.createDataFrame(rows, "id long, text string").select("id", "text", secret_scan.secret_spans("text").alias("f"))
    clean = found.select("id", secret_scan.redacted(found.text, found.f.spans).alias("clean"), "f.spans")
    got = {r.id: r for r in clean.collect()}
    assert [(s.kind, s.start, s.end) for s in got[1].spans] == [("access", 0, 16), ("hex", 30, 62)]
    assert got[1].clean == "[secret] Token: short [secret]"
    assert [got[i].spans for i in (2, 3, 4)] == [[], [], []] and got[2].clean is None


def test_benchmark_passages(spark, odd_documents, odd_texts, no_documents):
    texts = dict(odd_texts)
    items = [(1, " ".join(texts[0].split()[90:115])), (2, "TWO-words!"), (3, None), (4, ""), (5, "absent words here"), (2, "two words")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {}
    for r in decontamination.contamination(odd_documents, bench).join(
        odd_documents.select("doc_id", decontamination.row_key("doc_id", "text").alias("row")), "row"
    ).collect():
        got[r.doc_id] = (r["items"] or [], sorted({w for s in r.hits or [] for w in range(s.start, s.end)}))
    for i, text in odd_texts:
        words, hit, found = decontamination.words(text), set(), set()
        for item, t in items:
            w = decontamination.words(t)
            for window in [w[k : k + 10] for k in range(max(1, len(w) - 9))] if w else []:
                for k in range(len(words) - len(window) + 1):
                    if words[k : k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        found.add(str(item))
        assert got[i] == (sorted(found), sorted(hit)), i
    assert decontamination.contamination(no_documents, bench).collect() == []


def test_quality_on_held_out_documents(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    train, test = labels.filter("doc_id % 3 > 0"), labels.filter("doc_id % 3 = 0")
    rows = quality.scored(documents.join(test.select("doc_id"), "doc_id"), labels.limit(0)).select("keep_probability").distinct().collect()
    assert [r[0] for r in rows] == [1.0]
    scores = quality.scored(documents, train).join(test, "doc_id").toPandas()
    bad = (scores.quality == 0) | (scores.toxic == 1)
    dropped = scores.keep_probability < quality.KEEP_FROM
    assert dropped[bad].mean() > 0.85
    assert dropped[~bad].mean() < 0.03
