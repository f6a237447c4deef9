"""Web archives, URL rules and vector search."""

import gzip
import hashlib

import numpy as np

from termwise.llm import multi_index, url_filter, warc
from termwise.session import fresh_dir


def test_archives_round_trip(spark):
    # Payloads made up for the test; one looks like archive records itself.
    tricky = "WARC/1.1\r\nContent-Length: 5\r\n\r\n\r\n0\r\n\r\n" * 40
    html = [None, "", "short", "short", "é" * 60, "é" * 60, tricky, "long text " * 20_000, "é" * 60]
    pages = spark.createDataFrame([(i, f"http://a/{i}", h, 5) for i, h in enumerate(html)], "page_id long, url string, html string, segment int")
    path = fresh_dir(spark, "test-warc")
    warc.write_archives(pages, path, segment_bytes=1000)
    got = {int(r.page): r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        data, r = (h or "").encode(), got[i]
        assert r.complete and r.payload_bytes == len(data) and r.payload_digest == hashlib.sha256(data).hexdigest()
        assert (r.record_type, r.refers_to) == (("revisit", "4") if i in (5, 8) else ("response", None))
        assert bytes(r.payload) == (b"" if i in (5, 8) else data)


def test_missing_segment_is_reported(spark):
    records = list(warc.page_records("1", "http://a", b"x" * 5000, hashlib.sha256(b"x" * 5000).hexdigest(), None, 1000))
    headers = [h for h, _, _ in warc.parse_records(gzip.compress(b"".join(records[:2])) + gzip.compress(b"".join(records[2:])))]
    assert [h.get("warc-segment-number") for h in headers] == ["1", "2", "3", "4", "5", "6"]
    assert warc.unchunked(warc.chunked(b"x" * 5000)) == b"x" * 5000
    assert warc.unchunked(warc.chunked(b"x" * 5000)[:3000]) is None


def test_broken_records_hide_no_others(spark):
    # Archives made up for the test, damaged on purpose.
    def pages(first, size, segment_bytes=1 << 20):
        bodies = [str(i).encode() * size for i in range(first, first + 3)]
        return [list(warc.page_records(str(i), "http://a", b, hashlib.sha256(b).hexdigest(), None, segment_bytes)) for i, b in enumerate(bodies, first)]

    lengths, numbers, members = pages(10, 40), pages(20, 900, 1000), pages(30, 40)
    lengths[0][0] = lengths[0][0].replace(b"\r\nContent-Length: ", b"\r\nContent-Length: 9", 1)
    lengths[1][0] = lengths[1][0].replace(b"\r\nContent-Length: ", b"\r\nContent-Length: x", 1)
    numbers[0][1] = numbers[0][1].replace(b"Segment-Number: 2", b"Segment-Number: two")
    numbers[1][-1] = numbers[1][-1].replace(b"Total-Length: ", b"Total-Length: -")
    zipped = [bytearray(gzip.compress(r[0])) for r in members]
    zipped[1][40:60] = bytes(20)
    files = [b"".join(r for p in group for r in p) for group in (lengths, numbers)] + [b"".join(zipped)]
    path = fresh_dir(spark, "test-broken")
    # The text writer ends each file with the line feed cut here.
    spark.createDataFrame([(bytearray(f[:-1]),) for f in files[:2]], "value binary").selectExpr("cast(value as string)").write.text(path)
    got = {r.page: r.complete for r in warc.read_archives(spark, path).collect() if r.page}
    assert got == {"10": False, "11": False, "12": True, "20": False, "21": False, "22": True}
    whole = [h["warc-page-id"] for h, _, intact in warc.parse_records(files[2]) if intact]
    assert whole == ["30", "32"]


def test_rules_and_hosts(spark):
    cases = [
        ("HTTP://Blog.A.ORG/x?y", "blog.a.org", "/x", "org/", "allow"),
        ("http://m.example.org/es/1#t", "m.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org", "example.org", "", None, None),
        ("http://notexample.com/de/", "notexample.com", "/de/", "com/de/", "block"),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, url string")
    df = df.select("i", url_filter.host_of(df.url).alias("host"), url_filter.path_of(df.url).alias("path"))
    rows = df.select("*", url_filter.fitting_rule(df.host, df.path).alias("r")).orderBy("i").collect()
    assert [(r.host, r.path, r.r and r.r.rule, r.r and r.r.verdict) for r in rows] == [c[1:] for c in cases]


def test_distrust_flows_against_links(spark):
    link = '<a href="http://{}/x">'
    rows = [("bad.com", "", "block"), ("fan.net", link.format("bad.com"), None), ("good.com", link.format("Liked.net"), "allow"), ("liked.net", None, None), ("alone.net", "", None)]
    pages = spark.createDataFrame([(h, t, (None, v)) for h, t, v in rows], "host string, html string, ruling struct<rule: string, verdict: string>")
    got = {r.host: r.host_verdict for r in url_filter.judge_hosts(pages).collect()}
    assert got == {"bad.com": "block", "fan.net": "block", "good.com": "allow", "liked.net": "allow", "alone.net": "allow"}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + 0.3 * rng.normal(size=16)).tolist(), i) for i in range(3000)]
    rows += [(3000 + i, rows[7][1], 0) for i in range(300)]
    rows += [(4000, None, 0), (4001, [0.0] * 16, 0), (4002, [float("nan")] * 16, 0), (4003, [None, *[1.0] * 15], 0), (4004, [1.0], 0)]
    vectors = multi_index.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int"))
    queries = vectors.filter("vec_id % 50 = 0 OR vec_id = 7")
    got = {}
    for r in multi_index.nearest(vectors, queries).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert [v for v, _ in got[7]] == [3000, 3001, 3002, 3003, 3004]
    ids, units = np.array([r[0] for r in rows[:3300]]), np.array([r[1] for r in rows[:3300]])
    units /= np.linalg.norm(units, axis=1)[:, None]
    right = 0
    for query, found in got.items():
        scores = np.round(units @ units[ids == query][0], 12)
        best = ids[np.lexsort((ids, -scores))]
        right += len({*best[best != query][:5].tolist()} & {v for v, _ in found})
    assert right >= 0.9 * 5 * len(got)
    assert multi_index.nearest(vectors.limit(0), queries.limit(0)).count() == 0
