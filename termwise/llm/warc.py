"""Web archives (WARC 1.1): writing pages and putting segmented records back
together.

A record longer than the segment size is split: the first segment keeps the
record's type, the others are continuation records that name the first one's
id, their number and, in the last, the total length.  Segments may lie in any
file, in any order.  The reader groups them by that id, orders them, checks
the length and decodes the chunked transfer framing of the HTTP message.

A payload that an earlier page already holds is written as a revisit record,
which names that page instead of repeating the payload.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.steps import partitions_for, read
from termwise.session import fresh_dir

MIN_REVISIT_BYTES = 100
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
# With segments of SEGMENT_BYTES this bounds a file to some 32 MB.
RECORDS_PER_FILE = 2000

_GZIP = b"\x1f\x8b\x08"
_READ_BYTES = 64 << 10
# Stands for the segment number of a record that is broken by itself.
_BROKEN = -1

_DATE = "2026-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = "id string, type string, origin string, segment int, total long, headers map<string, string>, block binary"
READ_SCHEMA = (
    "record_id string, record_type string, target_uri string, page string, refers_to string, complete boolean, "
    "payload_bytes long, payload_digest string, payload binary"
)


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in HTTP/1.1 chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """What chunked framing carries; None if the framing is broken."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size < 0 or end + 2 + size > len(body):
            return None
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_records(page: str, url: str, payload: bytes, digest: str, refers_to: str | None, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in its segments."""
    origin = f"<urn:uuid:{uuid4()}>"
    headers = {"WARC-Record-ID": origin, "WARC-Date": _DATE, "WARC-Target-URI": url, "WARC-Page-ID": page}
    headers |= {"WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response"}
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        more = {"WARC-Type": "revisit", "WARC-Profile": _PROFILE, "WARC-Refers-To-Page-ID": refers_to}
        yield _record(headers | more, status + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record(headers | {"WARC-Type": "response"}, block)
        return
    yield _record(headers | {"WARC-Type": "response", "WARC-Segment-Number": "1"}, block[:segment_bytes])
    for n, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid4()}>", "WARC-Date": _DATE, "WARC-Target-URI": url}
        more |= {"WARC-Segment-Origin-ID": origin, "WARC-Segment-Number": str(n)}
        if start + segment_bytes >= len(block):
            more["WARC-Segment-Total-Length"] = str(len(block))
        yield _record(more, block[start : start + segment_bytes])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC files.

    Of equal payloads of at least ``MIN_REVISIT_BYTES``, the page with the
    smallest id is written in full (each of them, if rows repeat that id) and
    the others revisit it.  A null html is an empty payload, a null url an
    empty one; pages without an id are written in full.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = (
        keyed.filter(F.length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("page_id", "url", "digest", "first")]
            for page, url, digest, first, data in zip(*columns, batch["payload"], strict=True):
                refers_to = None if first is None or page is None or page == first else str(first)
                name = "" if page is None else str(page)
                out = list(page_records(name, (url or "").replace("\r", "%0D").replace("\n", "%0A"), data.as_py(), digest, refers_to, segment_bytes))
                # The text writer ends each value with the line feed cut here.
                yield pa.RecordBatch.from_arrays([pa.array([r[:-1] for r in out], pa.binary())], ["value"])

    rows = keyed.join(firsts, "digest", "left").select("page_id", "url", "digest", "first", "payload")
    (
        rows.mapInArrow(records, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("lineSep", "\n")
        .option("compression", "gzip")
        .text(path)
    )


def _number(text: str | None, digits: int = 18) -> int | None:
    """A header's number; None where it is none."""
    return int(text) if text and text.isascii() and text.isdigit() and len(text) <= digits else None


def unzipped(data: bytes) -> bytes:
    """What the gzip members of a file hold.  A damaged member gives what it
    has up to the damage, and reading goes on at the next one."""
    out, at = [], 0
    while 0 <= at < len(data):
        member, start = zlib.decompressobj(wbits=31), at
        try:
            while at < len(data) and not member.eof:
                out.append(member.decompress(data[at : at + _READ_BYTES]))
                at = min(at + _READ_BYTES, len(data))
            at -= len(member.unused_data)
        except zlib.error:
            at = data.find(_GZIP, start + 1)
    return b"".join(out)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Headers and block of every record of an archive, and whether the block
    has its stated length.

    Gzip members are unpacked first.  The block of a record with a wrong or
    missing length goes up to the next record, so one broken record hides no
    others.
    """
    if data.startswith(_GZIP):
        data = unzipped(data)
    following = lambda start: data.find(b"\r\n\r\nWARC/", start)
    at = 0 if data.startswith(b"WARC/") else following(0) + 4
    while data.startswith(b"WARC/", at):
        end = data.find(b"\r\n\r\n", at)
        end = len(data) if end < 0 else end
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = _number(headers.get("content-length"))
        intact = size is not None and data.startswith(b"\r\n\r\n", end + 4 + size)
        after = following(end + 4 + size if intact else end)
        stop = end + 4 + size if intact else after if after >= 0 else len(data)
        yield headers, data[end + 4 : stop], intact
        at = after + 4 if after >= 0 else len(data)


def _http_payload(block: bytes) -> tuple[bytes | None, int | None]:
    """The payload of an HTTP message, and its length where only that is known."""
    head, _, body = block.partition(b"\r\n\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    if headers.get(b"transfer-encoding", b"").lower() == b"chunked":
        return unchunked(body), None
    length = headers.get(b"content-length")
    return body, _number(length.decode("latin-1")) if length else None


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary()]
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for headers, block, intact in parse_records(content.as_py()):
                own, origin = headers.get("warc-record-id", ""), headers.get("warc-segment-origin-id")
                total = _number(headers.get("warc-segment-total-length"))
                number = _number(headers.get("warc-segment-number", "0"), 9)
                if number is None or not (number or intact):
                    number = _BROKEN
                rows.append((own, headers.get("warc-type"), origin or own, number, total, list(headers.items()), block))
            for i in range(0, len(rows), 100):
                columns = list(zip(*rows[i : i + 100], strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "type", "origin", "segment", "total", "headers", "block"])


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            headers, parts = dict(row["headers"] or []), row["parts"]
            block = b"".join(p["block"] for p in parts)
            numbers = [p["segment"] for p in parts]
            whole = numbers == [0] or (numbers == list(range(1, len(parts) + 1)) and row["total"] == len(block))
            payload, length = _http_payload(block)
            whole &= payload is not None
            payload = payload or b""
            digest = hashlib.sha256(payload).hexdigest()
            stated = headers.get("warc-payload-digest", "").removeprefix("sha256:")
            if row["type"] == "revisit":
                digest, size = stated, length
            else:
                size, whole = len(payload), whole and stated in ("", digest)
            page, refers_to = headers.get("warc-page-id"), headers.get("warc-refers-to-page-id")
            rows.append((row["origin"], row["type"], headers.get("warc-target-uri"), page, refers_to, whole, size, digest, payload))
        kinds = [pa.string()] * 5 + [pa.bool_(), pa.int64(), pa.string(), pa.binary()]
        names = [c.split()[0] for c in READ_SCHEMA.split(", ")]
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per logical record of the archives at ``path``.

    ``complete`` is false where a segment is missing, a length, number or
    digest is off, or the framing is broken.  A revisit has the length and
    digest of the payload it refers to, and no payload of its own.  Only the
    segments of split records are shuffled.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(_segments, _RECORD)
    single = records.filter("segment <= 0").select(
        "origin", "type", "total", "headers", F.array(F.struct("segment", "block")).alias("parts")
    )
    first = F.col("segment") == 1
    joined = (
        records.filter("segment > 0")
        .repartition(partitions_for(files), "origin")
        .groupBy("origin")
        .agg(
            F.max(F.when(first, F.col("type"))).alias("type"),
            F.max("total").alias("total"),
            F.first(F.when(first, F.col("headers")), ignorenulls=True).alias("headers"),
            F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        )
    )
    read_as = lambda df: df.mapInArrow(_payloads, READ_SCHEMA)
    return read_as(single).unionByName(read_as(joined))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's
    record: payload length and digest, its type and the page it refers to."""
    pages = read(spark, tables_dir, "pages")
    path = fresh_dir(spark, "warc")
    write_archives(pages, path)
    records = read_archives(spark, path)
    return records.select(
        F.expr("try_cast(page AS long)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "complete",
    )
