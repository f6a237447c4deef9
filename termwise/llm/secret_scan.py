"""Secrets in text, also those hidden under layers of encoding.

Each text goes on a worklist.  Every layer is scanned for secrets; whatever
in it is URL-escaped, Unicode-escaped, base64 or compressed is decoded into a
further layer and put on the worklist too, until nothing new appears.  A
layer seen before is not scanned again, so data that decodes to itself ends.
A secret found in a decoded layer is reported where its encoded form stands
in the original text.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import string
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.steps import read

KINDS = ("assign", "access", "hex")

# A match of fewer characters (for assign: of the value) is no secret.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_MIN = 8
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPED = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_BASE64_MIN = 16
# Lines that may be one base64 text; the first may start, the last end, inside a line.
_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:\r?\n[A-Za-z0-9+/_-]++)+={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_=-]+")

# Characters that wait decoded for one text, and bytes inflated at once.  A
# longer stream in base64 is read in blocks.  Streams inside another stream, or
# in escapes, can grow beyond all proportion to the text: of these only so much
# is read, and the text is marked incomplete; all else in it is still read.
MAX_DECODED = 64 << 20
# Blocks end where no encoded run does, and share so many characters.
_OVERLAP = 1024
_ENCODED = string.ascii_letters + string.digits + "+/_=%\\\r\n-"

SPANS = "struct<complete: boolean, layers: int, spans: array<struct<kind: string, start: int, end: int, depth: int>>>"

Span = tuple[str, int, int]


def base_spans(text: str) -> Iterator[Span]:
    """Secrets that stand in the text as it is: ``(kind, start, end)``."""
    for m in _ASSIGN.finditer(text):
        if len(m[2]) >= _ASSIGN_MIN:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


class _Layer:
    """A decoded text and where each piece of it stands in its parent.

    ``pieces`` holds ``(start here, start in the parent, length in the
    parent, copied)``; a copied piece maps character by character, a decoded
    one as a whole.
    """

    def __init__(self, text: str, parent: _Layer | None = None, pieces: list[tuple[int, int, int, bool]] | None = None):
        self.text, self.parent, self.pieces = text, parent, pieces or []
        self.starts = [p[0] for p in self.pieces]
        self.depth = parent.depth + 1 if parent else 0

    def to_source(self, start: int, end: int) -> tuple[int, int]:
        layer = self
        while layer.parent:
            here, there, _, copied = layer.pieces[bisect_right(layer.starts, start) - 1]
            first = there + (start - here) * copied
            here, there, length, copied = layer.pieces[bisect_right(layer.starts, end - 1) - 1]
            start, end = first, there + (end - here if copied else length)
            layer = layer.parent
        return start, end


def _inflate(data: bytes, room: int) -> tuple[bytes, bool]:
    """Decompressed data and whether it is all there."""
    out = zlib.decompressobj(wbits=47)
    plain = out.decompress(data, room)
    return plain, out.eof or not out.unconsumed_tail


def _compressed(data: bytes) -> bool:
    """Whether a gzip or zlib stream starts here."""
    return data[:2] == b"\x1f\x8b" or (len(data) > 2 and data[0] == 0x78 and not (data[0] * 256 + data[1]) % 31)


def _as_text(data: bytes, room: int) -> tuple[str | None, bool]:
    """Bytes as text, decompressed first if they are a gzip or zlib stream."""
    complete = True
    while _compressed(data):
        try:
            plain, whole = _inflate(data, room)
        except zlib.error:
            break
        complete &= whole
        if plain == data or not plain:
            break
        data, room = plain, room - len(plain)
        if room <= 0:
            return data.decode("utf-8", "replace"), False
    try:
        return data.decode("utf-8"), complete
    except UnicodeDecodeError:
        return None, complete


def _in_blocks(data: bytes, room: int) -> Iterator[tuple[str, bool]]:
    """A compressed text in blocks of about ``room`` bytes, and whether each
    ends between encoded runs."""
    stream, decoder, text = zlib.decompressobj(wbits=47), codecs.getincrementaldecoder("utf-8")("replace"), ""
    last = False
    while not last:
        try:
            plain = stream.decompress(data, room)
        except zlib.error:
            plain = b""
        data, last = stream.unconsumed_tail, stream.eof or not plain
        text += decoder.decode(plain, last)
        cut = len(text) if last else len(text.rstrip(_ENCODED))
        yield text[: cut or len(text)], last or cut > 0
        text = text[max(cut - _OVERLAP, 0) :] if cut else text[-_OVERLAP:]


def _texts(data: bytes, room: int) -> Iterator[tuple[str | None, bool]]:
    """Bytes as text like :func:`_as_text`, but all of a long compressed text."""
    text, complete = _as_text(data, room)
    if complete or _compressed(_inflate(data, 3)[0]):
        yield text, complete
    else:
        yield from _in_blocks(data, room)


def _escapes(run: str) -> bytes:
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be").encode("utf-8")


def _replaced(layer: _Layer, pattern: re.Pattern, decode: Callable[[str], bytes], room: int) -> tuple[_Layer | None, bool]:
    """The layer with every run of escapes replaced by what it stands for."""
    out, pieces, size, last, complete = [], [], 0, 0, True

    def add(piece: str, start: int, length: int, copied: bool) -> None:
        nonlocal size
        if piece:
            pieces.append((size, start, length, copied))
            out.append(piece)
            size += len(piece)

    for m in pattern.finditer(layer.text):
        try:
            plain, whole = _as_text(decode(m[0]), room)
        except UnicodeDecodeError:
            continue
        complete &= whole
        if plain is not None:
            add(layer.text[last : m.start()], last, m.start() - last, True)
            add(plain, m.start(), len(m[0]), False)
            last = m.end()
    if not last:
        return None, complete
    add(layer.text[last:], last, len(layer.text) - last, True)
    return _Layer("".join(out), layer, pieces), complete


def _from_base64(code: str) -> bytes:
    body = code.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return b""


def _wrapped(text: str, room: int) -> Iterator[tuple[int, int, str, bool]]:
    """What base64 texts broken into lines stand for: ``(start, end, decoded,
    complete)``.

    Their lines are equally long, but for the first, which may follow other
    text, and the last.  A word of other text can stand in the place of
    either, so what does not decode with them is tried without.
    """
    for m in _LINES.finditer(text):
        if m.end() - m.start() <= _BASE64_MIN:
            continue
        lines = [x.span() for x in _LINE.finditer(text, m.start(), m.end())]
        codes = [text[a:b].rstrip("=") for a, b in lines]
        first = used = 0
        while first < len(lines):
            after = first + 1
            while after < len(lines) and len(codes[after]) == len(codes[first]):
                after += 1
            ends = [after + 1, after] if after < len(lines) and len(codes[after]) < len(codes[first]) else [after]
            tries = [(start, end) for start in dict.fromkeys((max(first - 1, used), first)) for end in ends if end - start > 1]
            for start, end in tries:
                code = "".join(codes[start:end])
                for plain, complete in _texts(_from_base64(code), room) if len(code) >= _BASE64_MIN else ():
                    if plain:
                        yield lines[start][0], lines[end - 1][1], plain, complete
                        after = used = end
                if used == end:
                    break
            first = after


def _decoded(layer: _Layer, room: int) -> Iterator[tuple[_Layer | None, bool]]:
    """Every layer that one step of decoding gives."""
    if "%" in layer.text:
        yield _replaced(layer, _PERCENT, unquote_to_bytes, room)
    if "\\u" in layer.text:
        yield _replaced(layer, _ESCAPED, _escapes, room)
    joined: list[tuple[int, int]] = []
    for start, end, plain, complete in _wrapped(layer.text, room):
        joined.append((start, end))
        yield _Layer(plain, layer, [(0, start, end - start, False)]), complete
    at, reach, opened = 0, 0, -1
    for m in _BASE64.finditer(layer.text):
        while at < len(joined) and joined[at][0] <= m.start():
            opened, reach, at = joined[at][0], max(reach, joined[at][1]), at + 1
        data = _from_base64(m[0])
        # A line of a longer text was read with it, unless a stream of its own starts there.
        if m.end() <= reach and (m.start() == opened or not _compressed(data)):
            continue
        for plain, complete in _texts(data, room):
            if plain:
                yield _Layer(plain, layer, [(0, m.start(), len(m[0]), False)]), complete


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass")).digest()


def scan(text: str, max_decoded: int = MAX_DECODED) -> tuple[bool, int, list[tuple[str, int, int, int]]]:
    """All secrets of a text, with the depth of decoding at which each was
    first found; whether all layers were read; and how many there were."""
    found: dict[Span, int] = {}
    todo, seen, room, complete = [_Layer(text)], {_digest(text)}, max_decoded, True
    layers = 0

    def visit(layer: _Layer) -> None:
        nonlocal room, complete, layers
        layers += 1
        for kind, start, end in base_spans(layer.text):
            span = (kind, *layer.to_source(start, end))
            found[span] = min(found.get(span, layer.depth), layer.depth)
        for inner, whole in _decoded(layer, max_decoded):
            complete &= whole
            if inner and (digest := _digest(inner.text)) not in seen:
                seen.add(digest)
                if len(inner.text) <= room:
                    room -= len(inner.text)
                    todo.append(inner)
                else:
                    # What there is no room to keep is read at once.
                    visit(inner)

    while todo:
        layer = todo.pop(0)
        visit(layer)
        room += len(layer.text) if layer.parent else 0
        # Layers below only need its pieces.
        layer.text = ""
    order = sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return complete, layers, [(*s, found[s]) for s in order]


def _scan_column(texts: pd.Series) -> pd.DataFrame:
    rows = [scan(t or "") for t in texts]
    return pd.DataFrame(
        {
            "complete": [r[0] for r in rows],
            "layers": [r[1] for r in rows],
            "spans": [[dict(zip(("kind", "start", "end", "depth"), s, strict=True)) for s in r[2]] for r in rows],
        }
    )


def secret_spans(text: Column | str) -> Column:
    """Secrets of a text column, as ``complete, layers, spans``.

    Spans are in code points, end exclusive, by start and kind; ``depth`` is
    0 for what stands there openly.  Null and empty texts have none.
    """
    return F.pandas_udf(_scan_column, SPANS)(text)


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every stretch that any span covers replaced by ``mark``."""
    state = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    merged = F.aggregate(
        spans,
        state,
        lambda s, x: F.struct(
            F.when(x["start"] >= s["at"], F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mark)))
            .otherwise(s["out"])
            .alias("out"),
            F.greatest(s["at"], x["end"]).alias("at"),
        ),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, merged).otherwise(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: how many secrets stand in it openly, a digest of
    their places, and the places of all secrets, decoded ones included."""
    found = read(spark, tables_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    spans = F.col("found.spans")
    base = F.filter(spans, lambda s: s["depth"] == 0)
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
        F.col("found.layers").alias("layers"),
        F.col("found.complete").alias("complete"),
    )
