"""64-bit hashes of words, word runs and byte runs, computed with numpy, and
the exchange that finds equal hashes across all documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLOCK = 4 << 20
_BASE = 0x9E3779B97F4A7C15 | 1

# Space, and the control characters from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """The first ``n`` powers of the base of all polynomial hashes."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_spans(data: np.ndarray, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in the bytes of a text; ``gaps`` says
    which of the 256 bytes lie between words."""
    edges = np.flatnonzero(np.diff(~gaps[data], prepend=False, append=False))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, gaps: np.ndarray = SPACES) -> np.ndarray:
    """One hash per word, in order.  Works through long texts in blocks."""
    out, at = [], 0
    while at < len(data):
        end = at + _BLOCK
        while end < len(data) and not gaps[data[end]]:
            end += 1
        part = data[at:end]
        starts, ends = word_spans(part, gaps)
        if len(starts):
            sizes = ends - starts
            first = np.cumsum(sizes) - sizes
            place = np.arange(sizes.sum()) - np.repeat(first, sizes)
            values = (part[np.repeat(starts, sizes) + place].astype(np.uint64) + np.uint64(1)) * powers(sizes.max())[place]
            out.append(mix(np.add.reduceat(values, first) + sizes.astype(np.uint64)))
        at = end
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """One hash for every run of ``k`` neighbours."""
    n = len(words) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j, power in enumerate(powers(k)):
        out += words[j : j + n] * power
    return mix(out)


def byte_run_hashes(data: np.ndarray, doublings: int) -> np.ndarray:
    """One hash for every run of ``2 ** doublings`` bytes."""
    out = data.astype(np.uint64) + np.uint64(1)
    for j in range(doublings):
        step = 1 << j
        power = np.uint64(pow(_BASE, step, 1 << 64))
        out = out[:-step] * power + out[step:] if len(out) > step else out[:0]
    return mix(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each stretch of bytes or of hashes, however they overlap."""
    values = (data.astype(np.uint64) + np.uint64(1)) * powers(len(data))
    total = np.concatenate([[np.uint64(0)], np.cumsum(values)])
    # Undoing the power of its start makes a stretch's hash independent of it.
    return mix((total[ends] - total[starts]) * powers(len(data) + 1, pow(_BASE, -1, 1 << 64))[starts] + mix((ends - starts).astype(np.uint64)))


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` hashes, where its smallest one stands.

    Equal contents have it in the same place, so it can stand for them.
    """
    if len(hashes) < width:
        return np.empty(0, np.int64)
    # Places take 24 bits, so longer inputs go in parts that overlap by a window.
    most = 1 << 24
    if len(hashes) > most:
        starts = range(0, len(hashes) - width + 1, most - width + 1)
        return np.concatenate([start + window_minima(hashes[start : start + most], width) for start in starts])
    low = np.uint64(most - 1)
    least, reach = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[: len(hashes) - width + 1], least[width - reach :]) if width > reach else least
    return (least & low).astype(np.int64)


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def blocks(keys: np.ndarray, buckets: int, *values: np.ndarray) -> pa.RecordBatch:
    """Keys and the values beside them, packed into one row per bucket: a
    key always goes to the same one.

    Shuffling such rows costs far less than one row per key.
    """
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    cuts = [*starts.tolist(), len(keys)]
    columns = [pa.array(found, pa.int64())]
    for column in (keys, *values):
        column = column[order]
        columns.append(pa.array([column[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, ["bucket", "keys", *(f"values{i}" for i in range(len(values)))])


def unblocked(table: pa.Table, name: str, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, np.int64)
    return starts, np.diff(starts, append=len(ordered))


def in_parts(batch: pa.RecordBatch, column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in slices whose texts take about ``most`` bytes."""
    sizes = np.cumsum([len(x.as_py() or "") if x.is_valid else 0 for x in batch[column]]) // most
    starts, lengths = runs(sizes)
    for start, length in zip(starts.tolist(), lengths.tolist(), strict=True):
        yield batch.slice(start, length)
