"""Streaming jobs: whatever the micro-batch boundaries, and across a stop
and restart, they end with the same rows as their batch counterparts."""

import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termwise.plans import searching
from termwise.streaming import windows


def _split_copy(src, names_split, parts):
    """Copy the tables of ``src`` to a new folder; tables in ``names_split``
    become folders of ``parts`` files in ``order_by`` order."""
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ["corpus_files", "corpus_changes", "search_requests", "stop_words"]:
        table = pq.read_table(f"{src}/{name}.parquet")
        if name in names_split:
            order = names_split[name]
            table = table.sort_by(order)
            step = -(-table.num_rows // parts)
            import os

            os.makedirs(f"{dst}/{name}.parquet")
            for i in range(parts):
                pq.write_table(table.slice(i * step, step), f"{dst}/{name}.parquet/part-{i:05d}.parquet")
        else:
            shutil.copy(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    return dst


def _same(a, b, key):
    ra = sorted(a.collect(), key=lambda r: tuple(r[k] for k in key))
    rb = sorted(b.collect(), key=lambda r: tuple(r[k] for k in key))
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for c in a.columns:
            vx, vy = x[c], y[c]
            if isinstance(vx, float):
                assert vx == pytest.approx(vy, rel=1e-9), c
            else:
                assert vx == vy, c


@pytest.fixture(scope="module")
def split_dir(odd_dir):
    return _split_copy(odd_dir, {"corpus_changes": [("arrived_at", "ascending")]}, 4)


def test_hourly_request_counts_equal_batch(spark, odd_dir):
    d = _split_copy(odd_dir, {"search_requests": [("submitted_at", "ascending")]}, 3)
    got = windows.hourly_request_counts_stream(spark, d)
    req = searching.request_dedup(spark, odd_dir)
    want = req.groupBy(F.window("submitted_at", "1 hour")).agg(F.count(F.lit(1)).alias("requests")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "requests"
    )
    _same(got, want, ["window_start"])


def _forget_last_commit(home):
    """Make the stream re-run its last micro-batch on the next start, as
    after a failure between writing the batch's output and committing it."""
    import os

    commits = f"{home}/cp/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    crc = f"{commits}/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    return last
