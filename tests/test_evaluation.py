"""Known-item search and document clusters against plain code."""

import math

import pyarrow.parquet as pq
import pytest
from plain_model import Index, scan, stop_set
from termwise.operators.places import with_places


@pytest.fixture(scope="module")
def model(odd_dir):
    files, words = (pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist() for name in ("corpus_files", "stop_words"))
    return Index(scan(files), stop_set(r["word"] for r in words))


def test_places_in_groups_over_many_ranges(spark):
    rows = [(g, n * 7 % 100, n) for g, size in ((1, 1000), (2, 1), (3, 50)) for n in range(size)]
    places = with_places(spark.createDataFrame(rows, "g int, v int, id int"), "g", ["v", "id"], "place").collect()
    expected = {(g, *row): place for g in (1, 2, 3) for place, row in enumerate(sorted(r[1:] for r in rows if r[0] == g), 1)}
    assert {(r.g, r.v, r.id): r.place for r in places} == expected
