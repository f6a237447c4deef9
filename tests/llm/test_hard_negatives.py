"""Hard negatives against plain inner products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from termwise.llm import hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, parts string, rank int"


def plainly(rows, anchors):
    """Every anchor's result from its full list of scores."""
    out = []
    for anchor, label, vector in rows:
        if anchor in anchors:
            scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, other) for i, other, v in rows)
            for top, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][: hard_negatives.POSITIVES]:
                near = [(i, -s) for s, i, other in scored if other != label and 80 * -top <= 100 * -s <= 100 * -top]
                out += [(anchor, positive, n, i, -top, s) for n, (i, s) in enumerate(near[: hard_negatives.NEGATIVES], 1)]
    return sorted(out)


def test_scores_equal_inner_products():
    rng = np.random.default_rng(5)
    for size, planes in ((1, 3), (8, 9), (13, 26)):
        high = 1 << (planes - 1)
        rows, anchors = rng.integers(-high, high, (700, size)), rng.integers(-high, high, (4, size))
        got = hard_negatives.inner_products(hard_negatives.bit_planes(rows, planes), hard_negatives.subset_sums(anchors))
        assert (got == anchors @ rows.T).all()


@pytest.mark.parametrize("block", [16_384, 7])
def test_hard_negatives_equal_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(6)
    vectors = rng.normal(0.1, 0.2, (120, 10)).astype(np.float32).tolist()
    rows = [(i, v, i % 4, None, 1) for i, v in enumerate(vectors)]
    # Ties and a label that holds a third of all rows.
    rows += [(i, vectors[3], 2, None, 1) for i in range(200, 260)]
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows]
    odd = [(300, None, 1), (301, vectors[0], None), (302, [None, *vectors[0][1:]], 1), (303, [float("nan")] * 10, 1), (304, [float("inf")] * 10, 1), (None, vectors[0], 1), (305, [1.0], 1), (306, [1e30] * 10, 1)]
    table = spark.createDataFrame(rows + rows[:9] + [(*o, None, 1) for o in odd], COLUMNS)
    got = hard_negatives.hard_negatives(hard_negatives.whole_numbers(table), F.col("vec_id") % 20 == 0)
    expected = plainly(usable, {i for i, *_ in usable if i % 20 == 0})
    assert expected and sorted(map(tuple, got.collect())) == expected


def test_no_vectors_or_no_anchors_give_no_rows(spark):
    for rows in ([], [(1, [0.5, 0.5], 1, None, 1), (2, [0.5, 0.5], 2, None, 1)]):
        table = hard_negatives.whole_numbers(spark.createDataFrame(rows, COLUMNS))
        assert hard_negatives.hard_negatives(table, F.col("vec_id") == 7).collect() == []
