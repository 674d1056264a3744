"""Hard negatives against a search that compares every anchor with every row, on rows made up for the tests."""

from math import floor, isfinite

import numpy as np
import pytest
from aerodim.llm import negatives
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, every=10, positives=5, size=10):
    good = [(i, [floor(256 * x) for x in v], k) for i, v, k in rows
            if None not in (i, v, k) and all(x is not None and isfinite(x) for x in v)]
    out = set()
    for i, a, k in good:
        if i % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), j, m) for j, v, m in good if j != i)
        for p, j, _ in [x for x in scored if x[2] == k][:positives]:
            fitting = [(n, s) for s, n, m in scored if m != k and 30 * -p <= 100 * -s <= 90 * -p][:size]
            out |= {(i, j, r, n, -p, -s) for r, (n, s) in enumerate(fitting, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(4, 12))
    out = [(i, [float(np.float32(x)) for x in centres[i % 4] + pick.normal(size=12)], int(pick.integers(0, 4)))
           for i in range(600)]
    out += [(600 + i, out[7][1], i % 3) for i in range(200)]  # one common vector: ties everywhere
    return out + [(900, None, 1), (910, [1.0, None], 1), (920, [float("nan")], 1), (930, [float("-inf")], 2),
                  (940, [1.0] * 12, None), (950, [0.0] * 12, 1), (960, [], 1), (970, [2.0] * 3, 2), (None, [1.0] * 12, 1)]


@pytest.mark.parametrize("block, chunk", [(1 << 14, 1 << 12), (100, 7)])
def test_equals_comparing_everything(spark, rows, monkeypatch, block, chunk):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "CHUNK_ANCHORS", chunk)
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"id": F.lit("x"), "vector": F.lit(1), "block": F.lit(2)})
    got = [tuple(r) for r in negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(rows)


def test_large_components_stay_exact(spark):
    rows = [(i, [2.0 ** 20 + i, -1.0 * i], i % 2) for i in range(30)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()} == brute(rows)


def test_empty_table_and_lone_anchor(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert negatives.mine_hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
    lone = spark.createDataFrame([(0, [1.0], 1), (0, [1.0], 1), (1, [0.5], 2)], SCHEMA)
    assert negatives.mine_hard_negatives(lone, F.col("vec_id") % 10 == 0).count() == 0
