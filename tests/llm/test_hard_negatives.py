"""Hard negatives against scoring every pair of rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultlens.llm import hard_negatives as hn

ROWS = "id long, label long, vector array<long>, rank string"


def plain(anchors, rows, positives=5, negatives=10):
    out = []
    for anchor, label, vector in anchors:
        scored = sorted((-int(np.dot(vector, v)), i, own) for i, own, v in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(i, -s) for s, i, own in scored if own != label and 30 * -minus <= 100 * -s <= 90 * -minus]
            out += [(anchor, positive, n + 1, i, -minus, s) for n, (i, s) in enumerate(fit[:negatives])]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(i, label, None if v is None else [None if x is None else int(x) for x in v], "x")
                                  for i, label, v in rows], ROWS)


@pytest.mark.parametrize("spread", [1, 40, 10 ** 7])
def test_equals_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hn, "PART_ROWS", 150)  # several parts and blocks
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(spread)
    lengths = rng.choice([0, 1, 1, 3], 400)
    vectors = (rng.normal(0.2, 1, (400, 6)) * spread).astype(np.int64) * lengths[:, None]
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(vectors)]
    anchors = rows[::8]
    found = hn.hard_negatives(table(spark, anchors), table(spark, rows)).collect()
    expected = plain(anchors, rows)
    assert len(expected) > 200
    assert sorted(map(tuple, found)) == expected


def test_only_rows_in_range_of_the_focus_are_scored():
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 1, (2000, 4))
    vectors = (1000 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.int64)
    bucket = hn.Bucket(np.arange(2000), np.zeros(2000), vectors, np.linalg.norm(vectors, axis=1))
    anchor = vectors[7]
    some = bucket.candidates(anchor, float(np.linalg.norm(anchor)), 950_000, np.arange(4))
    high = np.flatnonzero(vectors @ anchor >= 950_000)
    assert set(high) <= set(some) and len(some) < 200
    assert bucket.candidates(anchor, float(np.linalg.norm(anchor)), 2_000_000, np.arange(4)) is None


def test_odd_rows(spark):
    rows = [(1, 0, [2, 1]), (2, 0, [2, 0]), (2, 0, [2, 0]), (3, 1, [1, 1]), (4, 1, [1, 1]), (5, None, [1, 1]), (6, 1, None),
            (7, 1, [None, 1]), (None, 1, [1, 1]), (8, 1, [1, 1]), (8, 0, [9, 9])]
    known = [(1, 0, [2, 1]), (2, 0, [2, 0]), (3, 1, [1, 1]), (4, 1, [1, 1]), (8, 0, [9, 9])]
    df = table(spark, rows)
    assert sorted(map(tuple, hn.hard_negatives(df, df).collect())) == plain(known, known)
    assert hn.hard_negatives(df.limit(0), df).count() == hn.hard_negatives(df, df.limit(0)).count() == 0


def test_whole_numbers(spark):
    values = [[0.5, -0.001], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0], None, []]
    df = spark.createDataFrame([(v,) for v in values], "v array<float>").select(hn.whole_numbers(F.col("v")).alias("w"))
    assert [r.w for r in df.collect()] == [[128, -1], None, None, None, None, []]
