"""Hard negatives against a ranking of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain_negatives(rows: list[tuple], every: int) -> list[tuple]:
    whole = []
    for row, vector, label, _ in rows:
        if None not in (row, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            whole.append((row, label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    found = []
    for anchor, label, vector in dict.fromkeys((a, b, tuple(c)) for a, b, c in whole if a % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, lab == label) for i, lab, v in whole if i != anchor)
        for positive, best in [(i, -s) for s, i, same in scored if same][:5]:
            behind = [(i, -s) for s, i, same in scored if not same and 80 * best <= -100 * s <= 100 * best][:5]
            found += [(anchor, positive, rank, i, best, s) for rank, (i, s) in enumerate(behind, 1)]
    return found


@pytest.mark.parametrize("steps", [None, 4])
def test_negatives_equal_a_full_ranking(spark, monkeypatch, steps):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(4, 12))
    labels = rng.integers(0, 4, 900)
    vectors = centres[rng.integers(0, 4, 900)] * 0.3 + rng.normal(size=(900, 12)) * 0.2
    if steps:  # coarse components, so that many scores are equal
        vectors = np.round(vectors * steps) / steps
    rows = [(k, [float(x) for x in v], int(label), "x") for k, (v, label) in enumerate(zip(vectors, labels))]
    rows += [rows[10], rows[31], (2000, None, 1, "x"), (2010, [float("nan")] * 12, 1, "x"), (2020, [None, 1.0], 1, "x"), (2030, [float("inf")], 1, "x")]
    rows += [(2040, rows[5][1], None, "x"), (None, rows[5][1], 1, "x"), (2050, [], 1, "x"), (2060, [0.5, -0.25], 2, "x"), (2070, [-3000.0] * 12, 2, "x")]
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 40)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.mine(df, F.col("vec_id") % 10 == 0, F.col("label"))
    want = plain_negatives(rows, 10)
    assert len(want) > 300 and sorted(map(tuple, got.collect())) == sorted(want)


def test_without_rows_or_anchors_there_are_no_negatives(spark):
    df = spark.createDataFrame([(1, [1.0], 1, "x"), (2, [1.0], 2, "x")], SCHEMA)
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") == 1, F.col("label")).count() == 0
    assert hard_negatives.mine(df, F.col("vec_id") == 7, F.col("label")).count() == 0


def test_reading_ends_when_nothing_better_can_come():
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.integers(-5, 6, (5000, 6)), np.full((5, 6), 200)])
    rows = {"id": np.arange(5005), "label": np.zeros(5005, np.int64), "vector": vectors}
    anchors = {"id": np.array([-1]), "label": np.zeros(1, np.int64), "vector": np.array([[9, 9, 9, 9, 9, 9]])}
    windows = hard_negatives.Windows(np.array([[hard_negatives.LOWEST]]), np.array([[hard_negatives.HIGHEST]]), 5)
    assert hard_negatives.search_block(anchors, rows, windows, True) < 100
    assert windows.id.tolist() == [5000, 5001, 5002, 5003, 5004]
