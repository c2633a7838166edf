"""The product of a matrix with itself, against dense arithmetic."""

from __future__ import annotations

import numpy as np

from starling.operators.matrix import matrix_cross_product


def test_cross_product_equals_dense_arithmetic(spark):
    rng = np.random.default_rng(6)
    dense = np.round(rng.normal(size=(60, 9)), 2) * (rng.random((60, 9)) < 0.3)
    rows = [(k * 7, "A", [float(v) for v in row]) for k, row in enumerate(dense)]
    # Null, missing and negative zeros, and a pair of rows that cancel out.
    rows += [(500, "B", [1.0, 2.0, None, -0.0]), (501, "B", [1.0, -2.0]), (502, "B", []), (503, "B", None), (504, "b", [0.0])]
    got = matrix_cross_product(spark.createDataFrame(rows, "row_id long, matrix_label string, vals array<double>")).collect()
    values = {(r.j, r.k): r.value for r in got if r.matrix_label == "A"}
    used = (dense != 0).astype(int)
    want = dense.T @ dense
    assert values.keys() == {(int(j), int(k)) for j, k in zip(*np.nonzero(used.T @ used))}
    assert all(abs(v - want[p]) < 1e-9 for p, v in values.items())
    assert sorted((r.j, r.k, r.value) for r in got if r.matrix_label != "A") == [(0, 0, 2.0), (0, 1, 0.0), (1, 0, 0.0), (1, 1, 8.0)]
