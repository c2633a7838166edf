"""Regression on several variables against dense least squares."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from starling.operators.stats import ols, ols_controlled, ols_simple
from starling.plans import drivers


def dense_fit(x: np.ndarray, y: np.ndarray) -> list[tuple]:
    """n, df, slope and error of each column, by least squares on the z-scored rows."""

    def z(v):
        return (v - v.mean(0)) / np.where(v.std(0) > 0, v.std(0), 1) if len(v) else v

    x, y, n = z(x), z(y), len(y)
    rank = int(np.linalg.matrix_rank(x, tol=1e-7)) if n else 0
    slopes = np.linalg.lstsq(x, y, rcond=1e-9)[0]
    share = ((y - x @ slopes) ** 2).mean()
    df, rows = n - 1 - rank, []
    for k in range(x.shape[1]):
        # Unique if no other columns can stand in for this one.
        others = np.delete(x, k, axis=1)
        unique = int(np.linalg.matrix_rank(others, tol=1e-7)) < rank
        if not unique or not y.any():
            rows.append((n, df, None, None))
        elif df < 1:
            rows.append((n, df, slopes[k], None))
        else:
            rest = x[:, k] - others @ np.linalg.lstsq(others, x[:, k], rcond=1e-9)[0]
            rows.append((n, df, slopes[k], 0.0 if share < 1e-9 else np.sqrt(share * n / df / (rest @ rest))))
    return rows


def assert_fits(got: dict[str, list], want: list[tuple], names: list[str]) -> None:
    for name, row in zip(names, want, strict=True):
        assert got[name][:2] == list(row[:2])
        for a, b in zip(got[name][2:], row[2:]):
            assert (a is None) == (b is None) and (a is None or a == pytest.approx(b, rel=1e-6, abs=1e-8)), (name, got[name], row)


def test_fits_equal_dense_least_squares(spark):
    rng = np.random.default_rng(9)
    names, rows, want = [f"x{k}" for k in range(5)], [], {}
    for group in range(60):
        n = int(rng.choice([1, 2, 4, 6, 7, 30, 400]))
        x = rng.normal(size=(n, 5))
        y = x @ rng.normal(size=5) + rng.normal(size=n)
        x = x * [1, 100, 1e-3, 1e5, 1] + [0, 0, 0, 1.5e9, 0]
        kind = group % 6
        if kind == 1:
            x[:, 2] = x[:, 0] * 3 - 1  # collinear
        if kind == 2:
            x[:, 1] = 7.0  # constant
            x[:, 4] = x[:, 0] + x[:, 2] * 1000
        if kind == 3:
            y = x[:, 0] * 2 + x[:, 1]  # a perfect fit
        if kind == 4:
            y[:] = 3.0
        want[group] = dense_fit(x, y)
        rows += [(group, *map(float, r), float(v)) for r, v in zip(x, y)]
    rows += [(1000, None, 1.0, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g int, x0 double, x1 double, x2 double, x3 double, x4 double, y double").repartition(7)
    got = defaultdict(dict)
    for r in ols(df, "g", names, "y").collect():
        got[r.g][r.variable] = [r.n, r.df, r.beta, r.se]
    assert got.keys() == want.keys()
    for group, fits in want.items():
        assert_fits(got[group], fits, names)
    assert ols(df.limit(0), "g", names, "y").count() == 0


def test_one_and_two_variables_agree_with_the_closed_forms(spark):
    rng = np.random.default_rng(10)
    rows = [(int(k % 3), float(a), float(a > 0.3), float(a + b)) for k, (a, b) in enumerate(rng.normal(size=(300, 2)))]
    df = spark.createDataFrame(rows, "g int, x double, v double, y double")
    for xs, closed in ((["x"], ols_simple(df, "g", "x", "y")), (["x", "v"], ols_controlled(df, "g", "x", "y", "v"))):
        got = sorted(tuple(r) for r in ols(df, "g", xs, "y").where("variable = 'x'").drop("variable").collect())
        assert np.allclose(got, sorted(tuple(r) for r in closed.collect()))


def test_votes_are_read_with_their_commas(spark):
    rows = [("a", v) for v in ("1,204", "7", None, "", "-3", "4.5", "many")]
    votes = spark.createDataFrame(rows, "asin string, vote string").select(drivers.review_traits()["votes"])
    assert [r[0] for r in votes.collect()] == [1204.0, 7.0, 0, 0, 0, 0, 0]
