"""Timed sampler runs: their samples are those of the comparison."""

from __future__ import annotations

import os

from starling.plans import sampling
from tests.conftest import assert_same_rows, duck


def test_each_sampler_is_timed_on_its_own(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = sampling.sampler_timings(spark, data_dir)
    assert all(0 < r.seconds < 600 for r in got.collect())
    want = duck(data_dir).execute(f"SELECT method, percent, n FROM ({sampling.SAMPLER_COMPARISON_SQL})").fetchall()
    assert_same_rows(got.drop("seconds").collect(), want, ["method", "percent", "n"])


def test_every_run_opens_the_table_anew(spark):
    opened = []

    def read():
        opened.append(spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double"))
        return opened[-1]

    assert sampling.time_samplers(read, "k", "v", [1.0, 0.5]).count() == len(opened) == 4
