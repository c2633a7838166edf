"""Approximate answers against exact counts on the stored tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starling.plans import recommend, sampling, text
from starling.operators import text as T
from starling.sources.tables import read_reviews, read_transactions

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_keys_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    est = sampling.approx_distinct_keys(spark, data_dir).collect()[0]["estimate"]
    exact = read_transactions(spark, data_dir).where("user_id IS NOT NULL").select("user_id").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_item_support_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    est = {r["asin"]: r["estimate"] for r in recommend.approx_item_support(spark, data_dir).collect()}
    exact = {
        r["asin"]: r["n"]
        for r in read_reviews(spark, data_dir)
        .where("overall IS NOT NULL")
        .groupBy("asin")
        .agg(F.count_distinct("reviewerID").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_vocabulary_error_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    eps = 1e-4
    rated = read_reviews(spark, data_dir).where("overall IS NOT NULL")
    exact = {r["token"]: r["n"] for r in T.token_count(rated).collect()}
    total = sum(exact.values())
    got = {r["token"]: r["estimate"] for r in text.approx_top_vocabulary(spark, data_dir).collect()}
    c1000 = sorted(exact.values(), reverse=True)[min(999, len(exact) - 1)]
    assert len(got) == min(1000, len(exact))
    for tok, est in got.items():
        assert abs(est - exact[tok]) <= eps * total
        assert exact[tok] >= c1000 - eps * total
    assert all(tok in got for tok, c in exact.items() if c > c1000 + eps * total)
