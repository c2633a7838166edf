"""Distinct reviews: what counts as a copy, and ids that last."""

from __future__ import annotations

import os

import pytest

from starling.operators.reviews import distinct_rows
from starling.plans import reviews
from tests.conftest import assert_same_rows, duck

SCHEMA = "a string, b double, c struct<x:string,y:string>"
# Made-up rows that differ only in what is null, empty or in another place.
DIFFERENT = [
    (None, None, None), ("", None, None), (None, None, (None, None)), (None, None, ("", None)), (None, None, (None, "")),
    ("null", None, None), ("a", 1.0, None), ("A", 1.0, None), ("a ", 1.0, None), ("e\u0301", 1.0, None), ("\u00e9", 1.0, None),
    ('","b":1.0', None, None), (None, float("nan"), None), (None, 0.0, None), ("x", None, ("y", "z")), ("xy", None, ("", "z")),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_reviews_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = reviews.distinct_reviews(spark, data_dir)
    assert_same_rows(got.drop("review_id").collect(), duck(data_dir).execute(reviews.DISTINCT_REVIEWS_SQL).fetchall(), got.columns[1:])
    assert got.select("review_id").distinct().count() == got.count()
    assert got.agg({"n_copies": "sum"}).first()[0] == spark.read.parquet(f"{data_dir}/product_reviews.parquet").count()


def test_rows_are_copies_only_if_all_values_are_equal(spark):
    rows = spark.createDataFrame(DIFFERENT * 2 + DIFFERENT[:3], SCHEMA)
    got = distinct_rows(rows.repartition(5)).collect()
    assert len({r.review_id for r in got}) == len(got) == len(DIFFERENT)
    assert sorted(r.n_copies for r in got) == [2] * (len(DIFFERENT) - 3) + [3] * 3
    assert distinct_rows(rows.limit(0)).count() == 0


def test_ids_stay_when_rows_are_added(spark):
    before = {r.review_id for r in distinct_rows(spark.createDataFrame(DIFFERENT[:9], SCHEMA)).collect()}
    after = {r.review_id for r in distinct_rows(spark.createDataFrame(DIFFERENT[::-1], SCHEMA)).collect()}
    assert len(before) == 9 and before < after
    # -0.0 and 0.0 are equal, so they have one id.
    zeros = [distinct_rows(spark.createDataFrame([("a", z, None)], SCHEMA)).first().review_id for z in (0.0, -0.0)]
    assert zeros[0] == zeros[1]
