"""Forecasts of first ratings: which rows, how good, and from what."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starling.plans import forecast
from tests.conftest import duck

REVIEWS = "reviewerID string, asin string, overall double, unixReviewTime long"


def _rms(differences):
    return (sum(d * d for d in differences) / len(differences)) ** 0.5


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecasts_beat_the_product_means(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = {(u, i): (r, guess) for u, i, r, guess in duck(data_dir).execute(forecast.FIRST_RATINGS_SQL).fetchall()}
    rows = forecast.forecast_first_ratings(spark, data_dir).collect()
    assert len(rows) == len(want) and {(r.reviewerID, r.asin): r.overall for r in rows} == {k: r for k, (r, _) in want.items()}
    assert all(1 <= r.prediction <= 5 for r in rows)
    if len(rows) >= 1000:
        assert _rms([r.prediction - r.overall for r in rows]) <= 0.97 * _rms([guess - r for r, guess in want.values()])


def test_later_ratings_change_no_forecast(spark, data_root):
    reviews = spark.read.parquet(os.path.join(data_root, "sf0.01", "product_reviews.parquet"))
    turned = F.when((F.col("unixReviewTime") >= forecast.KNOWN_UNTIL) & F.col("overall").isNotNull(), 6 - F.col("overall")).otherwise(F.col("overall"))
    before, after = (
        {(r.reviewerID, r.asin): round(r.prediction, 9) for r in forecast.first_ratings(t).collect()}
        for t in (reviews, reviews.withColumn("overall", turned))
    )
    assert before and before == after


def test_newcomers_and_empty_tables(spark):
    rows = [("a", "p", 5.0, 1), ("a", "q", 3.0, 1), ("b", "p", None, 1), ("b", "p", 2.0, 10), ("new", "new", 1.0, 10), ("a", "p", 1.0, 12)]
    got = {(r.reviewerID, r.asin): r for r in forecast.first_ratings(spark.createDataFrame(rows, REVIEWS), 10).collect()}
    assert set(got) == {("b", "p"), ("new", "new")}
    assert got["new", "new"].prediction == 4.0 < got["b", "p"].prediction
    # Nothing is known before the first review.
    assert {r.prediction for r in forecast.first_ratings(spark.createDataFrame(rows, REVIEWS), 0).collect()} == {3.0}
    assert forecast.first_ratings(spark.createDataFrame([], REVIEWS)).count() == 0
