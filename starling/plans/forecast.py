"""Forecasts of how reviewers rate what is new to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import ratings as R
from starling.operators.offsets import expected_ratings, fit_offsets
from starling.sources.tables import read_ratings

#: Reviews before this time (2018-01-01 UTC) are known; later ones are forecast.
KNOWN_UNTIL = 1_514_764_800


def first_ratings(reviews: DataFrame, until: int = KNOWN_UNTIL) -> DataFrame:
    """Each reviewer's ratings of products that they had not rated before ``until``, beside
    what was to be expected then: ``(reviewerID, asin, overall, prediction)``.

    ``overall`` is the latest rating.  Only ratings before ``until`` are learned from.
    """
    known = R.stored_latest_ratings(reviews.where(F.col(R.TIME) < until))
    # A pair with an earlier rating is known, so what remains has later reviews alone.
    later = R.latest_ratings(reviews.where(F.col(R.TIME) >= until)).select(R.USER, R.ITEM, R.RATING)
    first = later.join(known.select(R.USER, R.ITEM), [R.USER, R.ITEM], "left_anti")
    return expected_ratings(first, fit_offsets(known))


def forecast_first_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for all first ratings since 2018, from the reviews before."""
    return first_ratings(read_ratings(spark, data_dir))


# DuckDB statement of which ratings are forecast, and of the plain guess for
# each that a forecast has to beat: the product's mean, or else the mean of all.
FIRST_RATINGS_SQL = f"""
WITH rated AS (SELECT * FROM product_reviews WHERE overall IS NOT NULL),
known AS (SELECT reviewerID, asin, arg_max(overall, (unixReviewTime, overall)) AS r
          FROM rated WHERE unixReviewTime < {KNOWN_UNTIL} GROUP BY ALL),
latest AS (SELECT reviewerID, asin, arg_max(overall, (unixReviewTime, overall)) AS overall FROM rated GROUP BY ALL)
SELECT reviewerID, asin, overall, coalesce(m, (SELECT avg(r) FROM known)) AS plain_guess
FROM latest ANTI JOIN known USING (reviewerID, asin) LEFT JOIN (SELECT asin, avg(r) AS m FROM known GROUP BY asin) USING (asin)
"""
