"""Recommendations for reviewers, from neighbour lists that are fitted once and stored.

Fitting compares all pairs of products and is run now and then; serving looks
the lists up for whoever was active since, newcomers included, and never fits
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import ratings as R
from starling.operators import similarity as S
from starling.plans import recommend
from starling.session import materialize, work_path, write_table
from starling.sources.tables import read_ratings

#: Reviews before this time (2018-01-01 UTC) fit the stored lists; reviewers active since then are served.
FITTED_UNTIL = 1_514_764_800
#: Products that a reviewer is recommended.
LIST_LENGTH = 10


def fit_neighbours(reviews: DataFrame, path: str | None = None) -> DataFrame:
    """Neighbour lists of all supported products of ``reviews``, written to a table at ``path``."""
    filtered = R.filtered_ratings(reviews, recommend.MIN_USERS, recommend.MIN_ITEMS, store=True)
    lists = S.top_neighbors_all_items(filtered, recommend.MIN_COMMON, recommend.NEIGHBOURS)
    return write_table(lists, path or work_path(reviews.sparkSession, "neighbours"))


def serve(neighbours: DataFrame, reviews: DataFrame, since: int) -> DataFrame:
    """Predictions for every reviewer with a rating at or after ``since``: ``(asin, reviewerID, prediction)``.

    ``neighbours`` is a table that :func:`fit_neighbours` has stored.  A reviewer's
    latest ratings all count, older ones too, and without any support filter: a
    newcomer with two ratings is served as well.  Products that the reviewer has
    rated are left out.

    Only the ratings of the reviewers served are shuffled and joined, so the cost
    follows their number and not that of all reviews.
    """
    rated = reviews.where(F.col(R.RATING).isNotNull())
    active = rated.where(F.col(R.TIME) >= since).select(R.USER).distinct()
    latest = R.latest_ratings(rated.join(active, R.USER, "left_semi")).select(R.USER, R.ITEM, R.RATING)
    latest = materialize(latest, "served-ratings")
    return S.predict_unrated(latest, neighbours, recommend.MIN_NEIGHBOURS)


def serve_stored_neighbors(spark: SparkSession, data_dir: str, path: str | None = None, until: int = FITTED_UNTIL) -> DataFrame:
    """Fit on the reviews before ``until``, store the lists, and serve from them whoever was active afterwards."""
    reviews = read_ratings(spark, data_dir)
    return serve(fit_neighbours(reviews.where(F.col(R.TIME) < until), path), reviews, until)


def top_products(ratings: DataFrame, neighbours: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """The ``k`` products that each reviewer is predicted to rate highest: ``(reviewerID, rank, asin, prediction)``.

    Equal predictions are ordered by product.  Reviewers without a prediction are
    absent.  Every task cuts its reviewers' lists to ``k`` before the lists meet.
    """
    predictions = S.predict_unrated(ratings, neighbours, recommend.MIN_NEIGHBOURS)
    return S.top_predictions(predictions, k)


def top_products_per_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every reviewer, from the neighbour lists of all supported products."""
    filtered = R.filtered_ratings(read_ratings(spark, data_dir), recommend.MIN_USERS, recommend.MIN_ITEMS, store=True)
    neighbours = materialize(S.top_neighbors_all_items(filtered, recommend.MIN_COMMON, recommend.NEIGHBOURS), "neighbours")
    return top_products(filtered, neighbours)


# DuckDB statements stating what the serving jobs return, over the reviews
# registered as a view under their own name.

SERVE_STORED_NEIGHBORS_SQL = f"""
WITH past AS (SELECT * FROM product_reviews WHERE unixReviewTime < {FITTED_UNTIL}),
lists AS ({recommend.ALL_NEIGHBOURS_SQL.replace("FROM product_reviews", "FROM past")}),
now AS (
  SELECT reviewerID, asin, arg_max(overall, (unixReviewTime, overall)) AS r FROM product_reviews
  WHERE overall IS NOT NULL AND reviewerID IN (
    SELECT reviewerID FROM product_reviews WHERE overall IS NOT NULL AND unixReviewTime >= {FITTED_UNTIL})
  GROUP BY reviewerID, asin)
SELECT lists.asin, now.reviewerID, round_even(100.0 * sum(sim_h * r) / sum(sim_h), 0) / 100 AS prediction
FROM lists JOIN now ON now.asin = lists.neighbor
WHERE (now.reviewerID, lists.asin) NOT IN (SELECT (reviewerID, asin) FROM now)
GROUP BY lists.asin, now.reviewerID HAVING count(*) >= 2
"""

TOP_PRODUCTS_PER_REVIEWER_SQL = f"""
WITH predicted AS ({recommend.RECOMMEND_ALL_ITEMS_SQL})
SELECT reviewerID, CAST(row_number() OVER (PARTITION BY reviewerID ORDER BY prediction DESC, asin) AS INTEGER) AS rank, asin, prediction
FROM predicted QUALIFY rank <= {LIST_LENGTH}
"""
