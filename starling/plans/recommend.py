"""Item-item recommender jobs over the review table of a data folder.

The pipeline: latest rating per reviewer and product; products with at least
25 reviewers; then, once, reviewers with at least 5 remaining products;
rounded mean-centred cosine similarity over co-raters; the 50 most similar
neighbours per product; similarity-weighted mean of a reviewer's ratings of
at least 2 neighbours; products the reviewer already rated are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import ratings as R
from starling.operators import similarity as S
from starling.session import materialize, work_path, write_table
from starling.sources.tables import read_ratings, read_targets

MIN_USERS, MIN_ITEMS, NEIGHBOURS, MIN_COMMON, MIN_NEIGHBOURS = 25, 5, 50, 2, 2


def _filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.filtered_ratings(read_ratings(spark, data_dir), MIN_USERS, MIN_ITEMS, store=True)


def _targets(spark: SparkSession, data_dir: str, filtered: DataFrame) -> DataFrame:
    return R.present_targets(filtered, read_targets(spark, data_dir))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's most recent rating of each product."""
    return R.latest_ratings(read_ratings(spark, data_dir))


def product_rating_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raters and mean rating of each product after every day with reviews."""
    return R.rating_timeline(read_ratings(spark, data_dir))


def filter_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest ratings of products with at least 25 reviewers."""
    latest = R.stored_latest_ratings(read_ratings(spark, data_dir)).select(R.USER, R.ITEM, R.RATING)
    return R.filter_item_support(latest, MIN_USERS)


def filter_user_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Then, once, reviewers with at least 5 remaining products."""
    return _filtered(spark, data_dir)


def kcore_rating_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both support filters repeated until neither removes anything."""
    latest = R.stored_latest_ratings(read_ratings(spark, data_dir)).select(R.USER, R.ITEM, R.RATING)
    return R.kcore_ratings(latest, MIN_USERS, MIN_ITEMS)


def target_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered ratings of the requested products."""
    filtered = _filtered(spark, data_dir)
    return R.select_targets(filtered, read_targets(spark, data_dir))


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: its filtered ratings, their number and mean."""
    return R.item_profiles(_filtered(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: their filtered ratings and count."""
    return R.user_profiles(_filtered(spark, data_dir))


def utility_matrix_coo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest ratings as sparse coordinates with dense integer indices."""
    latest = R.stored_latest_ratings(read_ratings(spark, data_dir))
    return R.utility_matrix_coo(latest)


def co_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target, co-rated products with both ratings per shared reviewer."""
    filtered = _filtered(spark, data_dir)
    return S.co_rated_pairs(filtered, _targets(spark, data_dir, filtered), MIN_COMMON)


def _target_similarity(spark: SparkSession, data_dir: str):
    filtered = _filtered(spark, data_dir)
    return filtered, S.item_similarity(filtered, _targets(spark, data_dir, filtered), MIN_COMMON)


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded positive similarity of each target to other products."""
    _, sim = _target_similarity(spark, data_dir)
    return sim.select(R.ITEM, "neighbor", "sim", "n_common")


def _target_neighbours(spark: SparkSession, data_dir: str):
    filtered, sim = _target_similarity(spark, data_dir)
    return filtered, S.top_neighbors(sim, NEIGHBOURS)


def top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most similar products to each target."""
    _, nb = _target_neighbours(spark, data_dir)
    return nb.select(R.ITEM, "rank", "neighbor", "sim")


def neighbor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers' ratings of each target's neighbours (at least 2)."""
    filtered, nb = _target_neighbours(spark, data_dir)
    return S.neighbor_ratings(filtered, nb, MIN_NEIGHBOURS).select(R.ITEM, R.USER, "neighbor", "rating", "sim")


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-mean predictions, before removing rated pairs."""
    filtered, nb = _target_neighbours(spark, data_dir)
    return S.predict_ratings(filtered, nb, MIN_NEIGHBOURS)


def recommend(reviews: DataFrame, targets) -> DataFrame:
    """Predicted ratings of the target products for reviewers who have not
    rated them: ``(asin, reviewerID, prediction)``.  ``targets`` is a
    DataFrame with an ``asin`` column or a list of product codes."""
    filtered = R.filtered_ratings(reviews, MIN_USERS, MIN_ITEMS, store=True)
    present = R.present_targets(filtered, targets)
    nb = S.top_neighbors(S.item_similarity(filtered, present, MIN_COMMON), NEIGHBOURS)
    return S.exclude_rated(S.predict_ratings(filtered, nb, MIN_NEIGHBOURS), filtered)


def recommend_target_items(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Predictions for the requested products, written to a table."""
    preds = recommend(read_ratings(spark, data_dir), read_targets(spark, data_dir))
    return write_table(preds, out_path or work_path(spark, "predictions"))


def predictions_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final predictions nested into one list per requested product."""
    preds = recommend(read_ratings(spark, data_dir), read_targets(spark, data_dir))
    return S.predictions_by_item(preds)


def item_similarity_all_pairs(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Similarity of every pair of supported products, written to a table."""
    sim = S.item_similarity_all_pairs(_filtered(spark, data_dir), MIN_COMMON)
    stored = write_table(sim, out_path or work_path(spark, "similarity"))
    return stored.select(R.ITEM, "neighbor", "sim", "n_common")


def _all_neighbours(spark: SparkSession, data_dir: str, out_path: str | None = None):
    filtered = _filtered(spark, data_dir)
    nb = S.top_neighbors_all_items(filtered, MIN_COMMON, NEIGHBOURS)
    return filtered, write_table(nb, out_path or work_path(spark, "neighbours"))


def top_neighbors_all_items(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The 50 nearest neighbours of every supported product, written to a table."""
    _, nb = _all_neighbours(spark, data_dir, out_path)
    return nb.select(R.ITEM, "rank", "neighbor", "sim")


def recommend_all_items(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Predictions for every supported product and every reviewer who has
    not rated it, written to a table partitioned by product."""
    filtered, nb = _all_neighbours(spark, data_dir)
    preds = S.predict_unrated(filtered, nb, MIN_NEIGHBOURS)
    stored = write_table(preds, out_path or work_path(spark, "predictions-all"), partition_by=[R.ITEM])
    return stored.select(R.ITEM, R.USER, "prediction")


def holdout_error(reviews: DataFrame) -> DataFrame:
    """Error of item-item predictions on withheld ratings.

    Every reviewer with at least two latest ratings withholds the most recent
    one (ties to the larger product code).  The recommender is fitted on the
    remaining ratings (same filters, similarity and neighbours) and predicts
    each withheld rating from at least 2 neighbours.  One row: withheld
    ratings, predicted ones, coverage, mean absolute error and root mean
    squared error over the predicted ones.
    """
    latest = R.stored_latest_ratings(reviews)
    last = (
        latest.groupBy(R.USER)
        .agg(F.count("*").alias("n"), F.max(F.struct(F.col(R.TIME), F.col(R.ITEM))).alias("m"))
        .where(F.col("n") >= 2)
        .select(R.USER, F.col(f"m.{R.ITEM}").alias(R.ITEM))
    )
    held = latest.join(last, [R.USER, R.ITEM], "left_semi").select(R.USER, R.ITEM, R.RATING)
    train = latest.select(R.USER, R.ITEM, R.RATING).join(last, [R.USER, R.ITEM], "left_anti")
    filtered = materialize(R.filter_user_support(R.filter_item_support(train, MIN_USERS), MIN_ITEMS), "holdout-train")
    # Nearly every product is withheld by someone, and the all-pairs join splits prolific reviewers.
    nb = S.top_neighbors_all_items(filtered, MIN_COMMON, NEIGHBOURS)
    candidates = held.select(R.USER, R.ITEM).join(nb.select(R.ITEM, "neighbor", "sim_h"), R.ITEM)
    rated = filtered.select(R.USER, F.col(R.ITEM).alias("neighbor"), F.col(R.RATING).alias("r"))
    sums = (
        candidates.join(rated, [R.USER, "neighbor"])
        .groupBy(R.USER, R.ITEM)
        .agg(F.count("*").alias("k"), F.sum(F.col("sim_h") * F.col("r")).alias("num"), F.sum("sim_h").alias("den"))
        .where(F.col("k") >= MIN_NEIGHBOURS)
    )
    prediction = F.rint(F.lit(100.0) * F.col("num") / F.col("den")) / F.lit(100.0)
    scored = held.join(sums.select(R.USER, R.ITEM, prediction.alias("prediction")), [R.USER, R.ITEM], "left")
    err = F.col("prediction") - F.col(R.RATING)
    return scored.agg(
        F.count("*").alias("n_heldout"),
        F.count("prediction").alias("n_predicted"),
        F.try_divide(F.count("prediction").cast("double"), F.count("*").cast("double")).alias("coverage"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def recommend_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the recommender on the review table."""
    return holdout_error(read_ratings(spark, data_dir))


def approx_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reviewers per product (HyperLogLog sketches, which stay small for products with few)."""
    rated = read_ratings(spark, data_dir).where(F.col(R.RATING).isNotNull())
    return rated.groupBy(R.ITEM).agg(F.hll_sketch_estimate(F.hll_sketch_agg(R.USER, 14)).cast("double").alias("estimate"))


# DuckDB statements stating what the recommender jobs return, over the tables
# registered as views under their own names.

_LATEST_CTE = """
latest AS (
  SELECT reviewerID, asin, overall, unixReviewTime FROM (
    SELECT *, row_number() OVER (PARTITION BY reviewerID, asin ORDER BY unixReviewTime DESC, overall DESC) AS rn
    FROM product_reviews WHERE overall IS NOT NULL) WHERE rn = 1)"""

_FILTERED_CTE = _LATEST_CTE + """,
f1 AS (SELECT * FROM latest WHERE asin IN (SELECT asin FROM latest GROUP BY asin HAVING count(*) >= 25)),
f AS (SELECT reviewerID, asin, overall FROM f1
      WHERE reviewerID IN (SELECT reviewerID FROM f1 GROUP BY reviewerID HAVING count(*) >= 5)),
means AS (SELECT asin, avg(overall) AS m FROM f GROUP BY asin),
c AS (SELECT f.reviewerID, f.asin, f.overall, f.overall - means.m AS a FROM f JOIN means USING (asin)),
targets AS (SELECT DISTINCT asin FROM target_items WHERE asin IN (SELECT asin FROM f))"""


def _similarity_cte(pair_filter: str) -> str:
    return f""",
pairs AS (
  SELECT t.asin, o.asin AS neighbor, sum(t.a * o.a) AS num, sum(t.a * t.a) AS si, sum(o.a * o.a) AS sj,
         count(*) AS n_common
  FROM c t JOIN c o ON t.reviewerID = o.reviewerID AND t.asin <> o.asin
  WHERE {pair_filter}
  GROUP BY t.asin, o.asin HAVING count(*) >= 2),
sim0 AS (SELECT asin, neighbor, round_even(num / nullif(sqrt(si) * sqrt(sj), 0) * 100, 0) AS sim_h, n_common FROM pairs),
sim AS (SELECT asin, neighbor, sim_h / 100 AS sim, sim_h, n_common FROM sim0 WHERE sim_h > 0),
nb AS (SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY asin ORDER BY sim_h DESC, neighbor) AS INTEGER) AS rank FROM sim)
  WHERE rank <= 50),
nr AS (SELECT nb.asin, f.reviewerID, nb.neighbor, f.overall AS rating, nb.sim, nb.sim_h FROM nb JOIN f ON f.asin = nb.neighbor),
nr2 AS (SELECT * FROM nr SEMI JOIN (SELECT asin, reviewerID FROM nr GROUP BY ALL HAVING count(*) >= 2) q USING (asin, reviewerID)),
pr AS (SELECT asin, reviewerID, round_even(100.0 * sum(sim_h * rating) / sum(sim_h), 0) / 100 AS prediction
       FROM nr2 GROUP BY asin, reviewerID),
rec AS (SELECT pr.* FROM pr ANTI JOIN f USING (reviewerID, asin))"""


_TARGET_CHAIN = _FILTERED_CTE + _similarity_cte("t.asin IN (SELECT asin FROM targets)")
_ALL_CHAIN = _FILTERED_CTE + _similarity_cte("TRUE")

LATEST_RATINGS_SQL = f"WITH {_LATEST_CTE} SELECT reviewerID, asin, overall, unixReviewTime FROM latest"
FILTER_ITEM_SUPPORT_SQL = f"WITH {_FILTERED_CTE} SELECT reviewerID, asin, overall FROM f1"
FILTER_USER_SUPPORT_SQL = f"WITH {_FILTERED_CTE} SELECT reviewerID, asin, overall FROM f"
TARGET_ITEM_RATINGS_SQL = f"WITH {_FILTERED_CTE} SELECT * FROM f WHERE asin IN (SELECT asin FROM target_items)"
ITEM_PROFILES_SQL = f"""WITH {_FILTERED_CTE}
SELECT asin, count(*) AS n_raters, avg(overall) AS mean,
       list({{'reviewerID': reviewerID, 'overall': overall}} ORDER BY reviewerID) AS ratings
FROM f GROUP BY asin"""
USER_PROFILES_SQL = f"""WITH {_FILTERED_CTE}
SELECT reviewerID, count(*) AS n_items, list({{'asin': asin, 'overall': overall}} ORDER BY asin) AS ratings
FROM f GROUP BY reviewerID"""
UTILITY_MATRIX_COO_SQL = f"""WITH {_LATEST_CTE}
SELECT 'ratings' AS matrix_label, dense_rank() OVER (ORDER BY reviewerID) - 1 AS i,
       dense_rank() OVER (ORDER BY asin) - 1 AS j, overall AS value, reviewerID, asin
FROM latest"""
CO_RATED_PAIRS_SQL = f"""WITH {_FILTERED_CTE},
rows AS (
  SELECT t.asin, o.asin AS other_asin, t.reviewerID, t.overall AS r_target, o.overall AS r_other
  FROM f t JOIN f o ON t.reviewerID = o.reviewerID AND t.asin <> o.asin
  WHERE t.asin IN (SELECT asin FROM targets))
SELECT r.* FROM rows r SEMI JOIN (SELECT asin, other_asin FROM rows GROUP BY ALL HAVING count(*) >= 2) q
USING (asin, other_asin)"""
ITEM_SIMILARITY_SQL = f"WITH {_TARGET_CHAIN} SELECT asin, neighbor, sim, n_common FROM sim"
TOP_NEIGHBORS_SQL = f"WITH {_TARGET_CHAIN} SELECT asin, rank, neighbor, sim FROM nb"
NEIGHBOR_RATINGS_SQL = f"WITH {_TARGET_CHAIN} SELECT asin, reviewerID, neighbor, rating, sim FROM nr2"
PREDICT_RATINGS_SQL = f"WITH {_TARGET_CHAIN} SELECT asin, reviewerID, prediction FROM pr"
RECOMMEND_TARGET_ITEMS_SQL = f"WITH {_TARGET_CHAIN} SELECT asin, reviewerID, prediction FROM rec"
PREDICTIONS_BY_ITEM_SQL = f"""WITH {_TARGET_CHAIN}
SELECT asin, count(*) AS n, list({{'reviewerID': reviewerID, 'prediction': prediction}} ORDER BY reviewerID) AS predictions
FROM rec GROUP BY asin"""
ITEM_SIMILARITY_ALL_PAIRS_SQL = f"WITH {_ALL_CHAIN} SELECT asin, neighbor, sim, n_common FROM sim"
ALL_NEIGHBOURS_SQL = f"WITH {_ALL_CHAIN} SELECT asin, rank, neighbor, sim, sim_h FROM nb"
TOP_NEIGHBORS_ALL_ITEMS_SQL = f"WITH {_ALL_CHAIN} SELECT asin, rank, neighbor, sim FROM nb"
RECOMMEND_ALL_ITEMS_SQL = f"WITH {_ALL_CHAIN} SELECT asin, reviewerID, prediction FROM rec"
ITEM_SUPPORT_SQL = """
SELECT asin, count(DISTINCT reviewerID) AS n_raters FROM product_reviews WHERE overall IS NOT NULL GROUP BY asin
"""
PRODUCT_RATING_TIMELINE_SQL = """
WITH rated AS (SELECT * FROM product_reviews WHERE overall IS NOT NULL),
times AS (SELECT DISTINCT asin, unixReviewTime AS t FROM rated),
standing AS (
  SELECT times.asin, t, reviewerID, arg_max(overall, (unixReviewTime, overall)) AS r
  FROM times JOIN rated ON rated.asin = times.asin AND unixReviewTime <= t GROUP BY ALL)
SELECT asin, t AS unixReviewTime, count(*) AS n_raters, avg(r) AS mean FROM standing GROUP BY ALL
"""
