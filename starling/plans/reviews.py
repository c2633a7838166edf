"""The review table that other jobs can start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.operators.reviews import distinct_rows
from starling.session import work_path, write_table
from starling.sources.tables import read_table

REVIEW_COLUMNS = ["reviewerID", "asin", "overall", "verified", "reviewTime", "unixReviewTime", "reviewText", "summary", "vote", "style"]


def distinct_reviews(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Each different review once, with an id that it keeps in every run and its number of copies, written to a table."""
    reviews = read_table(spark, data_dir, "product_reviews").select(*REVIEW_COLUMNS)
    return write_table(distinct_rows(reviews), out_path or work_path(spark, "distinct-reviews"))


# DuckDB statement stating what the job returns besides the ids, whose form is open.
DISTINCT_REVIEWS_SQL = f"SELECT {', '.join(REVIEW_COLUMNS)}, count(*) AS n_copies FROM product_reviews GROUP BY ALL"
