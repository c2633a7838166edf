"""Which traits of a review go with its star rating, product by product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.numeric import student_t_two_sided_p
from starling.functions.text import has_tokens, tokens
from starling.operators.stats import ols
from starling.sources.tables import read_table, spread


def review_traits() -> dict[str, Column]:
    """What is known of a review besides its rating, each as a number."""
    votes = F.translate("vote", ",", "")
    return {
        "verified": F.coalesce(F.col("verified"), F.lit(False)).cast("double"),
        "tokens": F.size(tokens("reviewText")).cast("double"),
        "votes": F.when(votes.rlike("^[0-9]+$"), votes.cast("double")).otherwise(F.lit(0.0)),
        "time": F.col("unixReviewTime").cast("double"),
    }


def rating_drivers(reviews: DataFrame, traits: dict[str, Column] | None = None, by: str = "asin") -> DataFrame:
    """For each value of ``by`` and each trait, the slope of the rating with all
    other traits held constant: ``(asin, trait, n, df, beta, se, p)``.

    Reviews without a rating or a token are left out; repeated rows count each
    time.  Any number of traits can be given, by name.  Slopes are those of
    z-scored variables; see :func:`starling.operators.stats.ols` for the undefined
    ones.  ``p`` is two-sided, and null for a perfect fit.
    """
    traits = review_traits() if traits is None else traits
    usable = F.col("reviewText").isNotNull() & F.col("overall").isNotNull() & has_tokens("reviewText")
    observed = reviews.where(usable).select(by, F.col("overall").alias("_rating"), *[c.alias(f"_{t}") for t, c in traits.items()])
    fits = ols(observed, by, [f"_{t}" for t in traits], "_rating")
    p = F.when(F.col("se") > 0, student_t_two_sided_p(F.col("beta") / F.col("se"), F.col("df")))
    return fits.select(by, F.substring("variable", 2, 2**31 - 1).alias("trait"), "n", "df", "beta", "se", p.alias("p"))


def rating_drivers_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """How verification, length, votes and time go with the rating of each product."""
    return rating_drivers(spread(read_table(spark, data_dir, "product_reviews")))
