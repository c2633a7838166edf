"""Star ratings from the words of a review, all vocabulary words weighed together.

Ridge regression of the rating on every word's share of the review's tokens,
z-scored.  Everything it needs is one matrix of sums: the words of a review, its
rating and a constant are the entries of a sparse row, and the products of all
pairs of entries are summed over the reviews.  That matrix has the size of the
vocabulary squared, whatever the number of reviews, and is solved at once.
"""

from __future__ import annotations

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions.text import has_tokens, tokens, with_token_occurrences
from starling.operators.association import vocabulary
from starling.operators.matrix import entry_products
from starling.operators.stats import ZERO_TOLERANCE


class TextRatingModel(NamedTuple):
    """The rating of a text: ``start`` plus each word's weight times its share of
    the tokens.  ``start`` is None if there was nothing to learn from."""

    start: float | None
    weights: dict[str, float]


def _constant_map(values: dict[str, float], kind: str) -> Column:
    """A map with one value per vocabulary word, which Spark parses once per query."""
    return F.from_json(F.lit(json.dumps(values)), f"map<string,{kind}>")


def fit_text_ratings(observations: DataFrame, k: int = 1000, penalty: float = 1.0) -> TextRatingModel:
    """Minimise the mean squared error plus ``penalty`` times the sum of squared
    weights of the z-scored shares, over the ``k`` most frequent tokens.

    ``observations`` are those of :func:`starling.operators.association.review_observations`.
    A word whose share never varies gets no weight.
    """
    terms = [r.term for r in vocabulary(observations, k).orderBy("rank").collect()]
    if not terms:
        return TextRatingModel(None, {})
    n, place = len(terms), _constant_map({t: j for j, t in enumerate(terms)}, "int")
    counted = with_token_occurrences(observations.select("tokens", "n_tokens", "rating"), "tokens", "occurrences")
    shares = F.transform(
        "occurrences", lambda o: F.struct(F.try_element_at(place, o["token"]).alias("j"), (o["occ"] / F.col("n_tokens")).alias("v"))
    )
    # The rating and a constant are two more entries of every row.
    more = F.array(*[F.struct(F.lit(j).alias("j"), v.alias("v")) for j, v in ((n, F.col("rating")), (n + 1, F.lit(1.0)))])
    rows = counted.select(F.concat(F.filter(shares, lambda e: e["j"].isNotNull()), more).alias("entries"))
    found = entry_products(rows, []).toArrow()
    sums = np.zeros((n + 2, n + 2))
    sums[found["j"].to_numpy(), found["k"].to_numpy()] = found["value"].to_numpy()
    means, squares = sums[-1, :-1] / sums[-1, -1], sums[:-1, :-1] / sums[-1, -1]
    covariance = squares - np.outer(means, means)
    variance, size = np.diag(covariance)[:n], np.diag(squares)[:n]
    scale = np.where(variance > ZERO_TOLERANCE * size, 1 / np.sqrt(np.maximum(variance, 1e-300)), 0)
    among = covariance[:n, :n] * np.outer(scale, scale)
    weights = np.linalg.solve(among + penalty * np.eye(n), covariance[:n, n] * scale) * scale
    return TextRatingModel(float(means[n] - weights @ means[:n]), dict(zip(terms, weights.tolist())))


def estimate_missing(reviews: DataFrame, model: TextRatingModel, text: str = "reviewText", rating: str = "overall") -> DataFrame:
    """``reviewerID``, ``asin``, ``unixReviewTime`` and ``prediction`` (1 to 5) of every
    review without a rating whose text has a token; repeated rows each time."""
    missing = reviews.where(F.col(rating).isNull() & F.col(text).isNotNull() & has_tokens(text))
    columns = ["reviewerID", "asin", "unixReviewTime"]
    found = missing.select(*columns, tokens(text).alias("tokens"))
    if model.start is None:
        return found.select(*columns, F.lit(None).cast("double").alias("prediction"))
    weight_of = _constant_map(model.weights, "double")
    counted = with_token_occurrences(found, "tokens", "occurrences")
    total = F.aggregate(
        "occurrences", F.lit(0.0), lambda s, o: s + o["occ"] * F.coalesce(F.try_element_at(weight_of, o["token"]), F.lit(0.0))
    )
    prediction = F.lit(model.start) + total / F.size("tokens")
    return counted.select(*columns, F.least(F.greatest(prediction, F.lit(1.0)), F.lit(5.0)).alias("prediction"))
