"""Expected ratings from two offsets: how a product is rated, and how a reviewer rates.

Unlike neighbour lists, offsets need no shared reviewers, so they also serve
products and reviewers with a single rating, and fall back to the mean of all
ratings for those with none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.ratings import ITEM, RATING, USER
from starling.session import materialize

#: Ratings at the mean that every product and reviewer starts with: few own ratings move an offset little.
ITEM_PRIOR, USER_PRIOR = 3, 5
#: The offsets of products and reviewers are refined in turn this often; later rounds change hardly anything.
ROUNDS = 2
LOWEST, HIGHEST = 1.0, 5.0


@dataclass
class Offsets:
    """The mean of all ratings (null without any), and tables of offsets from it."""

    mean: float | None
    items: DataFrame
    users: DataFrame


def _offsets(rests: DataFrame, key: str, prior: int, name: str) -> DataFrame:
    """Damped mean of ``rest`` per key; combined inside tasks, so a busy key needs no task of its own."""
    return materialize(rests.groupBy(key).agg((F.sum("rest") / (F.count("*") + prior)).alias(name)), name)


def fit_offsets(ratings: DataFrame, rounds: int = ROUNDS) -> Offsets:
    """Fit both kinds of offsets to ``ratings``, which has one row per reviewer and product.

    Rows without a rating are left out.
    """
    ratings = ratings.where(F.col(RATING).isNotNull()).select(USER, ITEM, RATING)
    mean = ratings.agg(F.avg(RATING)).first()[0]
    above = F.col(RATING) - F.lit(mean)
    items = _offsets(ratings.select(ITEM, above.alias("rest")), ITEM, ITEM_PRIOR, "item_offset")
    for last in [False] * (rounds - 1) + [True]:
        users = _offsets(ratings.join(items, ITEM).select(USER, (above - F.col("item_offset")).alias("rest")), USER, USER_PRIOR, "user_offset")
        if not last:
            items = _offsets(ratings.join(users, USER).select(ITEM, (above - F.col("user_offset")).alias("rest")), ITEM, ITEM_PRIOR, "item_offset")
    return Offsets(mean, items, users)


def expected_ratings(pairs: DataFrame, offsets: Offsets) -> DataFrame:
    """Add the ``prediction`` for each row's reviewer and product, from 1 to 5 and never null.

    Unknown reviewers and products count as average ones.  Where no rating is
    known at all, the middle of the scale is expected.
    """
    mean = (LOWEST + HIGHEST) / 2 if offsets.mean is None else offsets.mean
    both = pairs.join(offsets.items, ITEM, "left").join(offsets.users, USER, "left")
    expected = F.lit(mean) + F.coalesce("item_offset", F.lit(0.0)) + F.coalesce("user_offset", F.lit(0.0))
    return both.select(*[F.col(c) for c in pairs.columns], F.least(F.greatest(expected, F.lit(LOWEST)), F.lit(HIGHEST)).alias("prediction"))
