"""Word, token and letter statistics over review text.

Counting is a ``groupBy`` after ``explode``: Spark combines counts inside each
task before the shuffle, so a very frequent word ("the", ".") costs one row
per task, not one per occurrence.  Top-k selection uses ``orderBy().limit()``,
which Spark plans as a per-task top-k followed by a merge of at most k rows
per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.numeric import round_half_even
from starling.functions.text import LETTERS, explode_values, tokens, with_letter_counts, with_token_occurrences, words

ID_COLUMNS = ["reviewerID", "asin", "unixReviewTime"]


def tokenize_reviews(reviews: DataFrame, text: str = "reviewText") -> DataFrame:
    """Rows with text, with their tokens in text order (possibly empty)."""
    return reviews.where(F.col(text).isNotNull()).select(*ID_COLUMNS, tokens(text).alias("tokens"))


def token_count(reviews: DataFrame, text: str = "reviewText") -> DataFrame:
    """Total occurrences of each token over all texts: ``(token, n)``."""
    token, found = explode_values(tokens(text), "token")
    return reviews.where(F.col(text).isNotNull()).select(token).where(found).groupBy("token").agg(F.count("*").alias("n"))


def rank_top(counts: DataFrame, item: str, count: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``count``, ties by ``item`` ascending,
    numbered 1..k.  Only the bounded top-k reaches the single ranking task."""
    order = [F.col(count).desc(), F.col(item).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        F.col(item),
        F.col(count),
    )


def top_vocabulary(reviews: DataFrame, k: int = 1000, text: str = "reviewText", rating: str = "overall") -> DataFrame:
    """The ``k`` most frequent tokens of rated texts: ``(rank, token, n)``.

    No stop words: punctuation tokens compete.  Ties go to the smaller token.
    """
    rated = reviews.where(F.col(rating).isNotNull())
    return rank_top(token_count(rated, text), "token", "n", k)


def word_count(reviews: DataFrame, text: str = "reviewText") -> DataFrame:
    """Occurrences of each lower-cased, white-space separated word."""
    word, found = explode_values(words(text), "word")
    return reviews.where(F.col(text).isNotNull()).select(word).where(found).groupBy("word").agg(F.count("*").alias("n"))


def letter_counts(reviews: DataFrame, text: str = "reviewText") -> DataFrame:
    """26 rows per text, one per letter a-z, with its count (zeros included)."""
    return with_letter_counts(reviews, text, keep=ID_COLUMNS)


def letter_sums(letter_rows: DataFrame) -> DataFrame:
    """Per letter: ``s``, ``ss``, ``n_docs`` and population deviation ``sd``
    of the per-document counts; 26 groups, combined inside tasks."""
    return letter_rows.groupBy("letter").agg(
        F.sum("n").alias("s"),
        F.sum(F.col("n") * F.col("n")).alias("ss"),
        F.count("*").alias("n_docs"),
        F.stddev_pop("n").alias("sd"),
    )


def letter_stats(reviews: DataFrame, text: str = "reviewText") -> DataFrame:
    """Per letter: sum, sum of squares, documents, mean and population std.

    Always 26 rows: letters without documents report zeros and null
    statistics.
    """
    return finish_letter_stats(letter_sums(with_letter_counts(reviews, text)))


def finish_letter_stats(sums: DataFrame) -> DataFrame:
    """From ``(letter, s, ss, n_docs, sd)`` to the reported statistics, one
    row for each of the 26 letters.

    The mean is ``rint(100 s / n) / 100`` on exact integer sums, so a mean that
    sits exactly on a rounding half rounds to even.
    """
    spark = sums.sparkSession
    letters = spark.createDataFrame([(c,) for c in LETTERS], "letter string")
    full = letters.join(F.broadcast(sums), "letter", "left")
    n = F.coalesce(F.col("n_docs"), F.lit(0))
    mean = F.when(n > 0, F.rint(F.lit(100.0) * F.col("s") / n) / F.lit(100.0))
    return full.select(
        "letter",
        F.coalesce(F.col("s"), F.lit(0)).cast("bigint").alias("s"),
        F.coalesce(F.col("ss"), F.lit(0)).cast("bigint").alias("ss"),
        n.cast("bigint").alias("n_docs"),
        mean.alias("mean"),
        F.when(n > 0, round_half_even(F.col("sd"))).alias("std"),
    )


def approx_top_vocabulary(
    reviews: DataFrame,
    k: int = 1000,
    eps: float = 1e-4,
    text: str = "reviewText",
    rating: str = "overall",
) -> DataFrame:
    """Approximate ``k`` most frequent tokens in bounded memory per task.

    Each task keeps a Misra-Gries summary of ``ceil(1/eps)`` counters over
    its tokens; summaries are merged by summing counters per token.  Every
    estimate undercounts by at most ``eps * N`` (``N`` = all tokens), which
    bounds both the estimates and which tokens can be returned.
    """
    capacity = math.ceil(1.0 / eps)

    def summarise(batches):
        import pandas as pd

        summary = pd.Series(dtype="float64")
        for batch in batches:
            counts = batch.groupby("token")["occ"].sum().astype("float64")
            summary = summary.add(counts, fill_value=0.0)
            if len(summary) > capacity:
                # Tokens at or below the cut stay, at 0, while there is room.
                largest = summary.nlargest(capacity + 1)
                summary = (largest.iloc[:-1] - largest.iloc[-1]).clip(lower=0.0)
        yield pd.DataFrame({"token": summary.index.astype(str), "estimate": summary.to_numpy(dtype="float64")})

    rated = reviews.where(F.col(text).isNotNull() & F.col(rating).isNotNull())
    # Counted inside each review first, so Python sees a token once per review.
    counted = with_token_occurrences(rated.select(tokens(text).alias("tokens")), "tokens", "occurrences")
    exploded = counted.select(F.explode_outer("occurrences").alias("o")).where("o IS NOT NULL").select("o.token", "o.occ")
    summaries = exploded.mapInPandas(summarise, "token string, estimate double")
    merged = summaries.groupBy("token").agg(F.sum("estimate").alias("estimate"))
    return merged.orderBy(F.col("estimate").desc(), F.col("token").asc()).limit(k)
