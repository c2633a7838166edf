"""Text jobs over the review table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.operators import text
from starling.sources.tables import read_reviews


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every review text, in text order."""
    return text.tokenize_reviews(read_reviews(spark, data_dir))


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token over all review texts."""
    return text.token_count(read_reviews(spark, data_dir))


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 most frequent tokens of rated reviews, ranked."""
    return text.top_vocabulary(read_reviews(spark, data_dir), k=1000)


def approx_top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 1000 most frequent tokens, counted in bounded memory."""
    return text.approx_top_vocabulary(read_reviews(spark, data_dir), k=1000, eps=1e-4)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each white-space separated word of the review texts."""
    return text.word_count(read_reviews(spark, data_dir))


def letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review text, the count of each letter a-z."""
    return text.letter_counts(read_reviews(spark, data_dir))


def letter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per letter, statistics of its count per review text."""
    return text.letter_stats(read_reviews(spark, data_dir))


# DuckDB statements stating what the text jobs return, over the tables
# registered as views under their own names.

# Tokens of the lower-cased review text (RE2 syntax).
TOKENS_SQL_EXPR = "regexp_extract_all(lower(reviewText), '[.,!?;\"]|[#@]?[a-z0-9_-]+(?:''[a-z]{1,3})?', 0)"
# White-space separated words: Unicode white space, separators and U+001C-U+001F.
WORDS_SQL_EXPR = "regexp_extract_all(lower(reviewText), '[^\\s\\pZ\\x0b\\x1c-\\x1f\\x85]+', 0)"

TOKENIZE_REVIEWS_SQL = f"""
SELECT reviewerID, asin, unixReviewTime, {TOKENS_SQL_EXPR} AS tokens
FROM product_reviews WHERE reviewText IS NOT NULL
"""

TOKEN_COUNT_SQL = f"""
SELECT token, count(*) AS n
FROM (SELECT unnest({TOKENS_SQL_EXPR}) AS token FROM product_reviews WHERE reviewText IS NOT NULL)
GROUP BY token
"""

TOP_VOCABULARY_SQL = f"""
WITH c AS (
  SELECT token, count(*) AS n
  FROM (SELECT unnest({TOKENS_SQL_EXPR}) AS token FROM product_reviews
        WHERE reviewText IS NOT NULL AND overall IS NOT NULL)
  GROUP BY token),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n FROM c)
SELECT rank, token, n FROM r WHERE rank <= 1000
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({WORDS_SQL_EXPR}) AS word FROM product_reviews WHERE reviewText IS NOT NULL)
GROUP BY word
"""

LETTER_COUNTS_SQL = """
WITH d AS (
  SELECT reviewerID, asin, unixReviewTime, regexp_replace(lower(reviewText), '[^a-z]', '', 'g') AS t
  FROM product_reviews WHERE reviewText IS NOT NULL),
l AS (SELECT chr(CAST(97 + i AS INTEGER)) AS letter FROM range(26) r(i))
SELECT reviewerID, asin, unixReviewTime, letter, CAST(length(t) - length(replace(t, letter, '')) AS BIGINT) AS n
FROM d CROSS JOIN l
"""

LETTER_STATS_SQL = f"""
WITH c AS ({LETTER_COUNTS_SQL}),
l AS (SELECT chr(CAST(97 + i AS INTEGER)) AS letter FROM range(26) r(i))
SELECT letter,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS s,
       CAST(coalesce(sum(n * n), 0) AS BIGINT) AS ss,
       count(n) AS n_docs,
       round_even(100.0 * sum(n) / nullif(count(n), 0), 0) / 100 AS mean,
       round_even(stddev_pop(n) * 100, 0) / 100 AS std
FROM l LEFT JOIN c USING (letter)
GROUP BY letter
"""
