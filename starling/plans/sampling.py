"""Key-sampling jobs over the transaction and review tables of a data folder.

Transactions are sampled by account (``user_id``), reviews by reviewer.  The
rate is 2% with seed 42 and bucket 0 unless a job says otherwise.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starling.operators import sampling as SM
from starling.session import work_path, write_table
from starling.sources.tables import read_reviews, read_transactions

PERCENT, SEED, BUCKET = 0.02, 42, 0


def sample_keys_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction of the accounts in hash bucket 0."""
    return SM.sample_keys_hash(read_transactions(spark, data_dir), "user_id", PERCENT, SEED, BUCKET)


def sample_keys_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction of an exact-size sample of accounts."""
    return SM.sample_keys_exact(read_transactions(spark, data_dir), "user_id", PERCENT, SEED)


def mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and deviation of all transaction amounts."""
    return SM.mean_std(read_transactions(spark, data_dir), "amount")


def sample_stats_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass sampler: amount statistics of the accounts in bucket 0."""
    return SM.sample_stats_hash(read_transactions(spark, data_dir), "user_id", "amount", PERCENT, SEED, BUCKET)


def sample_stats_exact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-pass sampler on the stored transaction table."""
    return SM.sample_stats_exact(read_transactions(spark, data_dir), "user_id", "amount", PERCENT, SEED)


def hash_bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount statistics of every one of the 50 hash buckets."""
    return SM.hash_bucket_stats(read_transactions(spark, data_dir), "user_id", "amount", PERCENT, SEED)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct accounts, in bounded memory."""
    return SM.approx_distinct(read_transactions(spark, data_dir), "user_id")


def sample_stats_exact_by_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-pass sampler over reviewers: star-rating statistics."""
    return SM.sample_stats_exact(read_reviews(spark, data_dir), "reviewerID", "overall", PERCENT, SEED)


def sample_stats_hash_by_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass sampler over reviewers: star-rating statistics."""
    return SM.sample_stats_hash(read_reviews(spark, data_dir), "reviewerID", "overall", PERCENT, SEED, BUCKET)


def sample_reviews_by_reviewer(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every review of the reviewers in hash bucket 0, written to a table."""
    sample = SM.sample_keys_hash(read_reviews(spark, data_dir), "reviewerID", PERCENT, SEED, BUCKET)
    return write_table(sample, out_path or work_path(spark, "review-sample"))


def time_samplers(
    read: Callable[[], DataFrame], key: str, value: str, percents: Sequence[float] = (0.02, 0.005), seed: int = SEED
) -> DataFrame:
    """Run both samplers at each rate, one after the other, on a table that ``read``
    opens anew for each run, and write the results to a table.

    Returns it: ``(method, percent, n, mean, std, seconds)``.  ``seconds`` is the
    wall-clock time from opening the table until its statistics are known.
    """
    rows = []
    for percent in percents:
        for method in ("exact", "hash"):
            start = time.perf_counter()
            df = read()
            if method == "exact":
                result = SM.sample_stats_exact(df, key, value, percent, seed)
            else:
                result = SM.sample_stats_hash(df, key, value, percent, seed, BUCKET)
            r = result.collect()[0]
            rows.append((method, float(percent), int(r["n"]), r["mean"], r["std"], time.perf_counter() - start))
    spark = df.sparkSession
    schema = "method string, percent double, n bigint, mean double, std double, seconds double"
    return write_table(spark.createDataFrame(rows, schema), work_path(spark, "sampler-timings"))


def compare_samplers(df: DataFrame, key: str, value: str, percents=(0.02, 0.005), seed: int = SEED) -> DataFrame:
    """Both samplers at each rate, side by side: ``(method, percent, n, mean, std)``.

    The stored table that this reads also has the seconds of each run.
    """
    return time_samplers(lambda: df, key, value, percents, seed).select("method", "percent", "n", "mean", "std")


def sampler_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds that each sampler takes at 2% and 0.5% on the account key, and the rows it sampled."""
    timed = time_samplers(lambda: read_transactions(spark, data_dir), "user_id", "amount")
    return timed.select("method", "percent", "n", "seconds")


def sampler_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and hash samplers at 2% and 0.5% on the account key."""
    return compare_samplers(read_transactions(spark, data_dir), "user_id", "amount")


# DuckDB statements stating what the sampling jobs return, over the tables
# registered as views under their own names.


def _hash_sql(key: str) -> str:
    """The sampling hash of ``key``: first 15 hex digits of md5('42:' || key)."""
    return f"('0x' || substr(md5('42:' || {key}), 1, 15))::BIGINT"


def _stats_sql(rows: str, value: str) -> str:
    return f"SELECT count({value}) AS n, avg({value}) AS mean, stddev_pop({value}) AS std FROM ({rows})"


def _exact_keys_sql(table: str, key: str, percent: float) -> str:
    return f"""
SELECT {key} FROM (
  SELECT {key}, row_number() OVER (ORDER BY {_hash_sql(key)}, {key}) AS rn
  FROM (SELECT DISTINCT {key} FROM {table} WHERE {key} IS NOT NULL))
WHERE rn <= (SELECT floor(count(DISTINCT {key}) * CAST({percent} AS DOUBLE)) FROM {table})"""


def _hash_rows_sql(table: str, key: str, buckets: int, columns: str = "*") -> str:
    return f"SELECT {columns} FROM {table} WHERE {key} IS NOT NULL AND {_hash_sql(key)} % {buckets} = 0"


def _exact_rows_sql(table: str, key: str, percent: float, columns: str = "*") -> str:
    return f"SELECT {columns} FROM {table} WHERE {key} IN ({_exact_keys_sql(table, key, percent)})"


TX_COLUMNS = "txn_id, txn_time, user_id, amount"
REVIEW_COLUMNS = "reviewerID, asin, overall, verified, unixReviewTime, reviewText"

SAMPLE_KEYS_HASH_SQL = _hash_rows_sql("bank_transactions", "user_id", 50, TX_COLUMNS)
SAMPLE_KEYS_EXACT_SQL = _exact_rows_sql("bank_transactions", "user_id", 0.02, TX_COLUMNS)
MEAN_STD_SQL = _stats_sql("SELECT amount FROM bank_transactions", "amount")
SAMPLE_STATS_HASH_SQL = _stats_sql(SAMPLE_KEYS_HASH_SQL, "amount")
SAMPLE_STATS_EXACT_SQL = _stats_sql(SAMPLE_KEYS_EXACT_SQL, "amount")
HASH_BUCKET_STATS_SQL = f"""
WITH b AS (
  SELECT CAST({_hash_sql('user_id')} % 50 AS INTEGER) AS bucket, user_id, amount
  FROM bank_transactions WHERE user_id IS NOT NULL),
s AS (SELECT bucket, count(DISTINCT user_id) AS n_keys, count(amount) AS n, avg(amount) AS mean,
             stddev_pop(amount) AS std FROM b GROUP BY bucket)
SELECT CAST(r.i AS INTEGER) AS bucket, coalesce(s.n_keys, 0) AS n_keys, coalesce(s.n, 0) AS n, s.mean, s.std
FROM range(50) r(i) LEFT JOIN s ON s.bucket = r.i
"""
SAMPLE_STATS_EXACT_BY_REVIEWER_SQL = _stats_sql(
    _exact_rows_sql("product_reviews", "reviewerID", 0.02, "overall"), "overall"
)
SAMPLE_STATS_HASH_BY_REVIEWER_SQL = _stats_sql(_hash_rows_sql("product_reviews", "reviewerID", 50, "overall"), "overall")
SAMPLE_REVIEWS_BY_REVIEWER_SQL = _hash_rows_sql("product_reviews", "reviewerID", 50, REVIEW_COLUMNS)
SAMPLER_COMPARISON_SQL = " UNION ALL ".join(
    f"SELECT '{method}' AS method, CAST({percent} AS DOUBLE) AS percent, * FROM ({_stats_sql(rows, 'amount')})"
    for percent, buckets in ((0.02, 50), (0.005, 200))
    for method, rows in (
        ("exact", _exact_rows_sql("bank_transactions", "user_id", percent, "amount")),
        ("hash", _hash_rows_sql("bank_transactions", "user_id", buckets, "amount")),
    )
)
DISTINCT_KEYS_SQL = "SELECT CAST(count(DISTINCT user_id) AS DOUBLE) AS estimate FROM bank_transactions"
