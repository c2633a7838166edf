"""Streaming jobs run over a data folder's tables until all input is consumed.

Each run streams the table's files into a fresh output and checkpoint folder
under the shared root, waits until everything available is processed, and
returns the published answer.  Scheduling the same call again with the same
folders (the ``start_*`` functions of :mod:`starling.streaming.jobs`) picks
up only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.session import work_path
from starling.sources.tables import REVIEW_SCHEMA, TRANSACTION_SCHEMA, read_targets, stream_table
from starling.streaming import jobs as J
from starling.streaming.snapshots import read_latest

PERCENT, SEED, BUCKET = 0.02, 42, 0


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "product_reviews", REVIEW_SCHEMA)


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "bank_transactions", TRANSACTION_SCHEMA)


def _answer_or_empty_stats(spark: SparkSession, root: str) -> DataFrame:
    answer = read_latest(spark, root, J.MEAN_STD_SCHEMA)
    if answer.isEmpty():
        return spark.createDataFrame([(0, None, None)], J.MEAN_STD_SCHEMA)
    return answer


def stream_sample_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running amount statistics of the accounts in hash bucket 0."""
    root = work_path(spark, "stream-sample-stats")
    _run(J.start_sample_stats(_transactions(spark, data_dir), "user_id", "amount", f"{root}/out",
                              f"{root}/checkpoint", PERCENT, SEED, BUCKET))
    return _answer_or_empty_stats(spark, f"{root}/out")


def stream_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running statistics of all transaction amounts."""
    root = work_path(spark, "stream-mean-std")
    _run(J.start_mean_std(_transactions(spark, data_dir), "amount", f"{root}/out", f"{root}/checkpoint"))
    return _answer_or_empty_stats(spark, f"{root}/out")


def stream_hash_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward the transactions of hash-sampled accounts to a Parquet sink."""
    root = work_path(spark, "stream-hash-sample")
    _run(J.start_hash_sample_rows(_transactions(spark, data_dir), "user_id", f"{root}/out", f"{root}/checkpoint",
                                  PERCENT, SEED, BUCKET))
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(f"{root}/out")


def load_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions into a table, dropping resent transaction ids."""
    root = work_path(spark, "stream-load-transactions")
    _run(J.start_dedup_load(_transactions(spark, data_dir), "txn_id", f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(f"{root}/out")


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of the review texts, kept current."""
    root = work_path(spark, "stream-word-count")
    _run(J.start_word_count(_reviews(spark, data_dir), f"{root}/out", f"{root}/checkpoint"))
    return read_latest(spark, f"{root}/out", J.WORD_COUNT_SCHEMA)


def stream_letter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-letter statistics of the review texts, kept current."""
    root = work_path(spark, "stream-letter-stats")
    _run(J.start_letter_stats(_reviews(spark, data_dir), f"{root}/out", f"{root}/checkpoint"))
    return read_latest(spark, f"{root}/out", J.LETTER_STATS_SCHEMA)


def stream_top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 most frequent review tokens, kept current."""
    root = work_path(spark, "stream-top-vocabulary")
    _run(J.start_top_vocabulary(_reviews(spark, data_dir), f"{root}/out", f"{root}/checkpoint", k=1000))
    return read_latest(spark, f"{root}/out", J.VOCAB_SCHEMA)


def stream_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviewers per product, kept current."""
    root = work_path(spark, "stream-item-support")
    _run(J.start_item_support(_reviews(spark, data_dir), f"{root}/out", f"{root}/checkpoint"))
    return J.read_item_support(spark, f"{root}/out")


def upsert_latest_ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table of latest ratings, merged batch by batch."""
    root = work_path(spark, "stream-latest-ratings")
    _run(J.start_upsert_latest(_reviews(spark, data_dir), f"{root}/out", f"{root}/checkpoint"))
    return J.read_latest_ratings(spark, f"{root}/out")


def stream_recommend_target_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target predictions republished after every batch of reviews."""
    root = work_path(spark, "stream-recommend")
    targets = read_targets(spark, data_dir)
    _run(J.start_recommend_targets(_reviews(spark, data_dir), targets, f"{root}/latest", f"{root}/out",
                                   f"{root}/checkpoint"))
    return read_latest(spark, f"{root}/out", J.PREDICTION_SCHEMA)


def stream_word_rating_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-rating ranking re-computed after every batch of reviews."""
    root = work_path(spark, "stream-word-rating")
    _run(J.start_word_rating_association(_reviews(spark, data_dir), f"{root}/state", f"{root}/out",
                                         f"{root}/checkpoint"))
    return read_latest(spark, f"{root}/out", J.RANKING_SCHEMA)

