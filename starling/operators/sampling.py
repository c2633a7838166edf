"""Key-level sampling and summary statistics.

The sampling unit is the key: all rows of a key are in or out together, so
per-key statistics stay whole.  Keys are chosen by the seeded hash of
:func:`starling.functions.hashing.key_hash`:

* hash sample: keys whose hash falls in one of ``B`` buckets, a stateless
  filter that works on tables and streams alike;
* exact sample: the ``k = floor(K * percent)`` keys with the smallest
  ``(hash, key)`` among the ``K`` distinct keys.

The exact sample is a threshold on ``(hash, key)``: once the ``k``-th
smallest pair is known, the sample is a plain filter on every row, with no
join, no broadcast of a key list and no hot-key skew.  The threshold is
found from a histogram of hash prefixes (a bounded table), then by ranking
only the keys of the one boundary prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.hashing import HASH_BITS, bucket_count, exact_sample_size, key_hash

# Hash prefixes used to locate the exact-sample threshold: 2^16 bins, so the
# boundary bin holds about 1/65536 of the distinct keys.
PREFIX_BITS = 16


def sample_keys_hash(df: DataFrame, key: str, percent: float = 0.01, seed: int = 42, bucket: int = 0) -> DataFrame:
    """Rows whose key hashes to ``bucket`` of ``int(100 / (100 * percent))``
    buckets.  Null keys are never sampled.  One pass, no state."""
    buckets = bucket_count(percent)
    if not 0 <= bucket < buckets:
        raise ValueError(f"bucket must be in [0, {buckets})")
    return df.where(F.col(key).isNotNull() & (key_hash(F.col(key), seed) % F.lit(buckets) == F.lit(bucket)))


def exact_sample_threshold(df: DataFrame, key: str, percent: float, seed: int = 42):
    """The ``(hash, key)`` of the last key of the exact sample, or ``None``
    when the sample is empty.  Runs two small jobs: a histogram of hash
    prefixes over the distinct keys, then a ranking of one prefix's keys."""
    keys = df.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).distinct()
    keys = keys.select("k", key_hash(F.col("k"), seed).alias("h"))
    shift = HASH_BITS - PREFIX_BITS
    hist = keys.groupBy(F.shiftright("h", shift).alias("bin")).agg(F.count("*").alias("n")).collect()
    total = sum(r["n"] for r in hist)
    wanted = exact_sample_size(total, percent)
    if wanted == 0:
        return None
    below = 0
    for row in sorted(hist, key=lambda r: r["bin"]):
        if below + row["n"] >= wanted:
            boundary_bin, remaining = row["bin"], wanted - below
            break
        below += row["n"]
    last = (
        keys.where(F.shiftright("h", shift) == F.lit(boundary_bin))
        .orderBy("h", "k")
        .limit(remaining)
        .agg(F.max(F.struct("h", "k")).alias("m"))
        .collect()[0]["m"]
    )
    return last["h"], last["k"]


def sample_keys_exact(df: DataFrame, key: str, percent: float = 0.01, seed: int = 42) -> DataFrame:
    """Rows of the ``floor(K * percent)`` keys with the smallest ``(hash, key)``.

    Repeated rows stay; exactly ``k`` distinct keys appear.
    """
    threshold = exact_sample_threshold(df, key, percent, seed)
    if threshold is None:
        return df.where(F.lit(False))
    h_cut, k_cut = threshold
    h = key_hash(F.col(key), seed)
    inside = (h < F.lit(h_cut)) | ((h == F.lit(h_cut)) & (F.col(key) <= F.lit(k_cut)))
    return df.where(F.col(key).isNotNull() & inside)


def mean_std(df: DataFrame, value: str) -> DataFrame:
    """One row: count of non-null values, mean and population deviation
    (null when the count is 0).  Combined inside tasks, then merged."""
    return df.agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("std"),
    )


def sample_stats_hash(df: DataFrame, key: str, value: str, percent: float = 0.01, seed: int = 42, bucket: int = 0):
    """Mean and deviation of ``value`` over the hash sample of keys."""
    return mean_std(sample_keys_hash(df, key, percent, seed, bucket), value)


def sample_stats_exact(df: DataFrame, key: str, value: str, percent: float = 0.01, seed: int = 42):
    """Mean and deviation of ``value`` over the exact-size sample of keys."""
    return mean_std(sample_keys_exact(df, key, percent, seed), value)


def hash_bucket_stats(df: DataFrame, key: str, value: str, percent: float = 0.01, seed: int = 42) -> DataFrame:
    """Statistics of every hash bucket at once: ``(bucket, n_keys, n, mean, std)``.

    All ``B`` buckets appear, empty ones with ``n = 0``.  The distinct-key
    count is planned by Spark as a two-level aggregate (per bucket and key,
    then per bucket), so a hot key is combined inside tasks first.
    """
    buckets = bucket_count(percent)
    keyed = df.where(F.col(key).isNotNull()).select(
        (key_hash(F.col(key), seed) % F.lit(buckets)).cast("int").alias("bucket"), F.col(key), F.col(value)
    )
    stats = keyed.groupBy("bucket").agg(
        F.count_distinct(key).alias("n_keys"),
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("std"),
    )
    spark = df.sparkSession
    every = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return every.join(F.broadcast(stats), "bucket", "left").select(
        "bucket",
        F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean",
        "std",
    )


def approx_distinct(df: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct non-null keys.

    With ``rsd = 0.01`` a 5% error is five standard deviations away.  Memory
    is a fixed-size register array per task, whatever the data size.
    """
    return df.agg(F.approx_count_distinct(key, rsd).cast("double").alias("estimate"))
