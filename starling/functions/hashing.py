"""Seeded key hashing for key-level sampling.

A key's hash is the integer value of the first 15 hex digits of
``md5("<seed>:<key>")``.  It is deterministic, so a sample can be repeated and
checked, and it is computed by built-in functions only.  15 hex digits are 60
bits, so the value is a non-negative ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def key_hash(key: Column | str, seed: int = 42) -> Column:
    """The sampling hash of ``key`` (null for a null key)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def bucket_count(percent: float) -> int:
    """Number of hash buckets for a sampling rate given as a fraction.

    ``int(100.0 / (100.0 * percent))``: 0.02 gives 50 buckets, 0.03 gives 33,
    and any rate above 0.5 gives one bucket, which keeps every key.
    """
    if not 0 < percent <= 1:
        raise ValueError("percent must be a fraction in (0, 1]")
    return int(100.0 / (100.0 * percent))


def exact_sample_size(n_keys: int, percent: float) -> int:
    """Number of keys in an exact-size sample: ``floor(n_keys * percent)``."""
    if not 0 < percent <= 1:
        raise ValueError("percent must be a fraction in (0, 1]")
    return int(n_keys * percent)
