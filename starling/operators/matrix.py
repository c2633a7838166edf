"""Sparse coordinates from dense matrix rows, and the product of a matrix with itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix_to_coo(rows: DataFrame, row: str = "row_id", values: str = "vals", label: str = "matrix_label"):
    """``(matrix_label, i, j, value)`` for every non-null, non-zero entry.

    ``j`` is the 0-based position in the row; ``0.0`` and ``-0.0`` are zero.
    Null or empty rows give nothing.  A narrow transformation: no shuffle.
    """
    return rows.select(
        F.col(label).alias("matrix_label"),
        F.col(row).alias("i"),
        F.posexplode(values).alias("j", "value"),
    ).where(F.col("value").isNotNull() & (F.col("value") != F.lit(0.0)))


def matrix_cross_product(rows: DataFrame, values: str = "vals", label: str = "matrix_label") -> DataFrame:
    """The transpose of each labelled matrix times the matrix: ``(matrix_label, j, k, value)``.

    ``value`` sums, over all rows, the entry at ``j`` times the one at ``k``.  Only
    pairs that some row has non-zero entries for appear, even where the sum is 0.
    Null entries, and what a short, empty or null row lacks, count as 0.

    Pairs are made inside each row, half of them (``j <= k``), and summed in the
    task before the shuffle: no join, and at most one row per pair and task moves.
    """
    entries = F.filter(
        F.transform(values, lambda v, j: F.struct(j.alias("j"), v.alias("v"))),
        lambda e: e["v"].isNotNull() & (e["v"] != F.lit(0.0)),
    )
    return entry_products(rows.select(F.col(label).alias("matrix_label"), entries.alias("entries")), ["matrix_label"])


def entry_products(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Products of all pairs of entries of each row, summed over the rows of equal
    ``keys``: ``(keys..., j, k, value)``, in both orders.

    ``rows`` has the keys and ``entries``, an array of ``(j, v)`` with no ``j`` twice.
    """
    # explode_outer and the null filter keep the entries from being computed once per pair.
    left = rows.select(*keys, "entries", F.posexplode_outer("entries").alias("_at", "a")).where(F.col("a").isNotNull())
    rest = F.slice("entries", F.col("_at") + 1, F.size("entries"))
    pairs = left.select(*keys, "a", F.explode_outer(rest).alias("b"))
    j, k = F.least("a.j", "b.j"), F.greatest("a.j", "b.j")
    half = pairs.groupBy(*keys, j.alias("j"), k.alias("k")).agg(F.sum(F.col("a.v") * F.col("b.v")).alias("value"))
    places = F.array_distinct(F.array(F.struct("j", "k"), F.struct(F.col("k").alias("j"), F.col("j").alias("k"))))
    return half.select(*keys, F.inline(places), "value")
