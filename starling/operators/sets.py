"""Set difference over labelled sets stored as pieces ``(label, elements)``.

A set is the union of the elements of all its pieces.  Both operators make
one pass: explode the pieces, then one aggregate per element that records
which sets hold it.  Spark combines repeats inside each task, so a frequent
element costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _elements(sets: DataFrame, label: str, elements: str) -> DataFrame:
    return sets.select(F.col(label).alias("label"), F.explode(elements).alias("element")).where(
        F.col("element").isNotNull()
    )


def set_difference(sets: DataFrame, left: str = "R", label: str = "set_label", elements: str = "elements"):
    """Distinct elements of set ``left`` that are in no other set.

    Labels and elements compare exactly; ``""`` and ``"0"`` are ordinary
    elements; null elements and null or empty pieces contribute nothing.
    """
    flags = _elements(sets, label, elements).groupBy("element").agg(
        F.max((F.col("label") == F.lit(left)).cast("int")).alias("in_left"),
        F.max((F.col("label") != F.lit(left)).cast("int")).alias("in_other"),
    )
    return flags.where((F.col("in_left") == 1) & (F.col("in_other") == 0)).select("element")


def set_difference_once_only(
    sets: DataFrame, left: str = "R", label: str = "set_label", elements: str = "elements"
) -> DataFrame:
    """Elements occurring exactly once over all pieces of all sets, with that
    one occurrence in set ``left``: a subset of :func:`set_difference`."""
    counts = _elements(sets, label, elements).groupBy("element").agg(
        F.count("*").alias("n"),
        F.max((F.col("label") == F.lit(left)).cast("int")).alias("in_left"),
    )
    return counts.where((F.col("n") == 1) & (F.col("in_left") == 1)).select("element")
