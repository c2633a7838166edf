"""Numeric column expressions: rounding, significance tests, corrections."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, ties to even, on the binary value.

    ``rint(x * 10^places) / 10^places``: the same rule as NumPy's ``round``.
    Spark's ``round`` rounds ties away from zero and ``bround`` rounds the
    shortest decimal form, so neither is used.
    """
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of a Student-t statistic ``t`` with ``df`` degrees.

    ``p = I_{df / (df + t^2)}(df / 2, 1 / 2)``, the regularised incomplete
    beta function, evaluated by Apache Commons Math (shipped with Spark)
    through ``try_reflect``.  Null ``t`` or ``df < 1`` gives null.
    """
    dfd = df.cast("double")
    x = dfd / (dfd + t * t)
    beta = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        dfd / F.lit(2.0),
        F.lit(0.5),
    ).cast("double")
    return F.when(t.isNotNull() & (df >= 1), beta)


def bonferroni(p: Column, m: int | Column, cap: bool = True) -> Column:
    """Bonferroni-corrected p-value ``p * m``, capped at 1 unless ``cap=False``.

    A null p-value stays null (a bare ``least`` would turn it into 1).
    """
    mm = m if isinstance(m, Column) else F.lit(float(m))
    scaled = p * mm
    return F.when(p.isNotNull(), F.least(scaled, F.lit(1.0)) if cap else scaled)
