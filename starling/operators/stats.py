"""Per-group standardisation, least squares and significance tests.

All of them aggregate moments (counts, variances, covariances) with Spark's
numerically stable aggregates and finish with closed forms, so no group's
rows are ever gathered in one place.  With z-scored variables the normal
equations reduce to correlations:

    simple:      beta = r_xy,  df = n - 2,  se = sqrt((1 - r_xy^2) / df)
    controlled:  beta = (r_xy - r_xv r_yv) / (1 - r_xv^2),  df = n - 3
                 b_v  = (r_yv - r_xv r_xy) / (1 - r_xv^2)
                 se   = sqrt((1 - beta r_xy - b_v r_yv) / (df (1 - r_xv^2)))

Undefined fits (a constant variable, collinear regressors, ``df < 1``) have
null ``beta`` and ``se``.

:func:`ols` takes any number of regressors: it sums the same moments for all
pairs of variables and solves the small system of every group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions.numeric import student_t_two_sided_p

# Relative tolerance under which a variance or 1 - R^2 counts as zero.
ZERO_TOLERANCE = 1e-12

# Correlations closer to a linear dependence than this count as dependent.
DEPENDENT = 1e-10
# A fit that leaves less than this share unexplained is perfect.
PERFECT_FIT = 1e-9


def _cols(group: str | list[str] | None) -> list[str]:
    if group is None:
        return []
    return [group] if isinstance(group, str) else list(group)


def standardize(df: DataFrame, cols: list[str], group: str | list[str] | None = None, suffix: str = "_z") -> DataFrame:
    """Add ``<col><suffix>`` = z-score of each column (population deviation),
    over the whole table or within each group; null where the deviation is 0.

    Group statistics are aggregated and joined back on the group key, so a
    large group is never sorted into one task as a window would do; without
    groups the statistics are one scalar subquery.
    """
    keys = _cols(group)
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}")]
    if keys:
        joined = df.join(df.groupBy(*keys).agg(*aggs), keys, "left")
        ref = F.col
    else:
        stats = df.agg(*aggs)
        joined = df.withColumn("_stats", stats.select(F.struct(*stats.columns)).scalar())

        def ref(name):
            return F.col(f"_stats.{name}")

    out = joined
    for c in cols:
        sd = ref(f"_s_{c}")
        out = out.withColumn(f"{c}{suffix}", F.when(sd > 0, (F.col(c) - ref(f"_m_{c}")) / sd))
    return out.select(*df.columns, *[f"{c}{suffix}" for c in cols])


def _unexplained(r2: Column) -> Column:
    """``1 - R^2``, or 0 where rounding alone keeps it from that."""
    return F.when(1 - r2 > ZERO_TOLERANCE, 1 - r2).otherwise(F.lit(0.0))


def simple_fit_columns(n: Column, r_xy: Column) -> tuple[Column, Column, Column]:
    """``(df, beta, se)`` of the z-scored simple regression."""
    dof = n - 2
    beta = F.when(dof >= 1, r_xy)
    se = F.when(beta.isNotNull(), F.sqrt(_unexplained(r_xy * r_xy) / dof))
    return dof, beta, se


def controlled_fit_columns(n: Column, r_xy: Column, r_xv: Column, r_yv: Column) -> tuple[Column, Column, Column]:
    """``(df, beta, se)`` of the z-scored regression controlling for ``v``."""
    dof = n - 3
    denom = 1 - r_xv * r_xv
    ok = (dof >= 1) & r_xy.isNotNull() & r_xv.isNotNull() & r_yv.isNotNull() & (denom > ZERO_TOLERANCE)
    beta_x = (r_xy - r_xv * r_yv) / denom
    beta_v = (r_yv - r_xv * r_xy) / denom
    r2 = beta_x * r_xy + beta_v * r_yv
    beta = F.when(ok, beta_x)
    se = F.when(ok, F.sqrt(_unexplained(r2) / (dof * denom)))
    return dof, beta, se


def _corr(cov: Column, va: Column, vb: Column) -> Column:
    return F.when((va > 0) & (vb > 0), cov / F.sqrt(va * vb))


def _positive(var: Column, scale: Column) -> Column:
    """The variance, or 0 when it is below the relative tolerance."""
    return F.when(var > F.lit(ZERO_TOLERANCE) * scale, var).otherwise(F.lit(0.0))


def ols_simple(df: DataFrame, group: str | list[str], x: str, y: str) -> DataFrame:
    """Per group, least squares with intercept of z-scored ``y`` on z-scored
    ``x``: ``(group..., n, df, beta, se)``."""
    keys = _cols(group)
    m = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"),
        F.avg(F.col(x) * F.col(x)).alias("sx2"),
        F.avg(F.col(y) * F.col(y)).alias("sy2"),
    )
    vx, vy = _positive(F.col("vx"), F.col("sx2")), _positive(F.col("vy"), F.col("sy2"))
    dof, beta, se = simple_fit_columns(F.col("n"), _corr(F.col("cxy"), vx, vy))
    return m.select(*keys, F.col("n").cast("bigint").alias("n"), dof.cast("bigint").alias("df"),
                    beta.alias("beta"), se.alias("se"))


def ols_controlled(df: DataFrame, group: str | list[str], x: str, y: str, control: str) -> DataFrame:
    """Per group, least squares with intercept of z-scored ``y`` on z-scored
    ``x`` and ``control``: ``(group..., n, df, beta, se)`` for ``x``."""
    keys = _cols(group)
    v = control
    m = df.where(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col(v).isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.var_pop(v).alias("vv"),
        F.covar_pop(x, y).alias("cxy"),
        F.covar_pop(x, v).alias("cxv"),
        F.covar_pop(y, v).alias("cyv"),
        F.avg(F.col(x) * F.col(x)).alias("sx2"),
        F.avg(F.col(y) * F.col(y)).alias("sy2"),
        F.avg(F.col(v) * F.col(v)).alias("sv2"),
    )
    vx, vy, vv = (_positive(F.col(a), F.col(b)) for a, b in (("vx", "sx2"), ("vy", "sy2"), ("vv", "sv2")))
    dof, beta, se = controlled_fit_columns(
        F.col("n"), _corr(F.col("cxy"), vx, vy), _corr(F.col("cxv"), vx, vv), _corr(F.col("cyv"), vy, vv)
    )
    return m.select(*keys, F.col("n").cast("bigint").alias("n"), dof.cast("bigint").alias("df"),
                    beta.alias("beta"), se.alias("se"))


def solve_normal_equations(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fits of the last variable on the others, from the covariances of many groups.

    ``covariance`` has one square matrix per group.  Returns the number of
    independent regressors, the slopes of the z-scored variables, the diagonal
    of the inverse, and the unexplained share.  A slope that other regressors
    can take over, and one of a constant, is NaN.
    """
    spread = np.sqrt(np.einsum("gii->gi", covariance))
    scale = np.divide(1, spread, out=np.zeros_like(spread), where=spread > 0)
    r = covariance * scale[:, :, None] * scale[:, None, :]
    among, target = r[:, :-1, :-1], r[:, :-1, -1]
    values, vectors = np.linalg.eigh(among)
    real = values > DEPENDENT * among.shape[1]
    inverse = np.divide(1, values, out=np.zeros_like(values), where=real)
    pseudo = np.einsum("gik,gk,gjk->gij", vectors, inverse, vectors)
    slopes = np.einsum("gij,gj->gi", pseudo, target)
    unexplained = 1 - np.einsum("gi,gi->g", slopes, target)
    # A slope is unique if its regressor lies fully within the independent directions.
    unique = np.einsum("gik,gk->gi", vectors**2, real.astype(float)) > 1 - 1e-6
    defined = unique & (spread[:, -1:] > 0)
    return real.sum(axis=1), np.where(defined, slopes, np.nan), np.einsum("gii->gi", pseudo), unexplained


def ols(df: DataFrame, group: str | list[str], xs: list[str], y: str) -> DataFrame:
    """Per group, least squares with intercept of z-scored ``y`` on all of the
    z-scored ``xs`` together: ``(group..., variable, n, df, beta, se)``, one row
    for each of ``xs``.

    ``df`` is ``n - 1`` less the number of linearly independent regressors.
    ``beta`` is null where the slope is not determined (a constant or collinear
    regressor, a constant ``y``), and ``se`` there and for ``df < 1``; a perfect
    fit has ``se = 0``.  Rows with a null in any of the variables are left out.
    Shift a variable whose spread is under a millionth of its mean towards zero
    first, or rounding may hide that it depends on others.

    Spark sums the covariances of all pairs inside the tasks, so a group of any
    size arrives as a few numbers per task.
    """
    keys, variables = _cols(group), [*xs, y]
    size = len(variables)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    complete = df.where(F.forall(F.array(*[F.col(v).isNotNull() for v in variables]), lambda known: known))
    sums = [F.covar_pop(F.col(variables[i]).cast("double"), F.col(variables[j]).cast("double")) for i, j in upper]
    moments = complete.groupBy(*keys).agg(F.count("*").alias("n"), F.array(*sums).alias("moments"))

    @F.pandas_udf("rank long, slopes array<double>, errors array<double>")
    def fit(n: pd.Series, moments: pd.Series) -> pd.DataFrame:
        covariance = np.zeros((len(n), size, size))
        rows, columns = zip(*upper)
        covariance[:, rows, columns] = covariance[:, columns, rows] = np.stack(moments.to_list())
        rank, slopes, variance, unexplained = solve_normal_equations(covariance)
        dof = n.to_numpy() - 1 - rank
        left = np.where(unexplained < PERFECT_FIT, 0, unexplained)
        with np.errstate(divide="ignore", invalid="ignore"):
            errors = np.where((dof >= 1)[:, None] & ~np.isnan(slopes), np.sqrt(left[:, None] * variance / dof[:, None]), np.nan)
        return pd.DataFrame({"rank": rank, "slopes": list(slopes), "errors": list(errors)})

    fitted = moments.select(*keys, "n", fit("n", "moments").alias("f"))
    names = F.array(*[F.lit(x) for x in xs])
    each = F.arrays_zip(names.alias("variable"), F.col("f.slopes").alias("beta"), F.col("f.errors").alias("se"))
    return fitted.select(*keys, "n", (F.col("n") - 1 - F.col("f.rank")).alias("df"), F.explode(each).alias("e")).select(
        *keys,
        F.col("e.variable").alias("variable"),
        "n",
        "df",
        *[F.when(~F.isnan(f"e.{c}"), F.col(f"e.{c}")).alias(c) for c in ("beta", "se")],
    )


def slope_significance(fits: DataFrame, beta: str = "beta", se: str = "se", dof: str = "df") -> DataFrame:
    """Add the t-statistic and its two-sided Student-t p-value.

    A perfect fit (standard error 0) has null ``t`` and ``p = 0``; an
    undefined fit has null ``t`` and ``p``.
    """
    b, s = F.col(beta), F.col(se)
    perfect = s <= F.lit(ZERO_TOLERANCE)
    t = F.when(b.isNotNull() & ~perfect, b / s)
    p = (
        F.when(b.isNull(), F.lit(None).cast("double"))
        .when(perfect, F.lit(0.0))
        .otherwise(student_t_two_sided_p(b / s, F.col(dof)))
    )
    return fits.withColumn("t", t).withColumn("p", p)
