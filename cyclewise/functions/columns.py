"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_nonfinite(c: str | Column) -> Column:
    """True for NaN and for positive or negative infinity; null stays null."""
    c = col_of(c)
    return F.isnan(c) | (c == F.lit(INF)) | (c == F.lit(-INF))


def finite_or_null(c: str | Column) -> Column:
    """NaN and infinities become null; every finite value is kept as it is."""
    c = col_of(c)
    return F.when(is_nonfinite(c), F.lit(None).cast("double")).otherwise(c)


def cap_above(c: str | Column, cap: float | int) -> Column:
    """``min(c, cap)`` that keeps null (``least`` would turn null into the cap)."""
    c = col_of(c)
    return F.when(c > F.lit(cap), F.lit(float(cap))).otherwise(c)


def cap_above_long(c: str | Column, cap: int) -> Column:
    """Integer version of :func:`cap_above`."""
    c = col_of(c)
    return F.when(c > F.lit(cap), F.lit(cap).cast("bigint")).otherwise(c)


def varies(c: str | Column) -> Column:
    """Aggregate: whether a column has two different values; false without any."""
    c = col_of(c)
    return F.coalesce(F.min(c) < F.max(c), F.lit(False))


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Null, rather than an error or NaN, when fewer than two such rows exist or
    either side is constant on them.  ``regr_*`` aggregates already skip rows
    where either side is null.  Merged sums of a constant leave rounding noise,
    so constants are told by their smallest and largest value.
    """
    x, y = col_of(x), col_of(y)
    both = x.isNotNull() & y.isNotNull()
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    return F.when(
        varies(F.when(both, x)) & varies(F.when(both, y)) & (sxx > 0) & (syy > 0),
        sxy / F.sqrt(sxx * syy),
    )


def r_squared(n: Column, sse: Column, sst: Column, truth_varies: Column, least: int = 2) -> Column:
    """``1 - SSE/SST``; 1 for an exact fit of constant truth, else 0; null below ``least`` rows."""
    return (
        F.when(n < least, F.lit(None).cast("double"))
        .when(~truth_varies | (sst == 0), F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def error_metrics(truth: str | Column, prediction: str | Column, least: int = 2) -> dict[str, Column]:
    """Aggregates for RMSE, MAE and R² of one group; R² is null below ``least`` rows.

    ``SST`` comes from ``var_pop``, whose merge is numerically stable.
    """
    y, p = col_of(truth).cast("double"), col_of(prediction).cast("double")
    e = p - y
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    sst = F.var_pop(y) * n
    return {
        "n": n,
        "rmse": F.sqrt(F.avg(e * e)),
        "mae": F.avg(F.abs(e)),
        "r2": r_squared(n, sse, sst, varies(y), least),
    }
