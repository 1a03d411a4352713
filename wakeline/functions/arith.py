"""Division and missing-value rules for rates and means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def div(a: Column, b: Column) -> Column:
    """``a / b`` where a zero divisor gives infinity with the sign of ``a``.

    0/0 and any NULL operand give NULL. Infinite rates are kept on purpose:
    they reach the voyage means, and the cleaning step drops such voyages.
    """
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b != 0, F.try_divide(a.cast("double"), b.cast("double")))
        .when(a > 0, F.lit(POS_INF))
        .when(a < 0, F.lit(NEG_INF))
        .otherwise(F.lit(None).cast("double"))
    )


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL (Spark treats NaN as a value greater than any number)."""
    return F.nanvl(c, F.lit(None).cast("double"))


def mean(c: Column | str) -> Column:
    """Plain mean of non-NULL values; +inf mixed with -inf gives NULL, never NaN."""
    return nan_to_null(F.avg(c))


def is_finite(c: Column) -> Column:
    """True for a non-NULL, non-NaN, non-infinite number."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(POS_INF))
