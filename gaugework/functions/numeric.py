"""Numeric helpers: half-to-even rounding, safe percentages and an exact mean."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings are summed as decimals of this type so that the mean does not depend on
# the order in which partitions are added up.
EXACT_SUM_TYPE = "decimal(38,10)"


def round2(c: Column) -> Column:
    """Round to two decimals, half to even, on the binary value (scale, rint, unscale)."""
    return F.rint(c * 100) / 100


def percentage(part: Column, whole: Column) -> Column:
    """``part / whole * 100``; null when ``whole`` is zero (never raises under ANSI mode)."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * 100


def exact_mean_parts(value: Column) -> tuple[Column, Column, Column]:
    """Aggregate columns whose combination is an order-independent mean.

    Returns ``(decimal_sum, decimal_rows, double_mean)``: finite values that the
    decimal type holds without loss are summed exactly; when every value fits, ``mean_from_parts``
    divides that exact sum, otherwise it falls back to the floating mean.
    """
    dec = value.try_cast(EXACT_SUM_TYPE)
    dec = F.when(dec.cast("double") == value, dec)
    return F.try_sum(dec), F.count(dec), F.avg(value)


def mean_from_parts(dec_sum: Column, dec_rows: Column, rows: Column, double_mean: Column) -> Column:
    exact = F.try_divide(dec_sum.cast("double"), dec_rows.cast("double"))
    return F.when((dec_rows == rows) & dec_sum.isNotNull(), exact).otherwise(double_mean)


def is_missing(c: Column) -> Column:
    """True when the value is absent; a floating NaN counts as absent too. Never null."""
    return c.isNull() | F.coalesce(F.isnan(c), F.lit(False))


def is_zero(c: Column) -> Column:
    """True when the value equals zero (negative zero included); false when absent."""
    return F.coalesce(c == 0, F.lit(False))
