"""Ratios and correlations that return null when undefined, instead of returning NaN or raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    greatest,
    least,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    rint,
    sqrt,
    try_divide,
    when,
)

from patentloom.functions.columns import ColumnLike, as_column

# Relative tolerance within which differences are treated as floating-point noise.
EPSILON = 1e-12


def comparable(value: ColumnLike) -> Column:
    """Round to nine decimal places so that floating-point summation order does not affect ties."""
    return rint(as_column(value) * 1e9) / 1e9


def percent(
    part: ColumnLike, total: ColumnLike, default: float | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``, or ``default`` if the total is zero."""
    percentage = try_divide(100.0 * as_column(part), total)
    return percentage if default is None else coalesce(percentage, lit(float(default)))


def fraction_where(condition: ColumnLike) -> Column:
    """Aggregate: compute the fraction of rows (0 to 1) where the condition is true, ignoring nulls."""
    return avg(as_column(condition).cast("int"))


def weighted_mean(value: ColumnLike, weight: ColumnLike) -> Column:
    """Aggregate: compute the weighted mean of the non-null values."""
    value = as_column(value)
    weight = as_column(weight).cast("double")
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def has_variance(value: ColumnLike) -> Column:
    """Aggregate: check whether the values differ by more than floating-point noise."""
    min_value = F.min(value)
    max_value = F.max(value)
    return (
        max_value - min_value > greatest(F.abs(min_value), F.abs(max_value)) * EPSILON
    )


def pearson(x: ColumnLike, y: ColumnLike) -> Column:
    """Aggregate: compute the Pearson correlation over non-null pairs, or null if either side is constant over them."""
    x = as_column(x).cast("double")
    y = as_column(y).cast("double")
    is_defined = has_variance(when(y.isNotNull(), x)) & has_variance(
        when(x.isNotNull(), y)
    )
    correlation = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    return when(is_defined, greatest(lit(-1.0), least(lit(1.0), correlation)))
