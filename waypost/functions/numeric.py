"""Numeric expressions and aggregates that return null instead of failing on degenerate input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    covar_pop,
    log,
    sin,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from waypost.functions.columns import ColumnOrName, as_column
from waypost.functions.parsing import finite_or_null


def cyclic_encode(col: ColumnOrName, period: float) -> Column:
    """Encode a periodic value on the unit circle, as a struct of ``sin`` and ``cos``.

    This keeps 23:59 close to 00:00, and Sunday close to Monday, in feature space.
    """
    angle = as_column(col) * math.tau / period
    return struct(sin(angle).alias("sin"), cos(angle).alias("cos"))


def clamp(col: ColumnOrName, lo: float, hi: float) -> Column:
    """Clamp a value to the range [`lo`, `hi`]. Return null for null, NaN and infinite values."""
    if lo > hi:
        raise ValueError(f"the lower limit {lo} is above the upper limit {hi}")
    value = finite_or_null(col)
    return when(value < lo, float(lo)).when(value > hi, float(hi)).otherwise(value)


def log_scale(col: ColumnOrName) -> Column:
    """Return the natural logarithm, or null if the value is not positive and finite."""
    return log(finite_or_null(col))


def has_multiple_values(col: ColumnOrName) -> Column:
    """Aggregate: whether the group has at least two distinct values.

    Unlike a zero-variance check, this is not affected by floating-point error.
    """
    return F.min(col) < F.max(col)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: Pearson's r over rows where both values are non-null; null if either is constant."""
    x, y = as_column(x), as_column(y)
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate: the mean of the non-null values, weighted by `weight`."""
    value = as_column(value).cast("double")
    weight = as_column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
