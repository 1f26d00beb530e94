"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    covar_pop,
    isnan,
    lit,
    log,
    stddev_pop,
    try_divide,
    when,
)

from spokeslice.functions.columns import ColumnOrName, as_column

MONEY = "decimal(38,2)"

_BLOCKS_PER_LOG_UNIT = 256
_LOG_LOWER_BOUND = -746


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinities. Spark orders NaN above infinity, so one comparison covers both."""
    return coalesce(F.abs(as_column(value)) < math.inf, lit(False))


def finite_or_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    value = as_column(value)
    return when(~isnan(value), value)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def sum_or_zero(value: ColumnOrName) -> Column:
    return coalesce(F.sum(value), lit(0))


def sum_money(value: ColumnOrName) -> Column:
    """Sum monetary amounts, exact to the cent. Empty or all-null input sums to zero."""
    return sum_or_zero(value).cast(MONEY)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Both must be null in the same rows."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def bin_start(value: ColumnOrName, width: float) -> Column:
    """Round the value down to a multiple of ``width``."""
    value = as_column(value)
    remainder = value % width
    return value - remainder - when(remainder < 0, width).otherwise(0)


def magnitude_block(value: ColumnOrName) -> Column:
    """Map finite values to monotonically non-decreasing log-scale buckets, each with a relative width of about 0.4%.

    This range-partitions a sort key without sampling the data. All doubles fit in fewer than 750,000 buckets.
    """
    value = as_column(value).cast("double")
    bucket = ceil((log(F.abs(value)) - _LOG_LOWER_BOUND) * _BLOCKS_PER_LOG_UNIT)
    return when(value > 0, bucket).when(value < 0, -bucket).otherwise(0)
