"""Exact quantiles and ranks, computed without collecting a group's values.

``value_ranks`` aggregates each group to its distinct values and their cumulative counts. The aggregate expressions
then compute quantiles from those rows::

    value_ranks(orders, ["store_id"], "amount").groupBy("store_id").agg(median(), nearest_rank(99))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from spokeslice.functions.columns import ColumnOrName, as_column
from spokeslice.functions.numeric import magnitude_block
from spokeslice.operators.running import with_running_sum


def _histogram(df: DataFrame, keys: Sequence[str], value: ColumnOrName) -> DataFrame:
    values = df.withColumn("value", as_column(value)).filter(col("value").isNotNull())
    return values.groupBy(*keys, "value").agg(count("*").alias("copies"))


def value_ranks(df: DataFrame, keys: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Return one row per group and distinct ``value``. Values must be finite; nulls are excluded.

    ``copies`` is the value's frequency, ``through`` the cumulative count of rows at or below it, and ``n`` the group's
    row count.
    """
    counts = _histogram(df, keys, value)
    block = magnitude_block("value")
    return with_running_sum(
        counts, keys, ["value"], block, {"through": "copies"}, {"n": "through"}
    )


def _value_at(position: Column) -> Column:
    """Return the value at a 0-based position in sorted order."""
    return F.min(when(col("through") > position, col("value")))


def nearest_rank(percent: int) -> Column:
    """Return the nearest-rank percentile: the smallest value with at least ``percent`` of the group at or below it."""
    return F.min(when(col("through") * 100 >= col("n") * percent, col("value")))


def interpolated(fraction: float) -> Column:
    """Return the quantile at position ``(n - 1) * fraction``, interpolating linearly between adjacent values."""
    position = (col("n") - 1) * fraction
    lower = _value_at(floor(position)).cast("double")
    upper = _value_at(ceil(position)).cast("double")
    return lower + (upper - lower) * F.max(position - floor(position))


def median() -> Column:
    return interpolated(0.5)


def median_and_mad(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return each group's row count (``n``), ``median`` and median absolute deviation (``spread``).

    Intended for integer counts, such as rides per hour. A group of any size reduces to at most one row per integer in
    the column's range, so both medians can be computed from that histogram in a single window partition.
    """
    group_window = Window.partitionBy(*keys)
    cum_count = F.sum("copies").over(group_window.orderBy("value"))
    ranks = _histogram(df, keys, count_col).withColumns(
        {"through": cum_count, "n": F.sum("copies").over(group_window)}
    )
    midpoint = (col("n") - 1) / 2
    lower, upper = (
        _value_at(round_fn(midpoint)).over(group_window).cast("double")
        for round_fn in (floor, ceil)
    )
    return (
        ranks.withColumn("median", (lower + upper) / 2)
        .withColumn("value", F.abs(col("value") - col("median")))
        .withColumn("through", cum_count)
        .groupBy(*keys, "n", "median")
        .agg(median().alias("spread"))
    )
