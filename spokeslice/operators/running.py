"""Running sums, row indices and forward/backward fills over groups of any size.

Spark sorts each window partition in a single task. These operators split a group into blocks using an expression that
is non-decreasing in the sort key, such as the date of a timestamp. A small window over one summary row per block
computes the state carried over from other blocks, which is added to each block as an extra row. The row-level windows
can then be partitioned by block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_first,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from spokeslice.functions.columns import ColumnOrName, as_column
from spokeslice.functions.wallclock import date_of
from spokeslice.runtime.intermediates import materialise

# ``monotonically_increasing_id`` stores the row offset in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block: ColumnOrName,
    sums: Mapping[str, ColumnOrName],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a running sum per group for each entry in ``sums``, including the current row and treating nulls as 0.

    ``totals`` maps additional output columns to the names in ``sums`` whose group total should appear on every row.
    """
    totals = totals or {}
    amounts = {name: coalesce(as_column(value), lit(0)) for name, value in sums.items()}
    data_rows = df.withColumns(
        {"_block": as_column(block), "_own": lit(True), **amounts}
    )
    group_window = Window.partitionBy(*keys)
    prior_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_rows = (
        data_rows.groupBy(*keys, "_block")
        .agg(*[F.sum(name).alias(name) for name in sums])
        .select(
            *keys,
            "_block",
            lit(False).alias("_own"),
            *[
                F.sum(source).over(group_window).alias(name)
                for name, source in totals.items()
            ],
            *[F.sum(name).over(prior_blocks).alias(name) for name in sums],
        )
    )
    window = (
        Window.partitionBy("_block", *keys)
        .orderBy("_own", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        data_rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(window) for name in [*sums, *totals]})
        .filter("_own")
        .drop("_block", "_own")
    )


def with_nearest_values(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    names: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Find each column's previous and next non-null values within a group, with no limit on the distance in time.

    Adds ``previous_<name>`` and ``next_<name>`` as structs of ``time`` and ``value``. A row with a non-null value uses
    it for both. Timestamps must be non-null and unique within a group. ``block`` defaults to the date.
    """
    data_rows = df.withColumn("_block", date_of(time_col) if block is None else block)
    block_aggs, carry_exprs, fill_exprs = [], {}, {}
    for side, order, agg_fn in (
        ("previous", asc_nulls_first, max_by),
        ("next", desc_nulls_first, min_by),
    ):
        prior_blocks = (
            Window.partitionBy(*keys)
            .orderBy(order("_block"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        window = (
            Window.partitionBy("_block", *keys)
            .orderBy(order(time_col))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        for name in names:
            output_col = f"{side}_{name}"
            observed_at = when(col(name).isNotNull(), col(time_col))
            boundary = struct(
                agg_fn(time_col, observed_at).alias("time"),
                agg_fn(name, observed_at).alias("value"),
            )
            block_aggs.append(when(count(name) > 0, boundary).alias(output_col))
            carry_exprs[output_col] = last(output_col, ignorenulls=True).over(
                prior_blocks
            )
            point = when(
                col(name).isNotNull(),
                struct(col(time_col).alias("time"), col(name).alias("value")),
            )
            fill_exprs[output_col] = last(
                coalesce(point, output_col), ignorenulls=True
            ).over(window)

    # Carry rows have a null timestamp, so they sort first in both directions.
    carry_rows = (
        data_rows.groupBy(*keys, "_block").agg(*block_aggs).withColumns(carry_exprs)
    )
    combined = data_rows.unionByName(carry_rows, allowMissingColumns=True)
    return (
        combined.withColumns(fill_exprs)
        .filter(col(time_col).isNotNull())
        .drop("_block")
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "row_index"
) -> DataFrame:
    """Add a consecutive row index from 0 to n-1, ordered by a unique sort key.

    Spark samples the data to choose range partitions, so they are balanced for any key distribution. The sorted rows
    are materialised to fix the partition boundaries, then joined to a table of per-partition start offsets.
    """
    sorted_rows = df.orderBy(*order_by).withColumn(
        "_position", monotonically_increasing_id()
    )
    partitioned = materialise(sorted_rows, "sorted").withColumn(
        "_range", shiftright("_position", _ROW_BITS)
    )
    start_offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", start_offset.alias("_start"))
    )
    index = col("_start") + col("_position") % (1 << _ROW_BITS)
    return partitioned.join(broadcast(offsets), "_range").select(
        index.alias(name), *map(as_column, df.columns)
    )
