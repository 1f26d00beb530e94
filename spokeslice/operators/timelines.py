"""Time-series joins and sweep-line operators that scale linearly with their input, even with heavily skewed keys."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    datediff,
    explode,
    floor,
    inline,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    unix_date,
    when,
)

from spokeslice.functions.columns import ColumnOrName, all_not_null, as_column
from spokeslice.functions.wallclock import Period, date_of, interval
from spokeslice.operators.running import with_running_sum


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    values: Sequence[str],
    within_hours: int,
) -> DataFrame:
    """Join each left row to the ``values`` of the latest right row with the same keys, up to ``within_hours`` earlier.

    The first column in ``values`` must be a unique ID; timestamp ties are resolved by the highest ID. Left rows with a
    null key, a null timestamp or no match get nulls. The distinct timestamps of both sides are unioned into a single
    timeline instead of being joined pairwise, so the cost does not depend on the number of candidate matches per row.
    """
    join_keys = [*keys, left_time]
    id_col = values[0]
    tolerance = interval(hours=within_hours)
    left_events = left.select(*join_keys, lit(True).alias("asked"))
    right_events = right.select(*keys, col(right_time).alias(left_time), *values)
    timeline = (
        left_events.unionByName(right_events, allowMissingColumns=True)
        .filter(all_not_null(*join_keys))
        .groupBy(*join_keys)
        .agg(
            bool_or("asked").alias("asked"),
            *[max_by(name, id_col).alias(name) for name in values],
        )
    )

    def to_block(timestamp: Column) -> Column:
        return floor(
            unix_date(date_of(timestamp)) / max(1, math.ceil(within_hours / 24))
        )

    # Partition the timeline into blocks of days. Replicate a right row into the next block if its tolerance reaches it.
    ts = col(left_time)
    has_right_row = col(id_col).isNotNull()
    blocks = sequence(
        to_block(ts), to_block(when(has_right_row, ts + tolerance).otherwise(ts))
    )
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(ts)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = last(
        when(has_right_row, struct(ts.alias("_at"), *values)), ignorenulls=True
    ).over(window)
    matches = (
        timeline.withColumn("_block", explode(blocks))
        .select(
            *join_keys,
            (col("asked") & (col("_block") == to_block(ts))).alias("asked"),
            latest.alias("latest"),
        )
        .filter(col("asked") & (col("latest._at") >= ts - tolerance))
        .select(*join_keys, "latest.*")
    )
    return left.join(matches, join_keys, "left").select(*left.columns, *values)


def concurrency_at_starts(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: ColumnOrName,
    weight: ColumnOrName,
) -> DataFrame:
    """Compute the weighted concurrency at each interval start. Intervals are half-open: ``[start, end)``.

    Returns one row per group and distinct start time ``at``. ``started`` is the total weight of intervals starting at
    that time, and ``load`` the total weight of all active intervals. Weights must be positive, and each interval must
    end after it starts.
    """
    weight = as_column(weight).cast("bigint")
    zero = lit(0).cast("bigint")
    boundary_events = array(
        struct(col(start).alias("at"), weight.alias("started"), zero.alias("ended")),
        struct(
            as_column(end).alias("at"), zero.alias("started"), weight.alias("ended")
        ),
    )
    events = (
        df.select(*keys, inline(boundary_events))
        .groupBy(*keys, "at")
        .agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    )
    concurrency = with_running_sum(
        events, keys, ["at"], date_of("at"), {"load": col("started") - col("ended")}
    )
    return concurrency.filter(col("started") > 0).drop("ended")


def find_slot_gaps(
    df: DataFrame, keys: Sequence[str], slot: ColumnOrName, step: Column
) -> DataFrame:
    """Find gaps between each group's populated time slots, returning the ``first`` and ``last`` missing slot of each.

    Slots are deduplicated first, which limits a group to 8,784 hourly or 366 daily rows per year.
    """
    slots = (
        df.select(*keys, as_column(slot).alias("slot"))
        .filter(col("slot").isNotNull())
        .distinct()
    )
    next_slot = lead("slot").over(Window.partitionBy(*keys).orderBy("slot"))
    gaps = slots.select(
        *keys, (col("slot") + step).alias("first"), (next_slot - step).alias("last")
    )
    return gaps.filter(col("first") <= col("last"))


def coverage_gaps(
    df: DataFrame,
    time_col: str,
    start: date | Column,
    end: date | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Find date ranges with no records between ``start`` (inclusive) and ``end`` (exclusive).

    Reports gaps for every ``by`` group, including groups whose records all fall outside the period. Ranges that no
    group covers are also reported, with nulls in the ``by`` columns.
    """
    day = date_of(time_col)
    days = df.select(
        *by, when((day >= start) & (day < end), day).alias("day")
    ).distinct()
    overall = days.select("day").unionByName(
        df.sparkSession.range(1).select(lit(None).cast("date").alias("day"))
    )
    covered_days = overall.withColumn("overall", lit(True))
    if by:
        covered_days = days.withColumn("overall", lit(False)).unionByName(
            covered_days, allowMissingColumns=True
        )
    day_and_sentinels = array("day", lit(start) - 1, lit(end))
    padded_days = covered_days.select(
        *by, "overall", explode(day_and_sentinels).alias("day")
    )
    return find_slot_gaps(padded_days, [*by, "overall"], "day", lit(1)).select(
        *by,
        col("first").alias("first_day"),
        col("last").alias("last_day"),
        (datediff("last", "first") + 1).alias("missing_days"),
    )


def filter_period(
    df: DataFrame, time_col: str, start: date, months: int = 12
) -> DataFrame:
    """Filter rows to a reporting period, excluding those with a null timestamp."""
    return df.filter(Period(start, months).contains(time_col))
