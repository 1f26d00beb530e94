"""Detect customer lapses and reactivations from the order stream.

Instead of every order date, the state holds each customer's activity periods: date ranges with no gap long enough to be
a lapse. A late-arriving line can only extend a period, merge two or add one, so dates within a period are never needed.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, datediff, lead, lit

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.wallclock import date_of
from spokeslice.runtime.concurrency import run_concurrently
from spokeslice.sources.replay import FileFeed
from spokeslice.sources.table_store import TableSpec, TableStore
from spokeslice.sources.tables import LINE_SCHEMA
from spokeslice.streaming.runner import run_stream

LAPSE_AFTER_DAYS = 90

ACTIVITY_PERIODS = TableSpec(
    "spells",
    "customer_id bigint, first_order_date date, last_order_date date, returned_on date",
    partition_by="customer_id",
    key=("customer_id",),
)
# Closed lapses, plus each customer's open inactivity gap, which can become a lapse as the high-water mark advances.
LAPSES = TableSpec(
    "lapses",
    "customer_id bigint, last_order_date date, returned_on date",
    partition_by="customer_id",
)
HIGH_WATER_MARK = TableSpec(
    "clock", "latest_order_date date", partition_by="latest_order_date"
)


def _merge_activity_periods(spells: DataFrame) -> DataFrame:
    """Merge periods not separated by a lapse. The input has at most two rows per customer and calendar day."""
    window = Window.partitionBy("customer_id").orderBy("first_order_date")
    active_until = F.max("last_order_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "after_lapse", datediff("first_order_date", active_until) > LAPSE_AFTER_DAYS
        )
        .withColumn("spell", count_if("after_lapse").over(window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        )
        .withColumn("returned_on", lead("first_order_date").over(window))
        .drop("spell")
    )


def _merge_visits(store: TableStore, dates: DataFrame) -> None:
    visits = dates.distinct().withColumns(
        {"first_order_date": col("last_order_date"), "returned_on": lit(None)}
    )
    partitions = store.partitions_of(dates, "customer_id")
    store.upsert(ACTIVITY_PERIODS, visits, _merge_activity_periods, partitions)
    store.replace(LAPSES, store.read(ACTIVITY_PERIODS, partitions), partitions)


def _advance_high_water_mark(store: TableStore, dates: DataFrame) -> None:
    candidate_dates = store.read(HIGH_WATER_MARK).union(dates.select("last_order_date"))
    store.replace(
        HIGH_WATER_MARK,
        candidate_dates.agg(F.max("latest_order_date").alias("latest_order_date")),
    )


def update_lapses(store: TableStore, lines: DataFrame) -> None:
    """Rewrite the batch's customer partitions and the high-water mark. Only the latter affects other customers."""
    valid_lines = lines.filter(all_not_null("customer_id", "order_ts"))
    dates = valid_lines.select(
        "customer_id", date_of("order_ts").alias("last_order_date")
    )
    run_concurrently(
        store.spark,
        partial(_merge_visits, store, dates),
        partial(_advance_high_water_mark, store, dates),
    )


def get_current_lapses(store: TableStore) -> DataFrame:
    """Return the stored lapses with ``silent_days``, measured up to the high-water mark for open lapses."""
    gap_end = coalesce("returned_on", store.read(HIGH_WATER_MARK).scalar())
    gaps = store.read(LAPSES).withColumn(
        "silent_days", datediff(gap_end, "last_order_date")
    )
    return gaps.filter(col("silent_days") > LAPSE_AFTER_DAYS)


def run_lapses(
    store: TableStore, lines: FileFeed, every: str | None = None
) -> DataFrame:
    """Incrementally update and return the lapses. The high-water mark is the latest order date across all customers."""
    # Select early: Spark reads every column passed to a micro-batch, even those the handler does not use.
    run_stream(
        lines.stream(store.spark, LINE_SCHEMA).select("customer_id", "order_ts"),
        store,
        update_lapses,
        every,
    )
    return get_current_lapses(store)
