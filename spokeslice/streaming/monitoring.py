"""Monitor trip feed latency: how long records take to reach the operator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from spokeslice.functions.numeric import safe_divide
from spokeslice.functions.wallclock import hour_start, seconds_between
from spokeslice.sources.replay import FileFeed
from spokeslice.sources.table_store import TableSpec, TableStore
from spokeslice.sources.tables import SCHEMAS
from spokeslice.streaming.runner import run_stream

SLOW_AFTER_MINUTES = 60

RECEIPTS = TableSpec(
    "receipts",
    "trip_id bigint, hour_start timestamp_ntz, delay double",
    partition_by="hour_start",
    key=("trip_id",),
)
FEED_DELAYS = TableSpec(
    "feed_delays",
    "hour_start timestamp_ntz, trips bigint, slow_trips bigint, mean_delay_minutes double, max_delay_minutes double",
    partition_by="hour_start",
    key=("hour_start",),
)


def _aggregate_hourly_delays(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("hour_start").agg(
        count("*").alias("trips"),
        count_if(col("delay") > SLOW_AFTER_MINUTES).alias("slow_trips"),
        avg("delay").alias("mean_delay_minutes"),
        F.max("delay").alias("max_delay_minutes"),
    )


def update_feed_delays(store: TableStore, trips: DataFrame) -> None:
    """Record each new trip's delay from end to receipt, in minutes, and recompute the affected hours of receipt."""
    delay = safe_divide(seconds_between("ended_at", "received_at"), lit(60))
    receipts = trips.select(
        "trip_id", hour_start("received_at").alias("hour_start"), delay.alias("delay")
    )
    new_receipts, partitions = store.append_unseen(RECEIPTS, receipts)
    store.recompute(
        FEED_DELAYS,
        new_receipts,
        store.read(RECEIPTS, partitions),
        _aggregate_hourly_delays,
        partitions,
    )


def run_feed_delays(
    store: TableStore, trips: FileFeed, every: str | None = None
) -> DataFrame:
    """Incrementally update delays per hour of receipt, allowing out-of-order records, and return the stored table."""
    stream = trips.stream(store.spark, SCHEMAS["bike_trips"]).select(
        "trip_id", "ended_at", "received_at"
    )
    run_stream(stream, store, update_feed_delays, every)
    return store.read(FEED_DELAYS)
