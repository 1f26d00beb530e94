"""Bike share streaming jobs: daily aggregates from revised readings, and sliding-window departure counts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from spokeslice.functions.columns import all_not_null, first_matching_label
from spokeslice.functions.numeric import finite_or_null
from spokeslice.functions.wallclock import date_of, interval
from spokeslice.plans.bikes.readings import (
    WET_WEATHER_CODES,
    get_readings_with_valid_count,
)
from spokeslice.plans.bikes.trips import is_casual, with_scheme_id
from spokeslice.runtime.concurrency import run_concurrently
from spokeslice.sources.replay import FileFeed
from spokeslice.sources.table_store import TableSpec, TableStore
from spokeslice.sources.tables import SCHEMAS
from spokeslice.streaming.runner import run_stream

OVERDUE_AFTER_HOURS = 24
WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "15 minutes"

READING_LOG = TableSpec(
    "reading_log",
    "reading_id bigint, scheme_id bigint, timestamp timestamp_ntz, ride_date date, "
    "cnt bigint, t1 double, hum double, weather_code double",
    partition_by="ride_date",
)
DAILY_RIDES = TableSpec(
    "daily_rides",
    "scheme_id bigint, ride_date date, readings bigint, rides bigint, "
    "max_temp_real_C double, mean_humidity_percent double, wet_readings bigint",
    partition_by="ride_date",
    key=("scheme_id", "ride_date"),
)

_VALIDATED_TRIP_SCHEMA = f"{SCHEMAS['bike_trips']}, scheme_id bigint, reason string"
SEEN_TRIPS = TableSpec(
    "seen_trips", _VALIDATED_TRIP_SCHEMA, partition_by="started_at", key=("trip_id",)
)
QUARANTINED_TRIPS = TableSpec(
    "set_aside_trips", _VALIDATED_TRIP_SCHEMA, partition_by="received_at"
)
DEPARTURES = TableSpec(
    "departures",
    "scheme_id bigint, window_start timestamp_ntz, departures bigint, casual_departures bigint",
    partition_by="window_start",
    key=("scheme_id", "window_start"),
)


def _aggregate_daily_rides(readings: DataFrame) -> DataFrame:
    return (
        get_readings_with_valid_count(readings)
        .groupBy(*DAILY_RIDES.key)
        .agg(
            count("*").alias("readings"),
            F.sum("cnt").alias("rides"),
            F.max(finite_or_null("t1")).alias("max_temp_real_C"),
            (avg(finite_or_null("hum")) / 100).alias("mean_humidity_percent"),
            count_if(col("weather_code").isin(*WET_WEATHER_CODES)).alias(
                "wet_readings"
            ),
        )
    )


def update_daily_rides(store: TableStore, readings: DataFrame) -> None:
    """Append the batch to the log and recompute the affected days. Days left with no valid count are deleted."""
    dated = readings.filter(all_not_null("timestamp")).withColumn(
        "ride_date", date_of("timestamp")
    )
    appended, partitions = store.append(READING_LOG, dated)
    store.recompute(
        DAILY_RIDES,
        appended,
        store.read(READING_LOG, partitions),
        _aggregate_daily_rides,
        partitions,
    )


def run_daily_rides(
    store: TableStore, readings: FileFeed, every: str | None = None
) -> DataFrame:
    """Incrementally update ride and weather aggregates per scheme and day, and return the stored table."""
    run_stream(
        readings.stream(store.spark, SCHEMAS["bike_hours"]),
        store,
        update_daily_rides,
        every,
    )
    return store.read(DAILY_RIDES)


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("departures", "casual_departures")]
    return counts.groupBy(*DEPARTURES.key).agg(*totals)


def _upsert_departure_counts(store: TableStore, trips: DataFrame) -> None:
    window = F.window("started_at", WINDOW_LENGTH, WINDOW_SLIDE)
    windowed = trips.select(
        "scheme_id",
        window["start"].alias("window_start"),
        lit(1).alias("departures"),
        is_casual().cast("int").alias("casual_departures"),
    )
    store.upsert(
        DEPARTURES,
        windowed,
        _sum_window_counts,
        store.partitions_of(windowed, "window_start"),
    )


def update_departures(store: TableStore, trips: DataFrame, stations: DataFrame) -> None:
    """Deduplicate trips across batches, count valid ones in their windows, and quarantine the rest with a reason."""
    reject_rules = {
        "no_start_time": col("started_at").isNull(),
        "unlisted_origin": col("scheme_id").isNull(),
        "overdue": col("received_at")
        > col("started_at") + interval(hours=OVERDUE_AFTER_HOURS),
    }
    validated = with_scheme_id(trips, stations, "left").withColumn(
        "reason", first_matching_label(reject_rules)
    )
    new_trips, _ = store.append_unseen(SEEN_TRIPS, validated)
    run_concurrently(
        store.spark,
        partial(
            _upsert_departure_counts, store, new_trips.filter(col("reason").isNull())
        ),
        partial(
            store.append, QUARANTINED_TRIPS, new_trips.filter(all_not_null("reason"))
        ),
    )


def run_departures(
    store: TableStore, trips: FileFeed, stations: DataFrame, every: str | None = None
) -> DataFrame:
    """Incrementally update departures per scheme and one-hour sliding window, and return the stored table."""
    handler = partial(update_departures, stations=stations)
    run_stream(trips.stream(store.spark, SCHEMAS["bike_trips"]), store, handler, every)
    return store.read(DEPARTURES)
