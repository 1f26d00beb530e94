"""Bike usage report: compute each scheme's weekday and weekend peak hour and top route from raw trip records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, hour, when

from spokeslice.functions.columns import first_matching_label
from spokeslice.functions.wallclock import is_weekend
from spokeslice.operators.ranking import first_per_group
from spokeslice.plans.bikes.trips import ROUTE_KEY, deduplicate_trips, with_scheme_id
from spokeslice.runtime.intermediates import materialise
from spokeslice.sources.extracts import write_table, write_tables

_GROUP_KEY = ["scheme_id", "day_type"]


def validate_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``scheme_id`` and a rejection ``reason`` to each trip record. The reason is null for valid trips."""
    rejection_rules = {
        "no_start_time": col("started_at").isNull(),
        "no_destination": col("destination_id").isNull(),
        "unlisted_origin": col("scheme_id").isNull(),
    }
    return with_scheme_id(trips, stations, "left").withColumn(
        "reason", first_matching_label(rejection_rules)
    )


def build_usage_report(
    hour_counts: DataFrame, route_counts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the busiest hour and route per scheme and day type. Ties go to the earliest hour and lowest station IDs."""
    peak_hours = first_per_group(
        hour_counts, _GROUP_KEY, [desc("trips"), "hour_of_day"]
    ).withColumnsRenamed({"hour_of_day": "peak_hour", "trips": "peak_hour_trips"})
    top_routes = first_per_group(
        route_counts, _GROUP_KEY, [desc("trips"), *ROUTE_KEY]
    ).withColumnRenamed("trips", "route_trips")
    for endpoint in ("origin", "destination"):
        station_names = stations.select("station_id", "station_name").toDF(
            f"{endpoint}_id", f"{endpoint}_name"
        )
        top_routes = top_routes.join(station_names, f"{endpoint}_id", "left")
    totals = hour_counts.groupBy(*_GROUP_KEY).agg(F.sum("trips").alias("trips"))
    top_routes = top_routes.select(
        *_GROUP_KEY, *ROUTE_KEY, "origin_name", "destination_name", "route_trips"
    )
    return totals.join(peak_hours, _GROUP_KEY).join(top_routes, _GROUP_KEY)


def run_usage_report(
    trips: DataFrame, stations: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``quarantine``, ``hour_counts``, ``route_counts`` and ``report``, overwriting any previous output."""
    validated_trips = validate_trips(trips, stations)
    is_valid = col("reason").isNull()
    day_type = (
        when(is_weekend("started_at"), "weekend").otherwise("weekday").alias("day_type")
    )
    grouped_trips = deduplicate_trips(validated_trips.filter(is_valid)).groupBy(
        "scheme_id", day_type, hour("started_at").alias("hour_of_day"), *ROUTE_KEY
    )
    counts = materialise(grouped_trips.count(), "trips-by-hour-and-route")
    total_trips = F.sum("count").alias("trips")
    hour_counts, route_counts, _ = write_tables(
        output_dir,
        hour_counts=counts.groupBy(*_GROUP_KEY, "hour_of_day").agg(total_trips),
        route_counts=counts.groupBy(*_GROUP_KEY, *ROUTE_KEY).agg(total_trips),
        quarantine=deduplicate_trips(validated_trips.filter(~is_valid)),
    )
    return write_table(
        build_usage_report(hour_counts, route_counts, stations), output_dir, "report"
    )
