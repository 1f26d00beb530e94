"""Entry points that run the bike-share analyses on a data directory. Queries that write use a unique work directory."""

from pyspark.sql import DataFrame, SparkSession

from spokeslice.operators import columns, profiling
from spokeslice.operators.running import with_row_index
from spokeslice.plans.bikes import (
    deliveries,
    demand,
    estimates,
    patterns,
    preparation,
    readings,
    stations,
    trips,
    usage_report,
    weather,
)
from spokeslice.runtime.folders import get_unique_work_path
from spokeslice.sources.archives import read_zipped_csv
from spokeslice.sources.extracts import write_extract, write_table
from spokeslice.sources.replay import split_into_batches
from spokeslice.sources.table_store import Layout, TableStore
from spokeslice.sources.tables import (
    RAW_HOUR_SCHEMA,
    read_table,
    read_tables,
    table_path,
)

_USUAL_HOURS_PER_ARCHIVE = 48


def _read_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_hours")


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_trips")


def _read_trips_and_stations(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "bike_trips", "bike_stations")


def _stage_archive_files(spark: SparkSession, data_dir: str) -> str:
    staging_dir = get_unique_work_path(spark, "delivered-archives")
    deliveries.write_archive_files(
        read_table(spark, data_dir, "bike_archives"), staging_dir
    )
    return staging_dir


def hours_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw readings directly from the delivered ZIP files, quarantining unreadable input."""
    quarantine_dir = get_unique_work_path(spark, "archive-quarantine")
    return read_zipped_csv(
        spark,
        _stage_archive_files(spark, data_dir),
        RAW_HOUR_SCHEMA,
        quarantine=quarantine_dir,
    )


def bike_archives_to_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full preparation pipeline, from ZIP files to the dashboard extract."""
    return deliveries.run_archive_extract(
        spark,
        _stage_archive_files(spark, data_dir),
        get_unique_work_path(spark, "extract"),
    )


def bike_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive's contents, its malformed line count, and whether it duplicates an earlier archive."""
    audit = deliveries.audit_archives(read_table(spark, data_dir, "bike_archives"))
    return write_table(audit, get_unique_work_path(spark, "archive-audit"), "audit")


def bike_archives_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives incrementally, one batch at a time, and return the stored hourly table."""
    archives = read_table(spark, data_dir, "bike_archives")
    layout = Layout.for_rows(archives.count() * _USUAL_HOURS_PER_ARCHIVE)
    store = TableStore(spark, get_unique_work_path(spark, "current-hours"), layout)
    for batch in split_into_batches(archives, "archive_id"):
        deliveries.load_delivery(store, batch)
    return deliveries.current_hours(store)


def renamed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw columns to the dashboard's column names."""
    return columns.rename_columns(
        _read_hours(spark, data_dir), preparation.DASHBOARD_NAMES
    )


def humidity_as_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale humidity in the raw readings to a fraction from 0 to 1."""
    return columns.scale_column(_read_hours(spark, data_dir), "hum", 100)


def codes_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the weather and season codes in the raw readings to strings."""
    return columns.cast_columns(
        _read_hours(spark, data_dir), {"weather_code": "string", "season": "string"}
    )


def season_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the season codes in the raw readings to labels."""
    return columns.decode(_read_hours(spark, data_dir), "season", readings.SEASONS)


def weather_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the weather codes in the raw readings to labels."""
    renamed = columns.rename_columns(
        _read_hours(spark, data_dir), {"weather_code": "weather"}
    )
    return columns.decode(renamed, "weather", readings.WEATHER)


def prepared_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with their columns renamed, rescaled and decoded."""
    return preparation.prepare_bike_hours(_read_hours(spark, data_dir))


def indexed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the raw readings from 0 to n-1 in file order."""
    return with_row_index(_read_hours(spark, data_dir), ["reading_id"])


def prepared_hours_per_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared readings to a CSV extract partitioned by scheme, and read it back."""
    return write_extract(
        prepared_hours(spark, data_dir),
        get_unique_work_path(spark, "extract"),
        "csv",
        ["scheme_id"],
    )


def bike_hours_to_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared readings to an extract with a row index, and read it back."""
    return preparation.run_hours_extract(
        spark,
        table_path(data_dir, "bike_hours"),
        get_unique_work_path(spark, "extract"),
    )


def bike_hours_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reading for dashboard use, returning 'ok' or the failure reason."""
    return readings.run_validation(
        _read_hours(spark, data_dir), get_unique_work_path(spark, "validated-hours")
    )


def raw_hours_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and raw columns."""
    return profiling.table_shape(
        readings.select_raw_columns(_read_hours(spark, data_dir))
    )


def bike_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the position, type and completeness of each raw column."""
    return profiling.profile_columns(
        readings.select_raw_columns(_read_hours(spark, data_dir))
    )


def prepared_hours_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the position, type and completeness of each prepared column, exposing nulls introduced by decoding."""
    return profiling.profile_columns(prepared_hours(spark, data_dir))


def weather_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw weather code, most frequent first."""
    return profiling.value_counts(_read_hours(spark, data_dir), "weather_code")


def bike_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the weather and season codes by frequency, with their labels."""
    return readings.count_code_frequencies(_read_hours(spark, data_dir))


def first_prepared_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five prepared readings."""
    return profiling.head(prepared_hours(spark, data_dir), ["reading_id"])


def first_and_last_prepared_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five prepared readings."""
    return profiling.head_tail(prepared_hours(spark, data_dir), ["reading_id"])


def bike_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five raw readings."""
    return profiling.head_tail(_read_hours(spark, data_dir), ["reading_id"])


def bike_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for the ride count and the weather measures."""
    return profiling.numeric_summary(
        _read_hours(spark, data_dir), ["cnt", *readings.WEATHER_MEASURES]
    )


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest hours of the day across all schemes."""
    return patterns.peak_usage(
        readings.get_readings_with_valid_count(_read_hours(spark, data_dir))
    )


def bike_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheme's three busiest hours, overall and by season, weather and weekend flag."""
    return patterns.peak_hours(_read_hours(spark, data_dir))


def bike_rides_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides by season, weather and day type, with all subtotals."""
    return patterns.rides_by_conditions(_read_hours(spark, data_dir))


def bike_rides_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rides per scheme with 7-day and 28-day moving averages."""
    return patterns.rides_moving_average(_read_hours(spark, data_dir))


def bike_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each scheme's hourly readings."""
    return patterns.hour_gaps(_read_hours(spark, data_dir))


def bike_unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours whose ride counts are outliers."""
    return patterns.detect_outlier_hours(_read_hours(spark, data_dir))


def bike_weather_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing weather measures."""
    return weather.interpolate_weather(_read_hours(spark, data_dir))


def bike_temp_wind_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides by temperature and wind speed bin."""
    return weather.build_temp_wind_grid(_read_hours(spark, data_dir))


def bike_weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of rides with temperature, humidity and wind speed per scheme."""
    return weather.compute_weather_correlations(_read_hours(spark, data_dir))


def bike_rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rides each scheme loses to wet weather, relative to comparable dry hours."""
    return weather.estimate_rain_effect(_read_hours(spark, data_dir))


def bike_trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to the latest weather reading as of its start time."""
    return weather.join_trips_to_weather(
        *_read_trips_and_stations(spark, data_dir), _read_hours(spark, data_dir)
    )


def bike_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual rides for every hour, with the holdout days flagged."""
    return demand.run_demand_model(
        _read_hours(spark, data_dir), get_unique_work_path(spark, "demand-model")
    )


def bike_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scheme's peak hour and top route, on weekdays and at weekends."""
    return usage_report.run_usage_report(
        *_read_trips_and_stations(spark, data_dir),
        get_unique_work_path(spark, "usage-report")
    )


def popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheme's top ten routes by trip count."""
    return trips.get_top_routes(*_read_trips_and_stations(spark, data_dir))


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departures, arrivals and net flow per station and hour of the day."""
    return trips.compute_station_hourly_flow(_read_trips(spark, data_dir))


def station_stock_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks that each station requires at the start of a day."""
    return trips.compute_stock_requirements(_read_trips(spark, data_dir))


def station_dock_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each station's stock range exceeds its dock capacity, and the extra docks required."""
    return trips.compute_dock_shortfalls(
        *read_tables(spark, data_dir, "bike_trips", "bike_docks")
    )


def bikes_in_use_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per scheme and day."""
    return trips.bikes_in_use_peak(*_read_trips_and_stations(spark, data_dir))


def commuter_promotion_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members who regularly ride the same route on weekdays."""
    return trips.find_commuters(_read_trips(spark, data_dir))


def approx_trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration percentiles for members and casual riders."""
    return estimates.duration_quantiles(*_read_trips_and_stations(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes with approximately 1% or more of their scheme's trips."""
    return estimates.frequent_routes(*_read_trips_and_stations(spark, data_dir))


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank in the trip graph."""
    return stations.compute_station_pagerank(_read_trips(spark, data_dir))


def station_route_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of stations linked by popular routes."""
    return stations.find_route_components(*_read_trips_and_stations(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities in which most trips are internal."""
    return stations.detect_communities(*_read_trips_and_stations(spark, data_dir))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into three clusters by their hourly weekday departure profile."""
    return stations.run_usage_clusters(
        _read_trips(spark, data_dir), get_unique_work_path(spark, "station-clusters")
    )
