"""Hourly weather readings: interpolate missing values, measure the effect on demand and join them to trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, hour, when

from spokeslice.functions.columns import all_not_null, map_code_to_label
from spokeslice.functions.numeric import (
    bin_start,
    finite_or_null,
    is_finite,
    nan_to_null,
    safe_divide,
)
from spokeslice.functions.wallclock import month_start, seconds_between
from spokeslice.operators.correlations import correlations_with
from spokeslice.operators.running import with_nearest_values
from spokeslice.operators.timelines import asof_join
from spokeslice.plans.bikes.readings import (
    READING_KEY,
    WEATHER,
    WEATHER_MEASURES,
    WET_WEATHER_CODES,
    get_readings_with_valid_count,
    get_latest_readings,
    is_day_off,
)
from spokeslice.plans.bikes.trips import deduplicate_trips, with_scheme_id


def _interpolate_linear(before: Column, after: Column) -> Column:
    fraction = safe_divide(
        seconds_between(before["time"], "timestamp"),
        seconds_between(before["time"], after["time"]),
    )
    return F.round(before["value"] + (after["value"] - before["value"]) * fraction, 9)


def interpolate_weather(readings: DataFrame) -> DataFrame:
    """Fill null and non-finite measures by linear interpolation in time between each scheme's nearest finite values.

    Gaps without a finite value on both sides become null. ``filled`` counts the interpolated values in each row.
    """
    cleaned = get_latest_readings(readings).select(
        *READING_KEY, *[finite_or_null(m).alias(m) for m in WEATHER_MEASURES]
    )
    with_neighbours = with_nearest_values(
        cleaned, ["scheme_id"], "timestamp", WEATHER_MEASURES
    )
    estimates = {
        f"estimated_{m}": when(
            col(m).isNull(), _interpolate_linear(col(f"previous_{m}"), col(f"next_{m}"))
        )
        for m in WEATHER_MEASURES
    }
    return with_neighbours.withColumns(estimates).select(
        *READING_KEY,
        *[coalesce(m, f"estimated_{m}").alias(m) for m in WEATHER_MEASURES],
        sum(col(name).isNotNull().cast("int") for name in estimates).alias("filled"),
    )


def build_temp_wind_grid(
    readings: DataFrame, temp_bin_width: float = 2, wind_bin_width: float = 5
) -> DataFrame:
    """Aggregate rides by scheme, temperature bin and wind speed bin, with each cell's share of the scheme's rides."""
    grid = (
        get_readings_with_valid_count(readings)
        .filter(is_finite("t1") & is_finite("wind_speed"))
        .groupBy(
            "scheme_id",
            bin_start("t1", temp_bin_width).alias("temp_from"),
            bin_start("wind_speed", wind_bin_width).alias("wind_from"),
        )
        .agg(count("*").alias("readings"), F.sum("cnt").alias("rides"))
    )
    scheme_rides = F.sum("rides").over(Window.partitionBy("scheme_id"))
    return grid.withColumns(
        {
            "mean_rides": safe_divide("rides", "readings"),
            "ride_share": safe_divide("rides", scheme_rides),
        }
    )


def compute_weather_correlations(readings: DataFrame) -> DataFrame:
    """Compute per-scheme Pearson and Spearman correlations of rides with each weather measure's finite values."""
    return correlations_with(
        get_readings_with_valid_count(readings), ["scheme_id"], "cnt", WEATHER_MEASURES
    )


def estimate_rain_effect(readings: DataFrame) -> DataFrame:
    """Estimate the share of rides lost during wet hours for each scheme.

    Rain frequency varies by season and time of day, so wet hours are compared only with dry hours matched on month,
    hour of day and day type. Hours with unknown weather and wet hours with no matching dry hour are excluded.
    """
    is_wet = col("weather_code").isin(*WET_WEATHER_CODES)
    return (
        get_readings_with_valid_count(readings)
        .filter(col("weather_code").isin(*WEATHER))
        .groupBy("scheme_id", month_start("timestamp"), hour("timestamp"), is_day_off())
        .agg(
            count_if(is_wet).alias("wet_hours"),
            F.sum(when(is_wet, col("cnt"))).alias("wet_rides"),
            avg(when(~is_wet, col("cnt"))).alias("dry_mean"),
        )
        .filter(all_not_null("wet_rides", "dry_mean"))
        .groupBy("scheme_id")
        .agg(
            F.sum("wet_hours").alias("wet_hours"),
            F.sum("wet_rides").alias("wet_rides"),
            F.sum(col("wet_hours") * col("dry_mean")).alias("rides_if_dry"),
        )
        .withColumn("lost_share", 1 - safe_divide("wet_rides", "rides_if_dry"))
    )


def join_trips_to_weather(
    trips: DataFrame, stations: DataFrame, readings: DataFrame, max_age_hours: int = 3
) -> DataFrame:
    """Join each trip to its scheme's latest reading as of the start time, or nulls if none is within ``max_age_hours``."""
    joined = asof_join(
        with_scheme_id(deduplicate_trips(trips), stations, "left").select(
            "trip_id", "scheme_id", "started_at"
        ),
        readings,
        keys=["scheme_id"],
        left_time="started_at",
        right_time="timestamp",
        values=["reading_id", "t1", "wind_speed", "weather_code"],
        within_hours=max_age_hours,
    )
    return joined.select(
        "trip_id",
        "scheme_id",
        "reading_id",
        nan_to_null("t1").alias("temp_real_C"),
        nan_to_null("wind_speed").alias("wind_speed_kph"),
        map_code_to_label("weather_code", WEATHER).alias("weather"),
    )
