"""Usage patterns in the hourly readings, deduplicated to the latest revision of each hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    hour,
    lit,
    try_divide,
    unix_date,
)

from spokeslice.functions.columns import first_matching_label, map_code_to_label
from spokeslice.functions.wallclock import (
    date_of,
    hour_start,
    interval,
    seconds_between,
)
from spokeslice.operators.quantiles import median_and_mad
from spokeslice.operators.ranking import top_per_group
from spokeslice.operators.reshape import unpivot_dimensions
from spokeslice.operators.skew import join_summary
from spokeslice.operators.timelines import find_slot_gaps
from spokeslice.plans.bikes.readings import (
    SEASONS,
    WEATHER,
    get_readings_with_valid_count,
    is_flag_set,
    is_day_off,
)

UNKNOWN = "unknown"
DAY_TYPES = {0: "weekday", 1: "weekend"}


def peak_usage(readings: DataFrame, by: Sequence[str] = (), k: int = 3) -> DataFrame:
    """Return the top ``k`` hours of the day by mean rides; ties go to the earlier hour. Expects valid ride counts."""
    hourly = readings.groupBy(*by, hour("timestamp").alias("hour_of_day")).agg(
        count("*").alias("readings"), avg("cnt").alias("mean_rides")
    )
    peaks = top_per_group(hourly, by, [desc("mean_rides"), "hour_of_day"], k)
    return peaks.select(*by, "place", "hour_of_day", "readings", "mean_rides")


def peak_hours(hours: DataFrame, k: int = 3) -> DataFrame:
    """Return each scheme's busiest hours overall and per season, weather and weekend flag, in a single scan."""
    dimensions = {
        "all": lit("all"),
        "season": map_code_to_label("season", SEASONS, UNKNOWN),
        "weather": map_code_to_label("weather_code", WEATHER, UNKNOWN),
        "day_type": map_code_to_label("is_weekend", DAY_TYPES, UNKNOWN),
    }
    unpivoted = unpivot_dimensions(
        get_readings_with_valid_count(hours),
        ["scheme_id", "timestamp", "cnt"],
        dimensions,
    )
    return peak_usage(unpivoted, ["scheme_id", "dimension", "member"], k)


def rides_by_conditions(hours: DataFrame) -> DataFrame:
    """Cube rides across all schemes by season, weather and day type. Rolled-up dimensions are labelled 'all'."""
    day_type_rules = {
        "holiday": is_flag_set("is_holiday"),
        "weekend": is_flag_set("is_weekend"),
    }
    dimensions = {
        "season": map_code_to_label("season", SEASONS, UNKNOWN),
        "weather": map_code_to_label("weather_code", WEATHER, UNKNOWN),
        "day_type": first_matching_label(day_type_rules, otherwise="workday"),
    }
    # Pre-aggregate to roughly a hundred combinations so the cube does not expand every reading into eight rows.
    return (
        get_readings_with_valid_count(hours)
        .withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(count("*").alias("readings"), F.sum("cnt").alias("rides"))
        .cube(*dimensions)
        .agg(F.sum("readings").alias("readings"), F.sum("rides").alias("rides"))
        .fillna("all", list(dimensions))
        .withColumn("mean_rides", col("rides") / col("readings"))
    )


def rides_moving_average(hours: DataFrame) -> DataFrame:
    """Compute daily rides and moving averages over 7 and 28 calendar days. Missing days are not treated as zero."""
    daily = (
        get_readings_with_valid_count(hours)
        .groupBy("scheme_id", date_of("timestamp").alias("ride_date"))
        .agg(count("*").alias("readings"), F.sum("cnt").alias("rides"))
    )
    date_window = Window.partitionBy("scheme_id").orderBy(unix_date("ride_date"))
    window_7d = date_window.rangeBetween(-6, 0)
    window_28d = date_window.rangeBetween(-27, 0)
    return daily.withColumns(
        {
            "average_7": avg("rides").over(window_7d),
            "average_28": avg("rides").over(window_28d),
            "days_28": count("*").over(window_28d).cast("int"),
        }
    )


def hour_gaps(hours: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing hours between each scheme's first and last reading."""
    return find_slot_gaps(
        hours, ["scheme_id"], hour_start("timestamp"), interval(hours=1)
    ).select(
        "scheme_id",
        col("first").alias("first_hour"),
        col("last").alias("last_hour"),
        (seconds_between("first", "last") / 3600 + 1)
        .cast("bigint")
        .alias("missing_hours"),
    )


def detect_outlier_hours(
    hours: DataFrame, min_group_size: int = 8, threshold: float = 5.0
) -> DataFrame:
    """Return readings more than ``threshold`` median absolute deviations (MAD) from their group's median.

    Readings are grouped by scheme, hour of the day and day-off flag. The median and MAD are used because the outliers
    themselves would distort a mean and standard deviation.
    """
    group_keys = ["scheme_id", "hour_of_day", "day_off"]
    readings = get_readings_with_valid_count(hours).withColumns(
        {"hour_of_day": hour("timestamp"), "day_off": is_day_off()}
    )
    group_stats = median_and_mad(readings, group_keys, "cnt").filter(
        col("n") >= min_group_size
    )
    return (
        join_summary(
            readings, group_stats.withColumnRenamed("median", "usual_rides"), group_keys
        )
        .withColumn(
            "deviation", try_divide(col("cnt") - col("usual_rides"), col("spread"))
        )
        .filter(F.abs("deviation") > threshold)
        .select(
            "scheme_id",
            "timestamp",
            col("cnt").alias("rides"),
            "usual_rides",
            "spread",
            "deviation",
        )
    )
