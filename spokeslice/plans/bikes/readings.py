"""The raw hourly readings: what their codes mean, which of them count, and which are fit for a dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    row_number,
    when,
)

from spokeslice.functions.columns import (
    all_not_null,
    first_matching_label,
    map_code_to_label,
)
from spokeslice.functions.numeric import is_finite, nan_to_null
from spokeslice.functions.wallclock import hour_start
from spokeslice.operators.ranking import latest_per_key
from spokeslice.runtime.intermediates import materialise
from spokeslice.sources.extracts import write_table, write_tables

# The labels of the two coded columns.
SEASONS = {0: "spring", 1: "summer", 2: "autumn", 3: "winter"}
WEATHER = {
    1: "Clear",
    2: "Scattered clouds",
    3: "Broken clouds",
    4: "Cloudy",
    7: "Rain",
    10: "Rain with thunderstorm",
    26: "Snowfall",
}
WET_WEATHER_CODES = (7, 10, 26)

WEATHER_MEASURES = ("t1", "t2", "hum", "wind_speed")
READING_KEY = ["scheme_id", "timestamp"]


def is_flag_set(name: str) -> Column:
    """True for 1, and false for anything else, including a missing flag."""
    return col(name).eqNullSafe(1)


def is_day_off() -> Column:
    return is_flag_set("is_holiday") | is_flag_set("is_weekend")


def select_raw_columns(hours: DataFrame) -> DataFrame:
    """The ten columns that a scheme delivers."""
    return hours.drop("reading_id", "scheme_id")


def get_latest_readings(hours: DataFrame) -> DataFrame:
    """The last reading sent for every scheme and time, whatever its values."""
    return latest_per_key(
        hours.filter(all_not_null("timestamp")), READING_KEY, "reading_id"
    )


def get_readings_with_valid_count(hours: DataFrame) -> DataFrame:
    """The current readings with a usable ride count. A revision without one withdraws the hour."""
    return get_latest_readings(hours).filter(col("cnt") >= 0)


def count_code_frequencies(hours: DataFrame) -> DataFrame:
    """How often each weather and season code occurs, ranked; a null ``label`` shows a code that would not decode."""
    labels = {"weather_code": WEATHER, "season": SEASONS}
    counts = (
        hours.unpivot(
            [],
            [nan_to_null(name).alias(name) for name in labels],
            "column_name",
            "code",
        )
        .filter(all_not_null("code"))
        .groupBy("column_name", "code")
        .agg(count("*").alias("readings"))
    )
    place = row_number().over(
        Window.partitionBy("column_name").orderBy(desc("readings"), "code")
    )
    label = coalesce(
        *[
            when(col("column_name") == name, map_code_to_label("code", labels[name]))
            for name in labels
        ]
    )
    return counts.select(
        "column_name", place.alias("place"), "code", "readings", label.alias("label")
    )


def validate_readings(hours: DataFrame) -> DataFrame:
    """Every reading with its ``outcome``: the first check that it fails, or 'ok'."""
    resent = (
        hours.filter(all_not_null("timestamp"))
        .groupBy(*READING_KEY)
        .agg(
            F.min("reading_id").alias("first_id"), F.max("reading_id").alias("last_id")
        )
        .filter(col("first_id") < col("last_id"))
    )
    faults = {
        "no_time": col("timestamp").isNull(),
        "off_hour": col("timestamp") != hour_start("timestamp"),
        "superseded": col("reading_id") < col("last_id"),
        "bad_count": col("cnt").isNull() | (col("cnt") < 0),
        "missing_measure": ~least(*map(is_finite, WEATHER_MEASURES)),
        "bad_humidity": ~col("hum").between(0, 100),
        "unknown_weather": map_code_to_label("weather_code", WEATHER).isNull(),
        "unknown_season": map_code_to_label("season", SEASONS).isNull(),
    }
    outcome = first_matching_label(faults, otherwise="ok")
    # Once written, the resent hours have a known size. While they are few, the join shuffles no reading.
    compared = hours.join(materialise(resent, "resent-hours"), READING_KEY, "left")
    return compared.select(*hours.columns, outcome.alias("outcome"))


def run_validation(hours: DataFrame, output_dir: str) -> DataFrame:
    """Write ``valid_readings``, ``quarantine`` and ``outcome_counts``, and return every reading's outcome."""
    judged = validate_readings(hours)
    is_ok = col("outcome") == "ok"
    valid, quarantined = write_tables(
        output_dir,
        valid_readings=judged.filter(is_ok).drop("outcome"),
        quarantine=judged.filter(~is_ok),
    )
    stored = valid.withColumn("outcome", lit("ok")).unionByName(quarantined)
    counts = stored.groupBy("scheme_id", "outcome").agg(count("*").alias("readings"))
    write_table(counts, output_dir, "outcome_counts")
    return stored.select("reading_id", "scheme_id", "outcome")
