"""Prepare hourly readings for a dashboard: rename columns, scale humidity to a fraction, and map codes to labels."""

from pyspark.sql import DataFrame, SparkSession

from spokeslice.operators.columns import decode, rename_columns, scale_column
from spokeslice.plans.bikes.readings import SEASONS, WEATHER
from spokeslice.runtime.folders import join_path
from spokeslice.sources.extracts import write_extract
from spokeslice.sources.tables import read_validated_parquet

# Maps raw column names to the names the dashboard expects. The two flags and the season are not renamed.
DASHBOARD_NAMES = {
    "timestamp": "time",
    "cnt": "count",
    "t1": "temp_real_C",
    "t2": "temp_feels_like_C",
    "hum": "humidity_percent",
    "wind_speed": "wind_speed_kph",
    "weather_code": "weather",
}


def prepare_bike_hours(raw: DataFrame) -> DataFrame:
    """Rename, scale and decode columns, preserving all rows and any extra columns.

    ``humidity_percent`` ranges from 0 to 1, for the dashboard to format.
    """
    return (
        raw.transform(rename_columns, DASHBOARD_NAMES)
        .transform(scale_column, "humidity_percent", 100)
        .transform(decode, "weather", WEATHER)
        .transform(decode, "season", SEASONS)
    )


def run_hours_extract(
    spark: SparkSession, input_path: str, output_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Validate the raw table's schema, prepare it, and write it to ``extract`` with a contiguous index in file order."""
    prepared = prepare_bike_hours(
        read_validated_parquet(spark, input_path, "bike_hours")
    )
    return write_extract(
        prepared, join_path(output_dir, "extract"), fmt, index_by="reading_id"
    )
