"""Input tables and their declared schemas. Each is a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

import json
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from spokeslice.runtime.folders import Folder, join_path
from spokeslice.sources.files import (
    distribute_paths,
    resolve_file_system,
    iter_matching_paths,
)

CHECK_TABLES_SETTING = "spark.spokeslice.checkTables"

RAW_HOUR_SCHEMA = (
    "timestamp timestamp_ntz, cnt bigint, t1 double, t2 double, hum double, wind_speed double, "
    "weather_code double, is_holiday double, is_weekend double, season double"
)
LINE_SCHEMA = (
    "line_id bigint, order_id bigint, store_id bigint, customer_id bigint, order_ts timestamp_ntz, "
    "item_name string, category string, item_size string, quantity bigint, total_price decimal(18,2)"
)

SCHEMAS = {
    "bike_hours": f"reading_id bigint, scheme_id bigint, {RAW_HOUR_SCHEMA}",
    "bike_archives": "archive_id bigint, scheme_id bigint, file_name string, received_at timestamp_ntz, content binary",
    "bike_stations": "station_id bigint, scheme_id bigint, station_name string",
    "bike_docks": "station_id bigint, docks int",
    "bike_trips": (
        "trip_id bigint, rider_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "origin_id bigint, destination_id bigint, received_at timestamp_ntz"
    ),
    "pizza_lines": LINE_SCHEMA,
    "pizza_corrections": f"change_id bigint, changed_at timestamp_ntz, op string, {LINE_SCHEMA}",
    "pizza_export": (
        "export_row_id bigint, store_id bigint, order_id string, order_ts string, item_name string, "
        "category string, item_size string, quantity string, total_price string, note string"
    ),
    "pizza_menu": (
        "price_id bigint, item_name string, category string, item_size string, valid_from date, "
        "unit_price decimal(18,2)"
    ),
    "pizza_promos": "promo_id bigint, store_id bigint, starts_on date, ends_on date, discount_pct int",
    "diners": "customer_id bigint, joined_on date, signup_channel string, distance_km double, opted_in boolean",
    "diner_reviews": (
        "review_id bigint, customer_id bigint, store_id bigint, item_name string, posted_at timestamp_ntz, "
        "stars int, body string"
    ),
    "review_terms": "term string, weight int, aspect string, is_stop boolean",
}


class SchemaMismatchError(ValueError):
    """Raised when an input's columns or types do not match the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, validating its files only if ``CHECK_TABLES_SETTING`` is 'true'."""
    if spark.conf.get(CHECK_TABLES_SETTING, "false") == "true":
        return read_validated_parquet(spark, table_path(data_dir, name), name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame embedded in the query plan. Using Arrow avoids starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def _require_columns(
    actual: dict[str, str], schema: str, error_suffix: str = ""
) -> list[str]:
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{name}: expected {expected.get(name, 'no such column')}, found {actual.get(name, 'no such column')}"
        for name in {**expected, **actual}
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches) + error_suffix)
    return list(expected)


def require_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in schema order; fail if any is missing, unexpected or of the wrong type."""
    return df.select(*_require_columns(dict(df.dtypes), schema))


def _sample_distinct_file_schemas(
    spark: SparkSession, path: str
) -> list[tuple[str, dict[str, str]]]:
    """Return a sample file and its column types for up to two distinct schemas, since at most one can be correct."""
    uri = Folder(spark, path).uri

    def read_footers(
        path_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, _ = resolve_file_system(uri)
        for file in iter_matching_paths(fs, path_batches):
            with pq.ParquetFile(file, filesystem=fs) as parquet:
                fields = from_arrow_schema(
                    parquet.schema_arrow, prefer_timestamp_ntz=True
                )
            columns = json.dumps(
                {field.name: field.dataType.simpleString() for field in fields},
                sort_keys=True,
            )
            yield pa.record_batch({"columns": [columns], "file": [file]})

    footers_df = distribute_paths(spark, uri).mapInArrow(
        read_footers, "columns string, file string"
    )
    return [
        (file, json.loads(columns))
        for columns, file in footers_df.groupBy("columns").agg(F.min("file")).head(2)
    ]


def read_validated_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from any path, validating every file against the schema of the table ``name``.

    Spark infers a folder's schema from one file and reads columns missing from other files as null, so the executors
    read every file's footer to detect mismatches.
    """
    df = require_schema(spark.read.parquet(path), SCHEMAS[name])
    if Folder(spark, path).is_folder():
        for file, columns in _sample_distinct_file_schemas(spark, path):
            partition_columns = {
                column: dtype for column, dtype in df.dtypes if f"/{column}=" in file
            }
            _require_columns(
                {**partition_columns, **columns}, SCHEMAS[name], f" in {file}"
            )
    return df
