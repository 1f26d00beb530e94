"""Read and write spreadsheet-compatible CSV: UTF-8, a header row, and doubled quotes inside quoted fields."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, from_csv, lit, when
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.streaming import DataStreamReader

from spokeslice.functions.columns import as_column
from spokeslice.functions.parsing import csv_record_pattern
from spokeslice.operators.profiling import aggregate_per_column
from spokeslice.sources.records import records_of_files

_DIALECT = {"header": "true", "escape": '"', "encoding": "UTF-8"}

# Spark applies a declared schema by position. Disabling ``enforceSchema`` makes it validate the header and fail on a
# mismatch instead of silently swapping columns.
_READ_OPTIONS = {**_DIALECT, "enforceSchema": "false"}

# Null is written as an empty field and an empty string as two quotes. The reader only distinguishes them when
# ``nullValue`` is non-empty, so use a sentinel that never appears in a file.
_EXACT_FIELDS = {"escape": '"', "nullValue": "\0no value\0"}
_EXACT_READ_OPTIONS = {
    **_READ_OPTIONS,
    **_EXACT_FIELDS,
    "multiLine": "true",
    "mode": "FAILFAST",
}

MALFORMED_TEXT_COLUMN = "malformed_text"
# Each delivered file is read by a single task, so replayed tables are split into files of at most this many records.
RECORDS_PER_DELIVERED_FILE = 100_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read a CSV file or folder. If no schema is given, infer it with one extra pass over all files.

    Timestamps are inferred as ``timestamp_ntz`` and integers as ``bigint``. Large files are split across tasks; pass
    ``multiLine=True`` if quoted fields contain line breaks, and ``nullValue="NA"`` if that marks a missing value.
    """
    options = {**_READ_OPTIONS, **options}
    if schema is None:
        inferred = spark.read.options(inferSchema=True, **options).csv(path).schema
        type_overrides = {
            TimestampType(): TimestampNTZType(),
            IntegerType(): LongType(),
        }
        schema = StructType(
            [
                StructField(f.name, type_overrides.get(f.dataType, f.dataType))
                for f in inferred
            ]
        )
    return spark.read.options(**options).schema(schema).csv(path)


def read_exact_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read ``write_csv`` output losslessly. Fail on a header mismatch or a malformed record."""
    return spark.read.options(**_EXACT_READ_OPTIONS).schema(schema).csv(path)


def read_external_csv(
    reader: DataFrameReader | DataStreamReader, path: str, schema: str
) -> DataFrame:
    """Read external CSV files losslessly, as a batch or a stream. Fail on a header mismatch.

    With Spark's built-in reader, one unclosed quote consumes the rest of the file. Instead, a task streams each file
    through ``merge_multiline_records``, and Spark parses the resulting records. Records with invalid quoting, the wrong
    number of fields or a value of the wrong type are kept, with their raw text in ``MALFORMED_TEXT_COLUMN``.
    """
    column_names = StructType.fromDDL(schema).names
    record = col("record")
    pattern = csv_record_pattern(len(column_names))
    options = {**_EXACT_FIELDS, "columnNameOfCorruptRecord": MALFORMED_TEXT_COLUMN}
    fields = from_csv(
        when(record.rlike(rf"\A{pattern}\z"), record),
        f"{schema}, {MALFORMED_TEXT_COLUMN} string",
        options,
    )
    malformed = when(
        col("fields").isNull() | col(f"fields.{MALFORMED_TEXT_COLUMN}").isNotNull(),
        record,
    )
    return (
        reader.load(path, "binaryFile", _FILE_SCHEMA)
        .select("_metadata.file_path")
        .mapInArrow(partial(records_of_files, names=column_names), "record string")
        # The generator ensures each record is parsed once, however many downstream expressions use its fields.
        .select(record, explode(array(fields)).alias("fields"))
        .select(
            *[col("fields")[name].alias(name) for name in column_names],
            malformed.alias(MALFORMED_TEXT_COLUMN),
        )
    )


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "error",
    **options: object,
) -> None:
    """Write CSV files, preserving surrounding whitespace, line breaks, empty strings and fractional seconds."""
    df.write.mode(mode).options(**{**_WRITE_OPTIONS, **options}).partitionBy(
        *partition_by
    ).csv(path)


def _get_type_name(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "integer"
    if isinstance(data_type, FractionalType):
        return "float"
    return (
        "timestamp"
        if isinstance(data_type, TimestampNTZType)
        else data_type.simpleString()
    )


def describe_inferred_schema(df: DataFrame) -> DataFrame:
    """Return each column's inferred type and summary statistics, for reconciling a load with its source."""
    aggregates = {}
    for position, field in enumerate(df.schema):
        column = as_column(field.name)
        numeric_value = (
            column if isinstance(field.dataType, NumericType) else lit(None)
        ).cast("double")
        aggregates[field.name] = [
            lit(position).alias("position"),
            when(count(column) == 0, "empty")
            .otherwise(_get_type_name(field.dataType))
            .alias("kind"),
            count(column).alias("non_missing"),
            F.min(numeric_value).alias("minimum"),
            F.max(numeric_value).alias("maximum"),
            F.sum(numeric_value).alias("total"),
        ]
    return aggregate_per_column(df, aggregates)
