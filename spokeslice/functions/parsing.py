"""Strict parsing of string fields. Malformed values become null instead of raising an error.

Spark's casts alone are too lenient for validation: they accept ``2024-06-01`` as a timestamp and round ``12.505`` to cents.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, get, lit, nullif, struct, trim, when
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from spokeslice.functions.columns import ColumnOrName, as_column

TIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# Matches a fully quoted field (inner quotes doubled), a field that does not start with a quote, or an empty field.
CSV_FIELD_PATTERN = r"""(?>"(?:[^"]++|"")*+"|[^",\r\n][^,\r\n]*+|)"""


def csv_record_pattern(num_fields: int) -> str:
    """Build a regex for a well-formed CSV record with ``num_fields`` fields. It runs in linear time (no backtracking)."""
    return f"{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{num_fields - 1}}}"


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def cast_if_matches(
    text: ColumnOrName, pattern: str, data_type: DataType | str
) -> Column:
    """Cast text that fully matches ``pattern``; otherwise return null."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_time(text: ColumnOrName) -> Column:
    """Parse a valid wall-clock timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return cast_if_matches(text, TIME_PATTERN, "timestamp_ntz")


def _pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, TimestampNTZType):
        return TIME_PATTERN
    if isinstance(data_type, IntegralType):
        return INTEGER_PATTERN
    return NUMBER_PATTERN if isinstance(data_type, FractionalType) else r"[^\n]*"


def parse_record(raw_fields: ColumnOrName, schema: StructType) -> Column:
    """Parse an array of strings into a struct, or return null if any non-missing field is malformed for its type.

    A well-formed but invalid value, such as 30 February, becomes a null field in the struct.
    """
    non_string_types = {
        i: field.dataType
        for i, field in enumerate(schema)
        if field.dataType != StringType()
    }
    pattern = r"\n".join(
        f"(?:{_pattern_for_type(data_type)})?"
        for data_type in non_string_types.values()
    )
    to_validate = (
        raw_fields
        if len(non_string_types) == len(schema)
        else F.filter(raw_fields, lambda _, i: i.isin(*non_string_types))
    )
    values = [
        get(raw_fields, i).try_cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    return when(
        array_join(to_validate, "\n", "").rlike(rf"\A{pattern}\z"), struct(*values)
    )
