"""Read CSV files from ZIP archives on the executors, without extracting them to disk.

Archives are not splittable, so parallelism is limited by the number of archives, and each must fit in a task's memory.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    get,
    inline,
    inline_outer,
    isnotnull,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StringType, StructType

from spokeslice.functions.columns import all_not_null, first_matching_label
from spokeslice.functions.parsing import csv_record_pattern, parse_record
from spokeslice.runtime.folders import Folder
from spokeslice.runtime.intermediates import materialise
from spokeslice.sources import unzip
from spokeslice.sources.extracts import write_extract
from spokeslice.sources.files import (
    distribute_paths,
    resolve_file_system,
    iter_matching_paths,
)

cloudpickle.register_pickle_by_value(unzip)

NULL_MARKERS = ("", "NA", "NaN")

# Spark's CSV parser fails outright on a line with more fields than this.
_MAX_CSV_COLUMNS = 20_480


class RejectedInputError(ValueError):
    """Raised when part of the input is rejected and no quarantine folder is configured."""


def _has_string_field(schema: StructType) -> bool:
    return any(isinstance(field.dataType, StringType) for field in schema)


def _parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Split each line into fields, reorder them by header position, and cast them to the schema's types."""
    cell_names = [f"cell_{position}" for position in range(len(schema))]
    cell_schema = ", ".join(f"{name} string" for name in [*cell_names, "malformed"])
    parsable_line = when(
        substring_index("line", ",", _MAX_CSV_COLUMNS) == col("line"), col("line")
    )
    csv_struct = from_csv(
        parsable_line,
        cell_schema,
        {"escape": '"', "columnNameOfCorruptRecord": "malformed"},
    )

    def get_cell_text(position: Column) -> Column:
        cell = get("cells", position)
        return when(~cell.isin(*NULL_MARKERS), cell)

    text_null_flags = transform("texts", lambda text: text.isNull())
    value_null_flags = array(*[col("values")[name].isNull() for name in schema.names])
    fault_conditions = {
        "wrong_field_count": col("line").isNotNull()
        & (col("split").isNull() | isnotnull("split.malformed")),
        "bad_value": value_null_flags != text_null_flags,
    }
    if _has_string_field(schema):
        fault_conditions["bad_quoting"] = ~col("line").rlike(
            rf"\A{csv_record_pattern(len(schema))}\z"
        )
    parsed_df = (
        lines.withColumn("split", csv_struct)
        .withColumn("cells", array(*[f"split.{name}" for name in cell_names]))
        .withColumn("texts", transform("positions", get_cell_text))
        .withColumn("values", parse_record("texts", schema))
        .withColumn("fault", first_matching_label(fault_conditions))
        .withColumn(
            "record",
            when(col("line").isNotNull() & col("fault").isNull(), col("values")),
        )
    )
    # The generator blocks predicate pushdown, so a later filter on these two columns does not repeat the parsing.
    return parsed_df.select(
        *lines.drop("positions").columns, inline(array(struct("record", "fault")))
    )


def _scan_zip_source(
    source_df: DataFrame,
    passthrough_schema: StructType,
    iter_archives: Callable[[Iterable[pa.RecordBatch]], Iterator[dict]],
    schema: str,
    member_glob: str,
) -> DataFrame:
    record_schema = StructType.fromDDL(schema)
    block_schema = StructType(
        [*passthrough_schema, *from_arrow_schema(unzip.UNPACKED_FIELDS)]
    )
    unpack_args = (
        to_arrow_schema(block_schema),
        record_schema.names,
        member_glob,
        _has_string_field(record_schema),
    )
    blocks_df = source_df.mapInArrow(
        lambda batches: unzip.unpack(iter_archives(batches), *unpack_args), block_schema
    )
    return _parse_lines(
        blocks_df.select("*", inline_outer("lines")).drop("lines"), record_schema
    )


def scan_archives(
    archives_df: DataFrame, schema: str, member_glob: str = "*.csv"
) -> DataFrame:
    """Scan every member of the ZIP files in the ``content`` column, passing the other columns through.

    ``status`` is 'unreadable' or 'empty' for a whole archive, and 'not_csv', 'wrong_header' or 'data' for a member.
    A data member is UTF-8 text whose header has exactly the schema's columns, in any order. It produces one row per
    non-empty ``line``, with ``place`` (the zero-based index among those lines), ``line_number``, and either the typed
    ``record`` or a ``fault``. An archive or member with no data lines produces one row in which these are null. If the
    schema has a string column, a correctly quoted multiline record counts as a single line.
    """

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        return (row for batch in batches for row in batch.to_pylist())

    return _scan_zip_source(
        archives_df, archives_df.drop("content").schema, iter_rows, schema, member_glob
    )


def scan_zip_files(
    spark: SparkSession, folder: str, schema: str, member_glob: str = "*.csv"
) -> DataFrame:
    """Recursively scan a folder's ZIP files like ``scan_archives``, adding ``path``. Only paths are shuffled."""
    uri = Folder(spark, folder).uri

    def read_archives(path_batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        fs, _ = resolve_file_system(uri)
        for path in iter_matching_paths(fs, path_batches, "*.zip"):
            with fs.open_input_file(path) as file:
                yield {"path": path, "content": file.read()}

    return _scan_zip_source(
        distribute_paths(spark, uri),
        StructType.fromDDL("path string"),
        read_archives,
        schema,
        member_glob,
    )


def materialise_scan(scan_df: DataFrame) -> DataFrame:
    """Materialise a scan so archives are unpacked and parsed only once, keeping raw text only for invalid lines."""
    return materialise(
        scan_df.withColumn("line", when(all_not_null("fault"), col("line"))),
        "scanned-archives",
    )


def get_rejects(scan_df: DataFrame) -> DataFrame:
    """Return unreadable archives, header mismatches and invalid lines. Ignore non-CSV members and empty archives."""
    reason = when(
        col("status").isin("unreadable", "wrong_header"), col("status")
    ).otherwise(col("fault"))
    return (
        scan_df.withColumn("reason", reason)
        .where(all_not_null("reason"))
        .drop("status", "place", "record", "fault")
    )


def read_zipped_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    member_glob: str = "*.csv",
    quarantine: str | None = None,
) -> DataFrame:
    """Read valid records from a folder of ZIP files. Rejects go to ``quarantine``, or raise an error if it is unset."""
    scan_df = materialise_scan(scan_zip_files(spark, path, schema, member_glob))
    if quarantine:
        write_extract(get_rejects(scan_df), quarantine)
    elif reject := get_rejects(scan_df).drop("line").first():
        raise RejectedInputError(
            f"give a quarantine folder to read past {reject.asDict()}"
        )
    return scan_df.where(all_not_null("record")).select("record.*")
