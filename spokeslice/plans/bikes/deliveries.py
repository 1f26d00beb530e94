"""Audit, extract and load the ZIP archives of hourly CSV files delivered by bike-share schemes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    desc,
    floor,
    format_string,
    nullif,
    regexp_extract,
    sha2,
    size,
    substring_index,
    when,
    zeroifnull,
)

from spokeslice.functions.columns import all_not_null
from spokeslice.operators.ranking import first_per_group
from spokeslice.operators.skew import join_summary
from spokeslice.plans.bikes.preparation import prepare_bike_hours
from spokeslice.plans.bikes.readings import READING_KEY
from spokeslice.runtime.concurrency import run_concurrently
from spokeslice.runtime.folders import join_path
from spokeslice.runtime.intermediates import materialise
from spokeslice.sources.archives import (
    get_rejects,
    scan_archives,
    scan_zip_files,
    materialise_scan,
)
from spokeslice.sources.extracts import write_extract, write_table
from spokeslice.sources.files import write_files
from spokeslice.sources.table_store import TableSpec, TableStore
from spokeslice.sources.tables import RAW_HOUR_SCHEMA

FILE_NAME_FORMAT = "scheme_%d_archive_%d.zip"
_FILE_NAME_PATTERN = r"(?i)^scheme_(-?[0-9]+)_archive_(-?[0-9]+)\.zip$"
_LINES_PER_INDEX_BLOCK = 1 << 12

LOADED_ARCHIVES = TableSpec(
    "loaded_archives",
    "archive_id bigint, scheme_id bigint, file_name string, received_at timestamp_ntz",
    partition_by="archive_id",
    key=("archive_id",),
)
REJECTS = TableSpec(
    "quarantine",
    "archive_id bigint, member_name string, line_number bigint, line string, reason string",
    partition_by="archive_id",
)
HOURS = TableSpec(
    "hours",
    f"scheme_id bigint, {RAW_HOUR_SCHEMA}, "
    "archive_id bigint, received_at timestamp_ntz, member_name string, line_number bigint",
    partition_by="timestamp",
    key=tuple(READING_KEY),
)


def write_archive_files(archives: DataFrame, output_dir: str) -> None:
    """Write each archive to ``output_dir`` as a ZIP file named after its scheme ID and archive ID."""
    write_files(
        archives, output_dir, format_string(FILE_NAME_FORMAT, "scheme_id", "archive_id")
    )


def _with_file_name_ids(scanned: DataFrame) -> DataFrame:
    """Parse ``scheme_id`` and ``archive_id`` from the file name. Both are null if it does not match the pattern."""
    file_name = substring_index("path", "/", -1)
    id_groups = enumerate(["scheme_id", "archive_id"], start=1)
    return scanned.withColumns(
        {
            name: regexp_extract(file_name, _FILE_NAME_PATTERN, group).try_cast(
                "bigint"
            )
            for group, name in id_groups
        }
    )


def index_accepted_records(scanned: DataFrame) -> DataFrame:
    """Return accepted records with ``row_index``, their position in the archive member excluding rejected lines.

    Only the positions of rejected lines are shuffled, grouped into blocks. They are materialised so that Spark has
    size statistics and can broadcast them when they are small enough.
    """
    member_keys = ["path", "member_name"]
    position = col("place")
    is_rejected = all_not_null("fault")
    lines = scanned.withColumn("block", floor(position / _LINES_PER_INDEX_BLOCK))
    prior_blocks = (
        Window.partitionBy(*member_keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rejects = (
        lines.filter(
            is_rejected | ((position > 0) & (position % _LINES_PER_INDEX_BLOCK == 0))
        )
        .groupBy(*member_keys, "block")
        .agg(collect_list(when(is_rejected, position)).alias("places"))
        .withColumn("brought_forward", F.sum(size("places")).over(prior_blocks))
        .filter((size("places") > 0) | (col("brought_forward") > 0))
    )
    prior_rejects_in_block = array_size(
        F.filter("places", lambda reject_position: reject_position < position)
    )
    return (
        lines.filter(all_not_null("record"))
        .join(materialise(rejects, "rejected-places"), [*member_keys, "block"], "left")
        .withColumn(
            "row_index",
            position
            - zeroifnull("brought_forward")
            - zeroifnull(prior_rejects_in_block),
        )
        .select(*member_keys, "row_index", "record")
    )


def run_archive_extract(
    spark: SparkSession, input_dir: str, output_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Build the dashboard ``extract`` from a directory of ZIP files, writing rejected input to ``quarantine``.

    All accepted records are kept, including duplicates. ``row_index`` numbers them from 0 in file order within each
    archive member.
    """
    scanned = materialise_scan(scan_zip_files(spark, input_dir, RAW_HOUR_SCHEMA))
    raw = _with_file_name_ids(index_accepted_records(scanned)).select(
        "archive_id", "member_name", "row_index", "scheme_id", "record.*"
    )
    extract, _ = run_concurrently(
        spark,
        partial(
            write_extract,
            prepare_bike_hours(raw),
            join_path(output_dir, "extract"),
            fmt,
        ),
        partial(
            write_table,
            _with_file_name_ids(get_rejects(scanned)),
            output_dir,
            "quarantine",
        ),
    )
    return extract


def audit_archives(archives: DataFrame) -> DataFrame:
    """Return the status and the accepted and rejected line counts of each archive member.

    An archive with no members to report gets a single row. For a duplicate delivery, ``repeat_of`` is the ID of the
    first byte-identical archive from the same scheme.
    """
    is_data = col("status") == "data"
    dedup_keys = ["scheme_id", "digest"]
    hashed = archives.select(
        "archive_id", "scheme_id", sha2("content", 256).alias("digest"), "content"
    )
    line_counts = (
        scan_archives(hashed, RAW_HOUR_SCHEMA)
        .groupBy("archive_id", "member_name", "status", "size_bytes", *dedup_keys)
        .agg(
            when(is_data, count("record")).alias("accepted_lines"),
            when(is_data, count("fault")).alias("rejected_lines"),
        )
    )
    members = materialise(line_counts, "members")
    originals = members.groupBy(*dedup_keys).agg(F.min("archive_id").alias("repeat_of"))
    duplicate_of = nullif(col("repeat_of"), col("archive_id"))
    return (
        join_summary(members, originals, dedup_keys)
        .withColumn("repeat_of", duplicate_of)
        .drop(*dedup_keys)
    )


def _latest_delivered_records(lines: DataFrame) -> DataFrame:
    latest_first = [
        desc(name)
        for name in ("received_at", "archive_id", "member_name", "line_number")
    ]
    return first_per_group(lines, READING_KEY, latest_first)


def _upsert_hours(store: TableStore, scanned: DataFrame) -> None:
    lines = scanned.select("*", "record.*").filter(all_not_null("timestamp"))
    store.upsert(
        HOURS, lines, _latest_delivered_records, store.partitions_of(lines, "timestamp")
    )


def load_delivery(store: TableStore, archives: DataFrame) -> None:
    """Atomically upsert records into the hourly table, skipping archives that are already loaded.

    Each stored record includes its lineage, so the most recently received record is kept regardless of load order.
    """
    with store.transaction():
        if store.has(LOADED_ARCHIVES):
            loaded = store.read(
                LOADED_ARCHIVES, store.partitions_of(archives, "archive_id")
            )
            archives = archives.join(loaded, "archive_id", "left_anti")
        scanned = materialise_scan(
            scan_archives(archives.drop("file_name"), RAW_HOUR_SCHEMA)
        )
        run_concurrently(
            store.spark,
            partial(_upsert_hours, store, scanned),
            partial(store.append, REJECTS, get_rejects(scanned)),
            partial(store.append, LOADED_ARCHIVES, archives),
        )


def current_hours(store: TableStore) -> DataFrame:
    """Return the current record for each scheme and timestamp, with its source archive ID."""
    hours = store.read(HOURS).drop("received_at", "member_name", "line_number")
    return hours.select(
        *READING_KEY, "archive_id", *hours.drop(*READING_KEY, "archive_id").columns
    )
