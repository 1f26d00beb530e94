"""Write extracts for dashboards and downstream jobs, and reconcile them using control totals."""

import logging
import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from spokeslice.functions.columns import as_column
from spokeslice.operators.running import with_row_index
from spokeslice.runtime.concurrency import run_concurrently
from spokeslice.runtime.folders import Folder, join_path
from spokeslice.sources.csv_files import read_exact_csv, write_csv

_log = logging.getLogger(__name__)


class ControlTotalMismatchError(RuntimeError):
    """Raised when the control totals of a job's output differ from those of its input."""


def write_extract(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    index_by: str | None = None,
) -> DataFrame:
    """Write a table as Parquet or CSV and return a DataFrame that reads the written files.

    An existing extract at ``path`` is overwritten; any other content raises an error and is left untouched. If
    ``index_by`` names a unique integer id column, a consecutive ``row_index`` ordered by it is prepended.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"an extract is written as 'parquet' or 'csv', not {fmt!r}")
    Folder(df.sparkSession, path).require_only(
        f"{re.escape(partition_by[0])}=.*" if partition_by else "part-.*"
    )
    if index_by:
        df = with_row_index(df, [index_by])
    if fmt == "csv":
        write_csv(df, path, partition_by, mode="overwrite")
        written_df = read_exact_csv(df.sparkSession, path, df.schema)
    else:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _log.info("wrote %s", path)
    return (
        written_df.select(*map(as_column, df.columns)) if partition_by else written_df
    )


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write one job output to its own subfolder, leaving the rest of ``output_dir`` untouched."""
    return write_extract(df, join_path(output_dir, name))


def write_tables(output_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Write several independent outputs concurrently with ``write_table``."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        *[partial(write_table, df, output_dir, name) for name, df in tables.items()],
    )


def control_totals(df: DataFrame, **totals: Column) -> dict[str, object]:
    """Compute the named aggregates over the whole DataFrame and return them as a dict."""
    return (
        df.agg(*[total.alias(name) for name, total in totals.items()]).first().asDict()
    )


def require_equal_totals(
    label: str, expected: Mapping[str, object], actual: Mapping[str, object]
) -> None:
    if expected != actual:
        raise ControlTotalMismatchError(
            f"{label}: the source has {dict(expected)} but the output has {dict(actual)}"
        )
