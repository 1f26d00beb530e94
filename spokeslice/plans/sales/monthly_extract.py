"""CSV export of order lines, partitioned by month, for spreadsheets and dashboard tools."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spokeslice.functions.wallclock import Period, month_start
from spokeslice.runtime.concurrency import run_concurrently
from spokeslice.runtime.folders import Folder, join_path
from spokeslice.sources.csv_files import read_exact_csv, write_csv
from spokeslice.sources.extracts import require_equal_totals


def _collect_monthly_totals(lines: DataFrame) -> dict[str, tuple]:
    totals = lines.groupBy("month_start").agg(count("*"), F.sum("total_price"))
    return {
        str(month): (row_count, revenue)
        for month, row_count, revenue in totals.collect()
    }


def _list_month_starts(period: Period) -> list[date]:
    return [
        period.start,
        *[Period(period.start, months).end for months in range(1, period.months)],
    ]


def export_months(
    lines: DataFrame, output_dir: str, start: date, months: int = 12
) -> DataFrame:
    """Export the order lines of whole calendar months and return them read back losslessly from the output.

    Only those months' partitions are overwritten, so a single month can be re-exported. Fails unless every
    month's row count and revenue match the source.
    """
    if start.day != 1:
        raise ValueError(
            f"monthly folders must start on the first of a month, not on {start}"
        )
    spark = lines.sparkSession
    period = Period(start, months)
    source = lines.filter(period.contains("order_ts")).withColumn(
        "month_start", month_start("order_ts")
    )
    # Each task writes one file per month in its input, so no shuffle is needed.
    write_partitions = partial(
        write_csv,
        source,
        output_dir,
        ["month_start"],
        "overwrite",
        partitionOverwriteMode="dynamic",
    )
    source_totals, _ = run_concurrently(
        spark, partial(_collect_monthly_totals, source), write_partitions
    )

    existing_partitions = Folder(spark, output_dir).names()
    for month in _list_month_starts(period):
        # Dynamic partition overwrite skips months that no longer have rows, so clear their stale files explicitly.
        if (
            str(month) not in source_totals
            and f"month_start={month}" in existing_partitions
        ):
            write_csv(
                lines.limit(0),
                join_path(output_dir, f"month_start={month}"),
                mode="overwrite",
            )

    in_period = (col("month_start") >= period.start) & (col("month_start") < period.end)
    extract = read_exact_csv(spark, output_dir, source.schema).filter(in_period)
    require_equal_totals(
        "monthly extract", source_totals, _collect_monthly_totals(extract)
    )
    return extract
