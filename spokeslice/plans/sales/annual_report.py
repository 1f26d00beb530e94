"""Annual sales report pipeline, from raw till exports to the dashboard table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokeslice.operators.timelines import filter_period
from spokeslice.plans.sales.cleaning import write_clean_lines
from spokeslice.plans.sales.kpis import sales_report
from spokeslice.sources.csv_files import read_external_csv
from spokeslice.sources.extracts import write_table
from spokeslice.sources.tables import SCHEMAS


def run_annual_report(
    spark: SparkSession, input_dir: str, output_dir: str, start: date
) -> DataFrame:
    """Clean the CSV exports in ``input_dir`` and report on the twelve months from ``start``.

    Writes ``clean_lines``, ``quarantine`` and ``report``, overwriting previous output. The report is written only
    if the clean and quarantined row counts add up to the input row count.
    """
    clean_lines, _ = write_clean_lines(
        read_external_csv(spark.read, input_dir, SCHEMAS["pizza_export"]), output_dir
    )
    return write_table(
        sales_report(filter_period(clean_lines, "order_ts", start)),
        output_dir,
        "report",
    )
