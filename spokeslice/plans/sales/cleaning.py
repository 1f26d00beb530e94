"""Parse and validate text exports from legacy tills into typed order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, struct

from spokeslice.functions.columns import first_matching_label
from spokeslice.functions.parsing import cast_if_matches, parse_time, trim_to_null
from spokeslice.runtime.concurrency import run_concurrently
from spokeslice.runtime.intermediates import materialise
from spokeslice.sources.csv_files import MALFORMED_TEXT_COLUMN
from spokeslice.sources.extracts import require_equal_totals, write_tables

ORDER_ID_PATTERN = r"[0-9]{1,18}"
QUANTITY_PATTERN = r"[0-9]{1,9}"
PRICE_PATTERN = r"[0-9]{1,16}(\.[0-9]{1,2})?"

# A row is rejected for the first of these fields that is missing or invalid.
REJECT_REASONS = {
    "order_id": "bad_order_id",
    "order_ts": "bad_timestamp",
    "quantity": "bad_quantity",
    "total_price": "bad_price",
}


def _parse_fields() -> dict[str, Column]:
    return {
        "order_id": cast_if_matches(
            trim_to_null("order_id"), ORDER_ID_PATTERN, "bigint"
        ),
        "order_ts": parse_time(trim_to_null("order_ts")),
        "item_name": trim_to_null("item_name"),
        "category": trim_to_null("category"),
        "item_size": trim_to_null("item_size"),
        "quantity": nullif(
            cast_if_matches(trim_to_null("quantity"), QUANTITY_PATTERN, "bigint"),
            lit(0),
        ),
        "total_price": cast_if_matches(
            trim_to_null("total_price"), PRICE_PATTERN, "decimal(18,2)"
        ),
    }


def validate_rows(export: DataFrame) -> DataFrame:
    """Add a ``typed`` struct of parsed fields to each raw row, and a ``reject_reason`` if the row is invalid."""
    typed = struct(*[value.alias(name) for name, value in _parse_fields().items()])
    reject_conditions = {
        reason: col("typed")[name].isNull() for name, reason in REJECT_REASONS.items()
    }
    if MALFORMED_TEXT_COLUMN in export.columns:
        reject_conditions = {
            "malformed_record": col(MALFORMED_TEXT_COLUMN).isNotNull(),
            **reject_conditions,
        }
    return export.withColumn("typed", typed).withColumn(
        "reject_reason", first_matching_label(reject_conditions)
    )


def clean_sales(export: DataFrame) -> DataFrame:
    """Return one typed row per raw row, with invalid fields set to null. Duplicates are kept as they may be genuine."""
    return validate_rows(export).select(
        "export_row_id", "store_id", "typed.*", "reject_reason"
    )


def accepted_lines(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with typed columns."""
    return validated.filter(col("reject_reason").isNull()).select(
        "export_row_id", "store_id", "typed.*"
    )


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return rejected rows with their raw values, so they can be fixed and reprocessed."""
    return validated.filter(col("reject_reason").isNotNull()).drop("typed")


def write_clean_lines(export: DataFrame, output_dir: str) -> list[DataFrame]:
    """Read and validate the export once, write ``clean_lines`` and ``quarantine``, and return both as read back.

    Fails if their combined row count differs from the export's.
    """
    validated = materialise(validate_rows(export), "judged-rows")
    outputs = write_tables(
        output_dir,
        clean_lines=accepted_lines(validated),
        quarantine=get_rejected_rows(validated),
    )
    input_count, *output_counts = run_concurrently(
        export.sparkSession, validated.count, *[output.count for output in outputs]
    )
    require_equal_totals(
        "till exports", {"rows": input_count}, {"rows": sum(output_counts)}
    )
    return outputs
