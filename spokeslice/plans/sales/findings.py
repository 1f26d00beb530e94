"""Key findings of the sales report and their year-over-year review."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from spokeslice.functions.numeric import MONEY
from spokeslice.functions.wallclock import midnight
from spokeslice.operators.ranking import first_per_group, top_per_group
from spokeslice.operators.timelines import coverage_gaps
from spokeslice.plans.sales.items import assign_abc_tiers
from spokeslice.plans.sales.kpis import sales_report
from spokeslice.runtime.folders import join_path
from spokeslice.runtime.intermediates import materialise
from spokeslice.sources.extracts import write_tables

REVIEW_SCHEMA = (
    f"period_start date, dimension string, measure string, side string, member string, amount {MONEY}, "
    f"previous_amount {MONEY}, previous_place int, previous_member string"
)

# Each entry is (dimension, measure, side, number of ranks to report).
FINDINGS = (
    ("item", "revenue", "most", 1),
    ("item", "revenue", "least", 1),
    ("item", "units", "most", 1),
    ("item", "units", "least", 1),
    ("item", "orders", "most", 1),
    ("item", "orders", "least", 1),
    ("weekday", "orders", "most", 2),
    ("month", "orders", "most", 2),
    ("category", "revenue", "most", 1),
    ("category", "orders", "most", 1),
    ("size", "revenue", "most", 1),
)

_FINDING_KEY = ["dimension", "measure", "side"]


def _build_finding_candidates(lines: DataFrame) -> DataFrame:
    """Compute each member's ``amount`` for all ``FINDINGS`` in a single scan, excluding null members."""
    finding_structs = [
        when(
            col("dimension") == dimension,
            struct(
                lit(measure).alias("measure"),
                lit(side).alias("side"),
                lit(top_k).alias("places"),
                col(measure).cast(MONEY).alias("amount"),
            ),
        )
        for dimension, measure, side, top_k in FINDINGS
    ]
    return (
        sales_report(lines, list(dict.fromkeys(finding[0] for finding in FINDINGS)))
        .select("dimension", "member", inline(array(*finding_structs)))
        .filter(col("member").isNotNull() & col("amount").isNotNull())
    )


def _rank_sort_key(amount_col: str = "amount", member_col: str = "member") -> Column:
    """Build a key that sorts by amount, descending for "most" and ascending for "least", with ties broken by name."""
    signed_amount = when(col("side") == "most", -col(amount_col)).otherwise(
        col(amount_col)
    )
    return struct(signed_amount.alias("amount"), col(member_col).alias("member"))


def compute_key_findings(lines: DataFrame) -> DataFrame:
    """Return the top-ranked members for each entry in ``FINDINGS``."""
    return (
        top_per_group(
            _build_finding_candidates(lines),
            _FINDING_KEY,
            [_rank_sort_key()],
            max(finding[3] for finding in FINDINGS),
        )
        .filter(col("place") <= col("places"))
        .select(*_FINDING_KEY, "place", "member", "amount")
    )


def compare_findings(lines: DataFrame, previous_lines: DataFrame) -> DataFrame:
    """Return each finding's top member, its amount and rank in ``previous_lines``, and the previous top member."""
    previous = materialise(
        _build_finding_candidates(previous_lines).select(
            *_FINDING_KEY, "member", "amount"
        ),
        "earlier-contenders",
    )
    candidate_sort_key = _rank_sort_key("rival_amount", "rival")
    previous_sort_key = _rank_sort_key("previous_amount")
    return (
        first_per_group(
            _build_finding_candidates(lines), _FINDING_KEY, [_rank_sort_key()]
        )
        .join(
            previous.withColumnRenamed("amount", "previous_amount"),
            [*_FINDING_KEY, "member"],
            "left",
        )
        .join(
            previous.toDF(*_FINDING_KEY, "rival", "rival_amount"), _FINDING_KEY, "left"
        )
        .groupBy(*_FINDING_KEY, "member", "amount", "previous_amount")
        .agg(
            when(
                isnotnull("previous_amount"),
                count_if(candidate_sort_key <= previous_sort_key),
            )
            .cast("int")
            .alias("previous_place"),
            min_by("rival", candidate_sort_key).alias("previous_member"),
        )
    )


def run_yearly_review(
    lines: DataFrame, menu: DataFrame, start: date, output_dir: str
) -> DataFrame:
    """Compare the twelve months from ``start`` with the previous twelve, and return the written findings.

    Writes ``findings``, ``menu_tiers`` and ``coverage_gaps`` to a subfolder named after the start date, so a rerun
    overwrites only its own period and preserves the other reviews.
    """
    previous_start, period_start, period_end = (
        add_months(lit(start), months) for months in (-12, 0, 12)
    )
    previous_lines, current_lines = (
        lines.filter(
            (col("order_ts") >= midnight(since)) & (col("order_ts") < midnight(until))
        )
        for since, until in ((previous_start, period_start), (period_start, period_end))
    )
    findings, _, _ = write_tables(
        join_path(output_dir, start.isoformat()),
        findings=compare_findings(current_lines, previous_lines).select(
            period_start.alias("period_start"), "*"
        ),
        menu_tiers=assign_abc_tiers(current_lines, menu),
        coverage_gaps=coverage_gaps(
            lines, "order_ts", period_start, period_end, by=["store_id"]
        ),
    )
    return findings
