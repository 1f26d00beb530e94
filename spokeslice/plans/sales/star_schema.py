"""Star schema for the sales dashboard: order line facts, a date dimension and an SCD Type 2 article dimension."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    lit,
    month,
    struct,
    unix_date,
    when,
    xxhash64,
)

from spokeslice.functions import measures
from spokeslice.functions.wallclock import (
    date_of,
    iso_weekday,
    month_name,
    weekday_name,
)
from spokeslice.operators.running import with_row_index
from spokeslice.plans.sales.pricing import ARTICLE_KEY, build_price_history
from spokeslice.runtime.concurrency import run_concurrently
from spokeslice.runtime.intermediates import materialise
from spokeslice.sources.extracts import (
    control_totals,
    require_equal_totals,
    write_table,
    write_tables,
)

# Sentinel for null dates. All other date keys are days since the Unix epoch.
UNKNOWN_DATE_KEY = -(2**31)

_ID_COLUMNS = ["line_id", "order_id", "store_id", "customer_id"]
_MEASURE_COLUMNS = ["quantity", "total_price"]
_ARTICLE_VERSION_KEY = [*ARTICLE_KEY, "valid_from"]


def _date_key(time_col: str) -> Column:
    return coalesce(unix_date(date_of(time_col)), lit(UNKNOWN_DATE_KEY)).alias(
        "date_key"
    )


def _resolve_article_versions(
    keyed_lines: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Map each distinct ``sale`` to the article version valid on its date. Placeholders have a null ``valid_from``."""
    order_date = col("sale.order_date")
    join_conditions = [col(f"sale.{name}") == col(name) for name in ARTICLE_KEY]
    join_conditions.append(
        order_date.between(col("valid_from"), coalesce("valid_until", order_date))
    )
    version_key = struct("sale.item_name", "sale.item_size", "valid_from")
    return (
        keyed_lines.select("sale")
        .distinct()
        .join(price_history, join_conditions, "left")
        .select("sale", version_key.alias("member"))
    )


def _build_date_dimension(sales: DataFrame) -> DataFrame:
    first_day, last_day = sales.agg(
        *[agg_func(unix_date("sale.order_date")) for agg_func in (F.min, F.max)]
    ).first()
    first_day, last_day = (0, -1) if first_day is None else (first_day, last_day)
    # The range starts one day early; that extra row becomes the unknown date member.
    order_date = when(
        col("id") >= first_day, date_from_unix_date(col("id").cast("int"))
    ).alias("order_date")
    return (
        sales.sparkSession.range(first_day - 1, last_day + 1, numPartitions=1)
        .select(order_date)
        .select(
            _date_key("order_date"),
            "order_date",
            weekday_name(iso_weekday("order_date")).alias("weekday_name"),
            month_name(month("order_date")).alias("month_name"),
        )
    )


def _compute_control_totals(lines: DataFrame) -> dict[str, object]:
    # The ID checksum detects a duplicated line even if a dropped line offsets it in every other total.
    id_checksum = F.sum(xxhash64("line_id").cast("decimal(20,0)"))
    return control_totals(
        lines,
        lines=count("*"),
        ids=id_checksum,
        units=measures.total_units(),
        revenue=measures.total_revenue(),
    )


def run_star_schema(lines: DataFrame, menu: DataFrame, output_dir: str) -> DataFrame:
    """Write ``articles``, ``calendar`` and ``facts``, and return the stored facts joined to both dimensions.

    Each article has one dimension row per price version, sold or not, plus a placeholder for any lines with no
    effective price or no timestamp. Surrogate keys follow the sort order of the versions, so they are deterministic.
    The job fails unless every line appears exactly once after joining to both dimensions.
    """
    price_history = build_price_history(menu).select(
        *ARTICLE_KEY,
        col("category").alias("menu_category"),
        col("unit_price").alias("list_price"),
        "valid_from",
        (col("valid_until") - 1).alias("valid_until"),
    )
    # Struct join keys make the joins null-safe on name, size and date.
    keyed_lines = lines.withColumn(
        "sale", struct(*ARTICLE_KEY, date_of("order_ts").alias("order_date"))
    )
    resolved_versions = materialise(
        _resolve_article_versions(keyed_lines, price_history), "members-by-day"
    )
    placeholders = (
        resolved_versions.select("member.*")
        .filter(col("valid_from").isNull())
        .distinct()
    )
    articles = with_row_index(
        price_history.unionByName(placeholders, allowMissingColumns=True),
        _ARTICLE_VERSION_KEY,
        "article_key",
    )
    articles, calendar = write_tables(
        output_dir, articles=articles, calendar=_build_date_dimension(resolved_versions)
    )

    key_lookup = resolved_versions.join(
        articles.select(struct(*_ARTICLE_VERSION_KEY).alias("member"), "article_key"),
        "member",
    )
    facts = keyed_lines.join(key_lookup, "sale").select(
        *_ID_COLUMNS, _date_key("order_ts"), "article_key", *_MEASURE_COLUMNS
    )
    joined = (
        write_table(facts, output_dir, "facts")
        .join(calendar, "date_key")
        .join(articles, "article_key")
    )
    require_equal_totals(
        "sales facts",
        *run_concurrently(
            lines.sparkSession,
            partial(_compute_control_totals, lines),
            partial(_compute_control_totals, joined),
        ),
    )
    return joined.select(
        *_ID_COLUMNS, *calendar.columns[1:], *articles.columns, *_MEASURE_COLUMNS
    )
