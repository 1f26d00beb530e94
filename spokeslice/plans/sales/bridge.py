"""Price-volume-mix analysis of each store's revenue between two periods. All amounts are computed in whole cents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, try_mod, when, zeroifnull

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.numeric import MONEY, sum_or_zero
from spokeslice.functions.wallclock import Period
from spokeslice.plans.sales.pricing import ARTICLE_KEY

_CENTS_TYPE = "decimal(38,0)"


def _scale_cents(cents: Column, units_after: Column, units_before: Column) -> Column:
    """Scale by the ratio of units, rounding half away from zero. Avoids the double rounding of decimal division."""
    numerator = 2 * F.abs(cents) * units_after + units_before
    divisor = 2 * units_before.cast(_CENTS_TYPE)
    rounded = try_divide(numerator - try_mod(numerator, divisor), divisor).cast(
        _CENTS_TYPE
    )
    return when(cents < 0, -rounded).otherwise(rounded)


def build_revenue_bridge(lines: DataFrame, before: Period, after: Period) -> DataFrame:
    """Decompose each store's change in revenue from priced purchases into four effects that sum to it exactly.

    For articles sold in both periods, ``volume_effect`` is the change in units at the old mean price,
    ``mix_effect`` is the shift between articles at their old prices, and ``price_effect`` is due to price changes.
    ``range_effect`` is revenue from new articles minus the prior revenue of discontinued ones.
    """
    period_aggs = []
    for name, period in (("before", before), ("after", after)):
        revenue, units = (
            F.sum(when(period.contains("order_ts"), col(c)))
            for c in ("total_price", "quantity")
        )
        period_aggs += [
            (100 * revenue).cast(_CENTS_TYPE).alias(f"cents_{name}"),
            units.alias(f"units_{name}"),
        ]
    purchases = lines.filter(all_not_null("total_price") & (col("quantity") > 0))
    by_article = purchases.filter(
        before.contains("order_ts") | after.contains("order_ts")
    ).groupBy("store_id", *ARTICLE_KEY)

    old_cents, new_cents, old_units, new_units = (
        sum_or_zero(when(all_not_null("units_before", "units_after"), col(name)))
        for name in ("cents_before", "cents_after", "units_before", "units_after")
    )
    cents_at_old_mean = zeroifnull(_scale_cents(old_cents, new_units, old_units))
    cents_at_old_prices = sum_or_zero(
        _scale_cents(col("cents_before"), col("units_after"), col("units_before"))
    )
    total_before = sum_or_zero("cents_before")
    total_after = sum_or_zero("cents_after")
    amounts = {
        "revenue_before": total_before,
        "revenue_after": total_after,
        "volume_effect": cents_at_old_mean - old_cents,
        "mix_effect": cents_at_old_prices - cents_at_old_mean,
        "price_effect": new_cents - cents_at_old_prices,
        "range_effect": (total_after - new_cents) - (total_before - old_cents),
    }
    money_aggs = [
        (cents / 100).cast(MONEY).alias(name) for name, cents in amounts.items()
    ]
    return by_article.agg(*period_aggs).groupBy("store_id").agg(*money_aggs)
