"""Customer retention and value metrics. Uses all order lines with a customer ID and timestamp, including refunds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    map_from_entries,
    product,
    struct,
    unix_date,
    when,
)

from spokeslice.functions import measures
from spokeslice.functions.columns import all_not_null
from spokeslice.functions.numeric import MONEY, safe_divide, sum_money
from spokeslice.functions.wallclock import date_of, month_index, month_start
from spokeslice.operators.quantiles import nearest_rank, value_ranks
from spokeslice.runtime.intermediates import materialise


def _filter_attributed_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(all_not_null("customer_id", "order_ts"))


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each cohort, defined by month of first order."""
    customer_months = _filter_attributed_lines(lines).groupBy(
        "customer_id", month_start("order_ts").alias("month")
    )
    return (
        customer_months.agg(F.sum("total_price").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"), sum_money("revenue").alias("revenue")
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "revenue",
        )
    )


def compute_rfm_scores(lines: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 by quintile of recency, frequency and spend.

    A score is 1 plus the number of quintile thresholds the value strictly exceeds. This is equivalent to scoring by
    the share of customers with a strictly lower value, so twelve exact thresholds replace three global sorts.
    """
    totals = (
        _filter_attributed_lines(lines)
        .groupBy("customer_id")
        .agg(
            F.max(date_of("order_ts")).alias("last_order_date"),
            measures.total_orders(),
            sum_money("total_price").alias("spend"),
        )
    )
    customers = materialise(totals, "customer-totals")
    metrics = {
        "recency": unix_date("last_order_date"),
        "frequency": col("orders"),
        "spend": col("spend"),
    }
    metric_columns = [value.cast(MONEY).alias(name) for name, value in metrics.items()]
    quintiles = (
        value_ranks(
            customers.unpivot([], metric_columns, "trait", "value"), ["trait"], "value"
        )
        .groupBy("trait")
        .agg(array(*map(nearest_rank, (20, 40, 60, 80))).alias("cuts"))
        .agg(map_from_entries(collect_list(struct("trait", "cuts"))))
    )
    scores = {
        f"{name}_score": 1
        + sum((value > col("quintiles")[name][i]).cast("int") for i in range(4))
        for name, value in metrics.items()
    }
    return (
        customers.withColumn("quintiles", quintiles.scalar())
        .withColumns(scores)
        .drop("quintiles")
    )


def estimate_survival_curve(
    lines: DataFrame, diners: DataFrame, max_inactive_days: int = 180
) -> DataFrame:
    """Estimate the Kaplan-Meier customer survival curve for each sign-up channel.

    A customer is lost if inactive for more than ``max_inactive_days`` as of the last date in the data. All other
    customers are right-censored at that date and count as at risk until then.
    """
    order_date = date_of("order_ts")
    date_bounds = F.min(order_date).alias("first_date"), F.max(order_date).alias(
        "last_date"
    )
    activity_spans = materialise(
        _filter_attributed_lines(lines).groupBy("customer_id").agg(*date_bounds),
        "customer-spans",
    )
    is_lost = datediff("end_date", "last_date") > max_inactive_days
    duration = datediff(
        when(is_lost, col("last_date")).otherwise(col("end_date")), "first_date"
    )
    channel_window = Window.partitionBy("signup_channel")
    return (
        activity_spans.withColumn(
            "end_date", activity_spans.agg(F.max("last_date")).scalar()
        )
        .join(diners, "customer_id", "left")
        .groupBy("signup_channel", duration.alias("duration_days"))
        .agg(count("*").alias("customers"), count_if(is_lost).alias("lost"))
        .withColumn(
            "at_risk",
            F.sum("customers").over(channel_window.orderBy(desc("duration_days"))),
        )
        .filter(col("lost") > 0)
        .withColumn(
            "survival",
            product(1 - safe_divide("lost", "at_risk")).over(
                channel_window.orderBy("duration_days")
            ),
        )
        .select("signup_channel", "duration_days", "at_risk", "lost", "survival")
    )
