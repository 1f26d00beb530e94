"""Churn features and analysis. A customer has churned if they ordered before the horizon but not during it.

Features use only data from before the horizon starts; later order lines determine only the churn label.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    when,
)

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.numeric import (
    correlation,
    finite_or_null,
    safe_divide,
    sum_money,
)
from spokeslice.functions.wallclock import Period, date_of, midnight
from spokeslice.operators.profiling import aggregate_per_column
from spokeslice.operators.ranking import first_per_group, top_rows
from spokeslice.plans.reviews.sentiment import score_sentiment

ORDER_FEATURES = ("recency_days", "tenure_days", "orders", "spend")
ACCOUNT_FEATURES = ("signup_channel", "distance_km", "opted_in")
NUMERIC_FEATURES = (*ORDER_FEATURES, "distance_km", "opted_in")


def build_order_features(lines: DataFrame, horizon: Period) -> DataFrame:
    """Compute each customer's recency and tenure in days, distinct order count, spend and ``churned`` label."""
    is_before_cutoff = col("order_ts") < midnight(horizon.start)
    cutoff = lit(horizon.start)
    prior_order_date = when(is_before_cutoff, date_of("order_ts"))
    return (
        lines.filter(
            all_not_null("customer_id") & (col("order_ts") < midnight(horizon.end))
        )
        .groupBy("customer_id")
        .agg(
            datediff(cutoff, F.max(prior_order_date)).alias("recency_days"),
            datediff(cutoff, F.min(prior_order_date)).alias("tenure_days"),
            count_distinct(when(is_before_cutoff, col("order_id"))).alias("orders"),
            sum_money(when(is_before_cutoff, col("total_price"))).alias("spend"),
            bool_and(is_before_cutoff).alias("churned"),
        )
        .filter(all_not_null("recency_days"))
    )


def build_churn_features(
    lines: DataFrame, diners: DataFrame, horizon: Period
) -> DataFrame:
    """Join order features to account features. Account features are null for deleted accounts."""
    return (
        build_order_features(lines, horizon)
        .join(diners, "customer_id", "left")
        .select("customer_id", *ORDER_FEATURES, *ACCOUNT_FEATURES, "churned")
    )


def churn_factors(features: DataFrame) -> DataFrame:
    """Rank numeric features by absolute correlation with churn, ignoring each feature's null and non-finite values."""
    churned, agg_exprs = col("churned"), {}
    for name in NUMERIC_FEATURES:
        value = finite_or_null(col(name).cast("double"))
        agg_exprs[name] = [
            count(value).alias("customers"),
            avg(when(churned, value)).alias("mean_churned"),
            avg(when(~churned, value)).alias("mean_retained"),
            correlation(value, when(value.isNotNull(), churned.cast("double"))).alias(
                "correlation"
            ),
        ]
    factors = aggregate_per_column(features, agg_exprs).withColumnRenamed(
        "column_name", "feature"
    )
    return top_rows(
        factors, [desc(F.round(F.abs("correlation"), 9)), "feature"], len(agg_exprs)
    )


def compute_churn_by_review_polarity(
    lines: DataFrame, reviews: DataFrame, terms: DataFrame, horizon: Period
) -> DataFrame:
    """Compute churn rate by the polarity of each customer's latest review before the horizon ('none' if no review)."""
    prior_reviews = reviews.filter(
        all_not_null("customer_id") & (col("posted_at") < midnight(horizon.start))
    )
    latest_reviews = first_per_group(
        prior_reviews, ["customer_id"], [desc("posted_at"), desc("review_id")]
    )
    return (
        build_order_features(lines, horizon)
        .join(
            score_sentiment(latest_reviews, terms, keep=["customer_id"]),
            "customer_id",
            "left",
        )
        .groupBy(coalesce("polarity", lit("none")).alias("polarity"))
        .agg(count("*").alias("customers"), count_if("churned").alias("churned"))
        .withColumn("churn_rate", safe_divide("churned", "customers"))
    )
