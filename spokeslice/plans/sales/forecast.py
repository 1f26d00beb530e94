"""Daily order forecasts per store.

The model multiplies a per-store level by a chain-wide weekday seasonality, as a single store's data is too noisy to
estimate its own seasonality. The level is an exponentially weighted mean, so it adapts to openings and closures.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    element_at,
    explode,
    floor,
    lit,
    sequence,
    sqrt,
    when,
)

from spokeslice.functions.numeric import safe_divide
from spokeslice.functions.wallclock import date_of, iso_weekday, midnight
from spokeslice.operators.distinct import count_distinct_ids
from spokeslice.runtime.intermediates import materialise
from spokeslice.sources.extracts import write_table


def count_daily_orders(lines: DataFrame, before: date) -> DataFrame:
    """Count distinct ``orders`` per store and day. Days without orders are omitted."""
    dated_lines = lines.filter(col("order_ts") < midnight(before)).withColumn(
        "order_date", date_of("order_ts")
    )
    return count_distinct_ids(
        dated_lines, ["store_id", "order_date"], "order_id", "orders"
    )


def _sum_weighted_pattern(start: date, decay: float) -> Column:
    """Sum the decay-weighted ``pattern`` over ``days_open``, zero-order days included, as a geometric sum per weekday."""
    total = lit(0.0)
    for age in range(1, 8):
        weeks = floor((col("days_open") - age) / 7) + 1
        weekday_factor = element_at(
            "pattern", (start - timedelta(days=age)).isoweekday()
        )
        total += (
            weekday_factor * decay**age * (1 - F.pow(decay**7, weeks)) / (1 - decay**7)
        )
    return total


def forecast_orders(
    daily_orders: DataFrame, start: date, days: int = 28, half_life_days: float = 28.0
) -> DataFrame:
    """Forecast each store's orders for ``days`` days from ``start``, using its daily orders before ``start``."""
    history = daily_orders.filter(col("order_date") < start).withColumn(
        "weekday", iso_weekday("order_date")
    )
    # Add-one smoothing keeps the weekday factors positive when the history is shorter than a week.
    weekday_orders = [
        F.sum(when(col("weekday") == day, col("orders")).otherwise(0)) + 1
        for day in range(1, 8)
    ]
    weekday_pattern = history.agg(array(*weekday_orders)).scalar()
    weekday_factor = element_at(col("pattern"), iso_weekday("order_date"))

    decay = 0.5 ** (1 / half_life_days)
    age = datediff(lit(start), "order_date")
    levels = (
        history.groupBy("store_id")
        .agg(
            F.sum(F.pow(decay, age) * col("orders")).alias("weighted_orders"),
            F.max(age).alias("days_open"),
        )
        .withColumn("pattern", weekday_pattern)
        .withColumn(
            "level", safe_divide("weighted_orders", _sum_weighted_pattern(start, decay))
        )
    )
    horizon = sequence(lit(start), lit(start + timedelta(days=days - 1)))
    return levels.withColumn("order_date", explode(horizon)).select(
        "store_id",
        "order_date",
        F.round(col("level") * weekday_factor, 6).alias("forecast_orders"),
    )


def compute_forecast_errors(
    forecast: DataFrame, daily_orders: DataFrame, start: date
) -> DataFrame:
    """Compute the RMSE of the forecast and of a seasonal naive baseline that repeats the last week of history."""
    last_week = daily_orders.filter(
        col("order_date").between(start - timedelta(days=7), start - timedelta(days=1))
    ).select(
        "store_id",
        iso_weekday("order_date").alias("weekday"),
        col("orders").alias("baseline_orders"),
    )
    with_weekday = forecast.withColumn("weekday", iso_weekday("order_date"))
    with_baseline = with_weekday.join(last_week, ["store_id", "weekday"], "left")
    predictions = {
        "model_rmse": col("forecast_orders"),
        "baseline_rmse": coalesce("baseline_orders", lit(0)),
    }
    return with_baseline.agg(
        count("*").alias("store_days"),
        *[
            sqrt(avg(F.pow(prediction - col("actual_orders"), 2))).alias(name)
            for name, prediction in predictions.items()
        ],
    )


def run_forecast(
    lines: DataFrame, output_dir: str, start: date, days: int = 28
) -> DataFrame:
    """Write the ``forecast`` table, including actual orders where known, and its ``errors`` table."""
    daily_orders = materialise(
        count_daily_orders(lines, start + timedelta(days=days)), "daily-orders"
    )
    with_actuals = (
        forecast_orders(daily_orders, start, days)
        .join(daily_orders, ["store_id", "order_date"], "left")
        .select(
            "store_id",
            "order_date",
            coalesce("orders", lit(0)).alias("actual_orders"),
            "forecast_orders",
        )
    )
    forecast = write_table(with_actuals, output_dir, "forecast")
    write_table(
        compute_forecast_errors(forecast, daily_orders, start), output_dir, "errors"
    )
    return forecast
