"""A model of hourly ride demand.

Predicted rides are a baseline mean per scheme, day type and hour, multiplied by a weather and season effect that a
Poisson regression learns across all schemes. The baselines are stored in a lookup table, so the regression does not
grow with the number of schemes. Nor does it grow with the number of readings: hours with the same conditions can be
summed without changing a Poisson fit, so it trains on one pre-aggregated row per combination of conditions.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    greatest,
    hour,
    least,
    lit,
    log,
    rint,
    struct,
    when,
)

from spokeslice.functions.numeric import finite_or_null
from spokeslice.functions.wallclock import date_of, is_weekend
from spokeslice.plans.bikes.readings import (
    READING_KEY,
    SEASONS,
    WEATHER,
    get_readings_with_valid_count,
    is_flag_set,
)
from spokeslice.runtime.folders import join_path
from spokeslice.runtime.intermediates import cached, materialise
from spokeslice.runtime.models import save_model
from spokeslice.sources.extracts import write_table

# (lower bound, typical value, upper bound, rounding step) for each weather measure. Missing values are imputed with
# the typical value.
MEASURE_RANGES = {
    "t1": (-30, 12, 45, 1),
    "hum": (0, 70, 100, 10),
    "wind_speed": (0, 15, 100, 4),
}

_SLOT_KEYS = ["scheme_id", "day_off", "hour_of_day"]
_MIN_BASELINE_RIDES = 0.01


class OutlierLimits(NamedTuple):
    """Limits on the influence of outliers. No readings are dropped; use the same limits to fit and to predict.

    Weather measures are clipped to their ``measure_ranges``. Each hour's weight is capped at that of an hour with a
    baseline of ``full_weight_rides``.
    """

    measure_ranges: Mapping[str, tuple[int, int, int, int]] = MEASURE_RANGES
    full_weight_rides: int = 1000


def _clip_and_round(
    measure: str, lower: int, typical: int, upper: int, step: int
) -> Column:
    value = coalesce(finite_or_null(measure), lit(typical))
    return rint(least(greatest(value, lit(lower)), lit(upper)) / step) * step


def _binned_conditions(limits: OutlierLimits) -> dict[str, Column]:
    """Return expressions that bin weather and season into a bounded number of combinations."""
    labels = {"weather_code": WEATHER, "season": SEASONS}
    codes = {
        name: when(col(name).isin(*valid_codes), col(name))
        for name, valid_codes in labels.items()
    }
    return {
        **{
            name: _clip_and_round(name, *bounds)
            for name, bounds in limits.measure_ranges.items()
        },
        **codes,
    }


def _feature_vector(limits: OutlierLimits) -> Column:
    ranges = limits.measure_ranges.items()
    scaled = {
        name: (col(name) - typical) / (upper - lower)
        for name, (lower, typical, upper, _) in ranges
    }
    weather_one_hot = [col("weather_code").eqNullSafe(code) for code in WEATHER]
    season_one_hot = [col("season").eqNullSafe(code) for code in SEASONS]
    features = [
        *scaled.values(),
        F.pow(scaled["t1"], 2),
        *weather_one_hot,
        *season_one_hot,
    ]
    return array_to_vector(array(*[feature.cast("double") for feature in features]))


def _with_slot_keys(readings: DataFrame) -> DataFrame:
    day_off = is_weekend("timestamp") | is_flag_set("is_holiday")
    return readings.withColumns({"day_off": day_off, "hour_of_day": hour("timestamp")})


def _build_model_inputs(
    readings: DataFrame, baselines: DataFrame, limits: OutlierLimits
) -> DataFrame:
    """Add baselines and bin conditions. Unseen slots use the scheme mean, and unseen schemes use the global mean."""
    scheme_means = baselines.groupBy("scheme_id").agg(
        avg("usual_rides").alias("scheme_rides")
    )
    expected = coalesce(
        "usual_rides", "scheme_rides", baselines.agg(avg("usual_rides")).scalar()
    )
    return (
        _with_slot_keys(readings)
        .join(baselines, _SLOT_KEYS, "left")
        .join(scheme_means, "scheme_id", "left")
        .withColumns(
            {
                "expected": greatest(expected, lit(_MIN_BASELINE_RIDES)),
                **_binned_conditions(limits),
            }
        )
    )


def _with_features_and_offset(inputs: DataFrame, limits: OutlierLimits) -> DataFrame:
    return inputs.withColumns(
        {"offset": log("expected"), "features": _feature_vector(limits)}
    )


def fit_demand_model(
    training: DataFrame, model_dir: str, limits: OutlierLimits = OutlierLimits()
) -> None:
    """Fit on readings with a valid count, and save the ``usual_rides`` table and the ``conditions`` regression."""
    baselines = (
        _with_slot_keys(training)
        .groupBy(*_SLOT_KEYS)
        .agg(avg("cnt").alias("usual_rides"))
    )
    inputs = _build_model_inputs(
        training, write_table(baselines, model_dir, "usual_rides"), limits
    )
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="cnt",
        offsetCol="offset",
        regParam=1e-6,
        tol=1e-4,
        maxIter=10,
    )
    weight = least(lit(1), limits.full_weight_rides / col("expected"))
    totals = inputs.groupBy(*_binned_conditions(limits)).agg(
        *[F.sum(weight * col(c)).alias(c) for c in ("cnt", "expected")]
    )
    with cached(
        _with_features_and_offset(materialise(totals, "rides-by-conditions"), limits)
    ) as examples:
        save_model(
            training.sparkSession,
            regression.fit(examples),
            join_path(model_dir, "conditions"),
        )


def predict_demand(
    readings: DataFrame, model_dir: str, limits: OutlierLimits = OutlierLimits()
) -> DataFrame:
    """Add ``predicted_rides`` using a saved model. Requires the scheme, timestamp, flag and weather columns."""
    baselines = readings.sparkSession.read.parquet(join_path(model_dir, "usual_rides"))
    model = GeneralizedLinearRegressionModel.load(join_path(model_dir, "conditions"))
    inputs = _build_model_inputs(
        readings.withColumn("given", struct("*")), baselines, limits
    )
    scored = model.transform(_with_features_and_offset(inputs, limits))
    return scored.select("given.*", F.round("prediction", 3).alias("predicted_rides"))


def evaluate_demand_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the holdout mean absolute error of the model and of a baseline, the training mean per scheme and hour."""
    hourly = predictions.withColumn("hour_of_day", hour("timestamp"))
    join_keys = ["scheme_id", "hour_of_day"]
    training = hourly.filter(~col("held_out"))
    return (
        hourly.filter("held_out")
        .join(
            training.groupBy(*join_keys).agg(avg("rides").alias("slot_mean")),
            join_keys,
            "left",
        )
        .withColumn(
            "baseline_rides", coalesce("slot_mean", training.agg(avg("rides")).scalar())
        )
        .agg(
            count("*").alias("readings"),
            avg(F.abs(col("predicted_rides") - col("rides"))).alias("model_mae"),
            avg(F.abs(col("baseline_rides") - col("rides"))).alias("baseline_mae"),
        )
    )


def run_demand_model(
    hours: DataFrame, output_dir: str, limits: OutlierLimits = OutlierLimits()
) -> DataFrame:
    """Hold out every fifth day of the month, fit on the rest, and write ``model``, ``predictions`` and ``errors``."""
    is_holdout = dayofmonth(date_of("timestamp")) % 5 == 0
    readings = materialise(
        get_readings_with_valid_count(hours).withColumn("held_out", is_holdout),
        "readings",
    )
    training = readings.filter(~col("held_out"))
    model_dir = join_path(output_dir, "model")
    if training.isEmpty():
        scored = readings.withColumn("predicted_rides", lit(0.0))
    else:
        fit_demand_model(training, model_dir, limits)
        scored = predict_demand(readings, model_dir, limits)
    result = scored.select(
        *READING_KEY, "held_out", col("cnt").alias("rides"), "predicted_rides"
    )
    predictions = write_table(result, output_dir, "predictions")
    write_table(evaluate_demand_predictions(predictions), output_dir, "errors")
    return predictions
