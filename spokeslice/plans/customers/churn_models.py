"""Logistic regression churn models: customer scoring, odds ratios and cross-validation of the L2 penalty."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_repeat,
    avg,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    pmod,
    soundex,
    stddev_pop,
)

from spokeslice.functions.numeric import finite_or_null, is_finite
from spokeslice.functions.wallclock import Period
from spokeslice.operators.classification import (
    brier_score,
    fit_logistic,
    fit_save_and_score,
    gains_table,
    is_held_out,
    classification_metrics,
    with_probability,
)
from spokeslice.plans.customers.churn import ORDER_FEATURES, build_churn_features
from spokeslice.runtime.concurrency import run_concurrently
from spokeslice.runtime.folders import join_path
from spokeslice.runtime.intermediates import materialise
from spokeslice.runtime.models import save_model
from spokeslice.sources.extracts import write_table
from spokeslice.sources.tables import literal_table

PENALTIES = (Decimal("0.001"), Decimal("0.01"), Decimal("0.1"))

_CHANNEL_HASH_BUCKETS = 32
_SCORE_SCHEMA = "penalty decimal(4,3), fold int, customers bigint, brier_score double"


@dataclass(frozen=True)
class _ClassCounts:
    customers: int
    churned: int

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.churned < self.customers


def _log_transform(value: Column) -> Column:
    """Apply ``log1p`` to reduce the skew of counts and amounts. Null and negative values are treated as 0."""
    return log1p(greatest(value.cast("double"), lit(0.0)))


def _build_labeled_examples(customers: DataFrame, feature_array: Column) -> DataFrame:
    features = array_to_vector(feature_array.cast("array<double>"))
    return customers.withColumns({"features": features, "outcome": col("churned")})


def _fit_logistic_regression(
    examples: DataFrame, penalty: float, num_examples: int
) -> LogisticRegressionModel:
    """Minimise mean log loss plus ``penalty / 2`` times the squared weights of the standardised features.

    MLlib standardises by the sample standard deviation. Rescaling the penalty is equivalent to using the population
    standard deviation, which avoids creating a scaled copy of the data for each fold.
    """
    return fit_logistic(
        examples,
        regParam=penalty * (num_examples - 1) / num_examples,
        tol=1e-7,
        maxIter=300,
    )


def with_churn_vector(features: DataFrame) -> DataFrame:
    """Add the ``features`` vector that the saved scoring model expects.

    Sign-up channels are hashed by Soundex code, so spelling variants share a bucket and new channels need no refit.
    """
    numeric_features = [
        *[_log_transform(col(name)) for name in ORDER_FEATURES],
        col("recency_days"),
        _log_transform(finite_or_null("distance_km")),
        is_finite("distance_km").cast("int"),
        col("opted_in").eqNullSafe(True).cast("int"),
    ]
    bucket = pmod(F.hash(soundex("signup_channel")), lit(_CHANNEL_HASH_BUCKETS))
    channel_one_hot = array_insert(
        array_repeat(lit(0.0), _CHANNEL_HASH_BUCKETS - 1), bucket + 1, lit(1.0)
    )
    return _build_labeled_examples(
        features, concat(array(*numeric_features), channel_one_hot)
    )


def score_churn(features: DataFrame, model_dir: str) -> DataFrame:
    """Train on an 80% split, save the model and predict ``churn_probability`` for every customer."""
    examples = with_churn_vector(features).withColumn(
        "held_out", is_held_out("customer_id")
    )
    scored = fit_save_and_score(examples, ~col("held_out"), model_dir, regParam=0.01)
    return scored.select(
        "customer_id",
        "held_out",
        "churned",
        col("probability").alias("churn_probability"),
    )


def compute_cumulative_gains(scores: DataFrame) -> DataFrame:
    """Compute how many churned customers a campaign would have reached by score decile, highest risk first."""
    column_mapping = {
        "band": "tenth",
        "cases": "customers",
        "positives": "churned",
        "rate": "churn_rate",
    }
    return gains_table(scores, col("churned"), "churn_probability").withColumnsRenamed(
        column_mapping
    )


def run_churn_study(
    lines: DataFrame, diners: DataFrame, horizon: Period, output_dir: str
) -> DataFrame:
    """Write ``features`` as of the horizon start, the ``model``, all ``scores`` and holdout ``quality`` metrics."""
    features = write_table(
        build_churn_features(lines, diners, horizon), output_dir, "features"
    )
    scores = write_table(
        score_churn(features, join_path(output_dir, "model")), output_dir, "scores"
    )
    write_table(
        classification_metrics(
            scores.filter("held_out"), col("churned"), "churn_probability"
        ),
        output_dir,
        "quality",
    )
    return scores


def compute_odds_ratios(order_features: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Compute the churn odds ratio for an increase of one standard deviation in each log-transformed feature.

    The 'intercept' row gives the odds at the feature means. The result is empty unless both classes are present.
    """
    log_features = [_log_transform(col(name)).alias(name) for name in ORDER_FEATURES]
    customers = materialise(
        order_features.select(*log_features, "churned"), "order-history"
    )
    num_customers, num_churned, means, stddevs = customers.agg(
        count("*"),
        count_if("churned"),
        array(*map(avg, ORDER_FEATURES)),
        array(*map(stddev_pop, ORDER_FEATURES)),
    ).first()
    weights = {}
    if _ClassCounts(num_customers, num_churned).has_both_classes:
        model = _fit_logistic_regression(
            _build_labeled_examples(customers, array(*ORDER_FEATURES)),
            penalty,
            num_customers,
        )
        weights = dict(zip(ORDER_FEATURES, model.coefficients.toArray() * stddevs))
        weights["intercept"] = model.intercept + model.coefficients.dot(means)
    odds_ratios = [(term, math.exp(weight)) for term, weight in weights.items()]
    return literal_table(
        order_features.sparkSession, odds_ratios, "term string, odds_ratio double"
    )


def cross_validate(
    order_features: DataFrame,
    output_dir: str,
    penalties: Sequence[Decimal] = PENALTIES,
    num_folds: int = 5,
) -> DataFrame:
    """Write the Brier score per penalty and fold to ``scores``, then refit with the best penalty and save to ``model``.

    Folds are assigned by customer ID. A fold is skipped unless its training set contains both classes.
    """
    with_folds = order_features.withColumn(
        "fold", pmod("customer_id", lit(num_folds)).cast("int")
    )
    examples = _build_labeled_examples(
        materialise(with_folds, "order-history"), array(*ORDER_FEATURES)
    )
    count_exprs = count("*").alias("customers"), count_if("churned").alias("churned")
    fold_counts = examples.groupBy("fold").agg(*count_exprs).collect()

    def get_training_counts(held_out_fold: int | None) -> _ClassCounts:
        training_folds = [row for row in fold_counts if row.fold != held_out_fold]
        return _ClassCounts(
            sum(row.customers for row in training_folds),
            sum(row.churned for row in training_folds),
        )

    def predict_fold(penalty: Decimal, fold: int) -> DataFrame:
        model = _fit_logistic_regression(
            examples.filter(col("fold") != fold),
            float(penalty),
            get_training_counts(fold).customers,
        )
        return with_probability(examples.filter(col("fold") == fold), model).withColumn(
            "penalty", lit(penalty)
        )

    trials = [
        (penalty, row.fold)
        for penalty in penalties
        for row in fold_counts
        if get_training_counts(row.fold).has_both_classes
    ]
    if not trials:
        return write_table(
            literal_table(order_features.sparkSession, [], _SCORE_SCHEMA),
            output_dir,
            "scores",
        )
    fit_tasks = [partial(predict_fold, *trial) for trial in trials]
    predictions = reduce(
        DataFrame.union, run_concurrently(order_features.sparkSession, *fit_tasks)
    )
    fold_scores = predictions.groupBy(
        col("penalty").cast("decimal(4,3)").alias("penalty"), "fold"
    ).agg(
        count("*").alias("customers"),
        brier_score(col("churned"), col("probability")).alias("brier_score"),
    )
    scores = write_table(fold_scores, output_dir, "scores")

    best_penalty = (
        scores.groupBy("penalty")
        .agg(avg("brier_score").alias("mean"))
        .orderBy("mean", "penalty")
        .first()
        .penalty
    )
    best_model = _fit_logistic_regression(
        examples, float(best_penalty), get_training_counts(None).customers
    )
    save_model(order_features.sparkSession, best_model, join_path(output_dir, "model"))
    return scores
