"""Train, save and evaluate binary classifiers on a ``features`` vector and a boolean ``outcome``."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
)

from spokeslice.functions.numeric import magnitude_block, safe_divide, sum_or_zero
from spokeslice.operators.running import with_running_sum
from spokeslice.runtime.models import save_model

# Floating-point summation order affects the last digits of a fit; rounding keeps reruns deterministic.
PROBABILITY_DECIMALS = 9


def is_held_out(key: str, modulus: int = 5) -> Column:
    """Flag test rows by id alone, so the split is stable across runs and table sizes."""
    return col(key) % modulus == 0


def fit_logistic(examples: DataFrame, **params: object) -> LogisticRegressionModel:
    """Fit an MLlib logistic regression, passing ``params`` to the estimator."""
    labelled = examples.select("features", col("outcome").cast("double").alias("label"))
    return LogisticRegression(family="binomial", **params).fit(labelled)


def with_probability(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the predicted ``probability`` of the positive class."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def fit_save_and_score(
    examples: DataFrame, is_training: Column, model_dir: str, **params: object
) -> DataFrame:
    """Fit on the ``is_training`` rows, save the model, then reload it to add a ``probability`` to all rows.

    If there are no training rows, no model is saved and every row scores 0.5.
    """
    if examples.filter(is_training).isEmpty():
        return examples.withColumn("probability", lit(0.5))
    save_model(
        examples.sparkSession,
        fit_logistic(examples.filter(is_training), **params),
        model_dir,
    )
    scored = with_probability(examples, LogisticRegressionModel.load(model_dir))
    return scored.withColumn(
        "probability", F.round("probability", PROBABILITY_DECIMALS)
    )


def brier_score(outcome: Column, probability: Column) -> Column:
    """Return the mean squared error of the probabilities: 0 is perfect, and always predicting 0.5 scores 0.25."""
    return avg(F.pow(probability - outcome.cast("double"), 2))


def classification_metrics(
    scored: DataFrame, outcome: Column, probability_column: str
) -> DataFrame:
    """Return one row with the class counts, exact ROC AUC, Brier score and accuracy at a threshold of 0.5."""
    score = col("score")
    positives = col("positives")
    negatives = col("negatives")
    counts = scored.groupBy(col(probability_column).alias("score")).agg(
        count_if(outcome).alias("positives"), count_if(~outcome).alias("negatives")
    )
    ranked = with_running_sum(
        counts,
        [],
        ["score"],
        magnitude_block("score"),
        {"negatives_through": "negatives"},
    )
    concordant_pairs = F.sum(positives * (col("negatives_through") - negatives / 2))
    row_count = F.sum(positives + negatives)
    return ranked.agg(
        sum_or_zero(positives).alias("positives"),
        sum_or_zero(negatives).alias("negatives"),
        safe_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("area_under_roc"),
        safe_divide(
            F.sum(positives * F.pow(1 - score, 2) + negatives * F.pow(score, 2)),
            row_count,
        ).alias("brier_score"),
        safe_divide(
            F.sum(when(score >= 0.5, positives).otherwise(negatives)), row_count
        ).alias("accuracy"),
    )


def gains_table(
    scored: DataFrame, outcome: Column, probability_column: str, bands: int = 10
) -> DataFrame:
    """Build a cumulative gains and lift table, with ``bands`` of roughly equal size in descending score order.

    Tied scores stay in one band. ``caught_share`` is the cumulative recall through this band, and ``lift`` is the
    band's positive rate divided by the overall rate. ``mean_probability`` is near the rate for a calibrated model.
    """
    counts = scored.groupBy(col(probability_column).alias("score")).agg(
        count("*").alias("cases"), count_if(outcome).alias("positives")
    )
    block = -magnitude_block("score")
    ranked = with_running_sum(
        counts, [], [desc("score")], block, {"through": "cases"}, {"all": "through"}
    )
    band = call_function("div", bands * (col("through") - col("cases")), col("all")) + 1
    cumulative_window = Window.orderBy("band")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_positives = F.sum("positives").over(full_window)
    return (
        ranked.groupBy(band.cast("int").alias("band"))
        .agg(
            F.sum("cases").alias("cases"),
            F.sum("positives").alias("positives"),
            F.min("score").alias("lowest_probability"),
            safe_divide(F.sum(col("score") * col("cases")), F.sum("cases")).alias(
                "mean_probability"
            ),
            safe_divide(F.sum("positives"), F.sum("cases")).alias("rate"),
        )
        .withColumn(
            "caught_share",
            safe_divide(F.sum("positives").over(cumulative_window), total_positives),
        )
        .withColumn(
            "lift",
            safe_divide(
                col("rate") * F.sum("cases").over(full_window), total_positives
            ),
        )
    )
