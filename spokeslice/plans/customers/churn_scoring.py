"""Recurring churn job: train and save a model once, then reuse it to batch score customers as of each run date.

A model directory contains ``pipeline`` (feature preprocessing and logistic regression) and ``about``, a single-row
metadata table with the model's cutoff, horizon and expected feature schema.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from spokeslice.functions.wallclock import Period, midnight
from spokeslice.operators.classification import PROBABILITY_DECIMALS
from spokeslice.operators.running import with_row_index
from spokeslice.plans.customers.churn import (
    NUMERIC_FEATURES,
    ORDER_FEATURES,
    build_churn_features,
)
from spokeslice.runtime.folders import Folder, join_path
from spokeslice.runtime.intermediates import materialise
from spokeslice.runtime.models import save_model
from spokeslice.sources.extracts import write_table
from spokeslice.sources.tables import SchemaMismatchError, literal_table

# Log-transform counts and amounts to reduce skew. Null, negative and non-finite values are treated as 0.
_FEATURE_EXPRESSIONS = {
    **{f"log_{name}": f"log1p(greatest(double({name}), 0))" for name in ORDER_FEATURES},
    "silence": "double(coalesce(recency_days, 0))",
    "log_distance": "if(distance_km >= 0 AND distance_km < double('inf'), log1p(distance_km), 0)",
    "reachable": "double(opted_in <=> true)",
}
_DUMMY_EXAMPLE_WEIGHT = 0.001


def _get_feature_schema_string(features: DataFrame) -> str:
    return features.select(*NUMERIC_FEATURES).schema.simpleString()


def train_churn_model(
    lines: DataFrame, diners: DataFrame, horizon: Period, model_dir: str
) -> None:
    """Train on all customers who ordered before the horizon and save the model, overwriting any existing one.

    One dummy example per class, with negligible weight, keeps the fit well defined when the data has only one class.
    """
    spark = lines.sparkSession
    features = materialise(
        build_churn_features(lines, diners, horizon), "churn-features"
    )
    examples = features.withColumns(
        {"label": col("churned").cast("double"), "weight": lit(1.0)}
    )
    dummy_examples = literal_table(
        spark,
        [(0.0, _DUMMY_EXAMPLE_WEIGHT), (1.0, _DUMMY_EXAMPLE_WEIGHT)],
        "label double, weight double",
    )
    feature_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in _FEATURE_EXPRESSIONS.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(_FEATURE_EXPRESSIONS), outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01, weightCol="weight"),
    ]
    model = Pipeline(stages=stages).fit(
        examples.unionByName(dummy_examples, allowMissingColumns=True)
    )
    save_model(spark, model, join_path(model_dir, "pipeline"))
    metadata = [
        (model.uid, horizon.start, horizon.months, _get_feature_schema_string(features))
    ]
    schema = "model_id string, cutoff date, horizon_months int, features string"
    write_table(literal_table(spark, metadata, schema), model_dir, "about")


def score_with_saved_model(
    lines: DataFrame, diners: DataFrame, model_dir: str, as_of: date, output_dir: str
) -> DataFrame:
    """Rank customers who ordered before ``as_of`` by churn probability, using the saved model without retraining.

    Scores include the model ID and are written to ``scores/scored_on=<as_of>``, so a rerun overwrites only that
    partition. ``is_new`` flags customers with no orders before the model's cutoff. Raises if the model is missing or
    its feature schema does not match.
    """
    spark = lines.sparkSession
    if not {"about", "pipeline"} <= set(Folder(spark, model_dir).names()):
        raise FileNotFoundError(f"{model_dir} holds no saved churn model")
    metadata = spark.read.parquet(join_path(model_dir, "about")).first()
    prior_lines = lines.filter(col("order_ts") < midnight(as_of))
    features = build_churn_features(
        prior_lines, diners, Period(as_of, metadata.horizon_months)
    )
    if metadata.features != _get_feature_schema_string(features):
        raise SchemaMismatchError(
            f"the saved model expects {metadata.features}, but customers have {_get_feature_schema_string(features)}"
        )

    scores = (
        PipelineModel.load(join_path(model_dir, "pipeline"))
        .transform(features)
        .select(
            "customer_id",
            (col("tenure_days") <= (as_of - metadata.cutoff).days).alias("is_new"),
            "recency_days",
            F.round(vector_to_array("probability")[1], PROBABILITY_DECIMALS).alias(
                "churn_probability"
            ),
        )
    )
    ranked = with_row_index(
        materialise(scores, "churn-scores"), [desc("churn_probability"), "customer_id"]
    )
    result = ranked.select(
        *scores.columns,
        (col("row_index") + 1).alias("place"),
        lit(metadata.model_id).alias("model_id"),
    )
    return write_table(result, join_path(output_dir, "scores"), f"scored_on={as_of}")
