"""Persistence for fitted models."""

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from spokeslice.runtime.folders import Folder


def save_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Save a model, overwriting any existing one. If ``path`` contains anything else, raise without modifying it."""
    Folder(spark, path).require_only("data|metadata|stages")
    model.write().overwrite().save(path)
