"""Spark jobs for a bike-share operator and a pizza chain: data preparation, reporting, churn and sentiment."""

__version__ = "0.1.0"
