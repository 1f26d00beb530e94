"""Entry points that run the customer analyses on the tables in a data directory. Output goes to a new work directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokeslice.functions.wallclock import Period
from spokeslice.plans.customers import (
    campaigns,
    churn,
    churn_models,
    churn_scoring,
    loyalty,
    tastes,
)
from spokeslice.runtime.folders import get_unique_work_path
from spokeslice.runtime.intermediates import materialise
from spokeslice.sources.extracts import write_table
from spokeslice.sources.tables import read_table, read_tables

CHURN_HORIZON = Period(date(2024, 1, 1))
SAVED_MODEL_HORIZON = Period(date(2024, 1, 1), months=6)
CAMPAIGN_DATE = date(2025, 1, 1)
RECOMMENDATION_DATE = date(2024, 7, 1)


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pizza_lines")


def _read_lines_and_diners(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "pizza_lines", "diners")


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, tenure, frequency and spend before the horizon, with the churn label."""
    return churn.build_churn_features(
        *_read_lines_and_diners(spark, data_dir), CHURN_HORIZON
    )


def churn_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer features by absolute correlation with churn."""
    return churn.churn_factors(churn_features(spark, data_dir))


def churn_by_review_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate by the sentiment polarity of each customer's latest review."""
    tables = read_tables(
        spark, data_dir, "pizza_lines", "diner_reviews", "review_terms"
    )
    return churn.compute_churn_by_review_polarity(*tables, CHURN_HORIZON)


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability and flag the customers in the holdout set."""
    features = materialise(churn_features(spark, data_dir), "churn-features")
    return churn_models.score_churn(
        features, get_unique_work_path(spark, "churn-model")
    )


def churn_campaign_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains by churn score decile on the holdout set, for sizing a campaign."""
    return churn_models.compute_cumulative_gains(
        churn_scores(spark, data_dir).filter("held_out")
    )


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the churn study end to end and return each customer's churn probability."""
    return churn_models.run_churn_study(
        *_read_lines_and_diners(spark, data_dir),
        CHURN_HORIZON,
        get_unique_work_path(spark, "churn")
    )


def churn_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a churn model, then rank all customers six months after its cutoff."""
    tables = _read_lines_and_diners(spark, data_dir)
    model_dir = get_unique_work_path(spark, "saved-churn-model")
    churn_scoring.train_churn_model(*tables, SAVED_MODEL_HORIZON, model_dir)
    output_dir = get_unique_work_path(spark, "churn-scoring")
    scores = churn_scoring.score_with_saved_model(
        *tables, model_dir, SAVED_MODEL_HORIZON.end, output_dir
    )
    return scores.drop("model_id")


def churn_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn odds ratio for each order feature, holding the others constant."""
    return churn_models.compute_odds_ratios(
        churn.build_order_features(_read_lines(spark, data_dir), CHURN_HORIZON)
    )


def churn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn model's Brier scores for three penalties using five-fold cross-validation."""
    order_features = churn.build_order_features(
        _read_lines(spark, data_dir), CHURN_HORIZON
    )
    return churn_models.cross_validate(
        order_features, get_unique_work_path(spark, "churn-validation")
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort that orders again in each subsequent month."""
    return loyalty.compute_cohort_retention(_read_lines(spark, data_dir))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend."""
    return loyalty.compute_rfm_scores(_read_lines(spark, data_dir))


def customer_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer survival curve for each sign-up channel."""
    return loyalty.estimate_survival_curve(*_read_lines_and_diners(spark, data_dir))


def retention_campaign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each store's highest-spending lapsed customers and the pizza to offer each one."""
    targets = campaigns.select_retention_targets(
        *_read_lines_and_diners(spark, data_dir), CAMPAIGN_DATE
    )
    return write_table(
        targets, get_unique_work_path(spark, "retention-campaign"), "targets"
    )


def buyer_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly sample up to 30 buyers of each pizza for a survey."""
    sample = campaigns.sample_buyers(*_read_lines_and_diners(spark, data_dir), seed)
    return write_table(
        sample, get_unique_work_path(spark, "buyer-sample"), "invitations"
    )


def customer_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by the category mix of their purchases."""
    return tastes.run_taste_segments(
        _read_lines(spark, data_dir), get_unique_work_path(spark, "taste-segments")
    )


def pizza_trial_and_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pizza's trial count and its repeat purchase rate among returning customers."""
    return tastes.compute_trial_and_repeat(_read_lines(spark, data_dir))


def pizza_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three pizzas that each customer has not yet purchased."""
    return tastes.run_recommendations(
        _read_lines(spark, data_dir),
        get_unique_work_path(spark, "suggestions"),
        RECOMMENDATION_DATE,
    )
