"""Review queries over the tables in a data directory. Queries that write output use a new work directory."""

from pyspark.sql import DataFrame, SparkSession

from spokeslice.plans.reviews import aspects, learning, sentiment, topics
from spokeslice.plans.sales.queries import reporting_year_lines
from spokeslice.runtime.folders import get_unique_work_path
from spokeslice.sources.tables import read_table, read_tables


def _read_reviews_and_terms(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "diner_reviews", "review_terms")


def review_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's lexicon-based score and polarity."""
    return sentiment.score_sentiment(*_read_reviews_and_terms(spark, data_dir))


def scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's score and polarity with its store, item and rating."""
    return sentiment.score_sentiment(
        *_read_reviews_and_terms(spark, data_dir),
        keep=["store_id", "item_name", "stars"]
    )


def review_scores_with_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review, flipping the sign of negated opinion words."""
    return sentiment.score_with_negation(*_read_reviews_and_terms(spark, data_dir))


def review_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sentiment and the top praise and complaint terms for each pizza."""
    return sentiment.run_sentiment_report(
        *_read_reviews_and_terms(spark, data_dir),
        get_unique_work_path(spark, "sentiment-report")
    )


def review_feedback_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words by document frequency for each polarity."""
    return sentiment.get_top_words_by_polarity(
        *_read_reviews_and_terms(spark, data_dir)
    )


def review_polarity_vs_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate lexicon-based polarity against star ratings."""
    return sentiment.crosstab_polarity_and_stars(
        *_read_reviews_and_terms(spark, data_dir)
    )


def review_aspect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sentiment for food, delivery, service, price and premises."""
    return aspects.compute_aspect_trend(*_read_reviews_and_terms(spark, data_dir))


def low_seller_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise reviews of the ten lowest-revenue pizzas in the reporting year."""
    return aspects.summarise_low_seller_feedback(
        reporting_year_lines(spark, data_dir), *_read_reviews_and_terms(spark, data_dir)
    )


def review_complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams that distinguish low-rated reviews from high-rated ones."""
    return learning.find_complaint_phrases(read_table(spark, data_dir, "diner_reviews"))


def review_word_list_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opinion words missing from the lexicon, with suggested weights derived from ratings."""
    return learning.find_lexicon_gaps(*_read_reviews_and_terms(spark, data_dir))


def review_polarity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on rated reviews and predict each review's probability of being positive."""
    reviews = read_table(spark, data_dir, "diner_reviews")
    return learning.run_polarity_classifier(
        reviews, get_unique_work_path(spark, "polarity")
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's dominant topic and that topic's top words."""
    return topics.run_topics(
        *_read_reviews_and_terms(spark, data_dir),
        get_unique_work_path(spark, "review-topics")
    )
