"""Aspect-based review analysis. The lexicon maps nouns to aspects such as food, delivery and price."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    posexplode,
    when,
)

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.numeric import sum_money, sum_or_zero
from spokeslice.functions.text import split_sentences, tokenize
from spokeslice.functions.wallclock import month_start
from spokeslice.operators.ranking import first_per_group, top_rows
from spokeslice.plans.reviews.sentiment import LOW_STARS, STARS, deduplicate_reviews


def compute_aspect_trend(reviews: DataFrame, terms: DataFrame) -> DataFrame:
    """Aggregate sentence-level mention counts and sentiment scores by aspect and month.

    Scoring by sentence keeps praise for the food from being attributed to the delivery in the next sentence.
    """
    scored_sentences = (
        deduplicate_reviews(reviews.filter(all_not_null("posted_at", "body")))
        .select(
            "review_id",
            month_start("posted_at").alias("month_start"),
            posexplode(split_sentences("body")),
        )
        .toDF("review_id", "month_start", "sentence_number", "sentence")
        .withColumn("term", explode(tokenize("sentence")))
        .join(terms, "term")
        .groupBy("review_id", "month_start", "sentence_number")
        .agg(
            sum_or_zero("weight").alias("score"), collect_set("aspect").alias("aspects")
        )
    )
    return (
        scored_sentences.withColumn("aspect", explode("aspects"))
        .groupBy("aspect", "month_start")
        .agg(
            count("*").alias("mentions"),
            count_distinct("review_id").alias("reviews"),
            count_if(col("score") > 0).alias("positive"),
            count_if(col("score") < 0).alias("negative"),
            avg("score").alias("mean_score"),
        )
    )


def summarise_low_seller_feedback(
    lines: DataFrame, reviews: DataFrame, terms: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` lowest-revenue items with their ratings and the top aspect in their low-rated reviews."""
    revenue = (
        lines.filter(all_not_null("item_name"))
        .groupBy("item_name")
        .agg(sum_money("total_price").alias("revenue"))
    )
    low_sellers = top_rows(revenue, ["revenue", "item_name"], k)
    low_seller_reviews = deduplicate_reviews(
        reviews.join(low_sellers, "item_name", "left_semi")
    )
    stars = col("stars")
    ratings = low_seller_reviews.groupBy("item_name").agg(
        count("*").alias("reviews"),
        count_if(stars.isin(*LOW_STARS)).alias("low_reviews"),
        avg(when(stars.isin(*STARS), stars)).alias("mean_stars"),
    )
    mentions = (
        reviews.filter(stars.isin(*LOW_STARS))
        .join(low_sellers, "item_name", "left_semi")
        .withColumn("term", explode(tokenize("body")))
        .join(terms.filter(all_not_null("aspect")), "term")
        .groupBy("item_name", col("aspect").alias("main_aspect"))
        .agg(count_distinct("review_id").alias("mentioned_in"))
    )
    main_aspects = first_per_group(
        mentions, ["item_name"], [desc("mentioned_in"), "main_aspect"]
    )
    return (
        low_sellers.join(ratings, "item_name", "left")
        .join(main_aspects, "item_name", "left")
        .fillna(0, ["reviews", "low_reviews"])
        .select(
            "place",
            "item_name",
            "revenue",
            "reviews",
            "low_reviews",
            "mean_stars",
            "main_aspect",
        )
    )
