"""Review streaming jobs: weekly negative sentiment alerts per store, and review-to-purchase matching."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    max_by,
    sequence,
    when,
)

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.wallclock import date_of, week_start
from spokeslice.operators.ranking import first_per_group
from spokeslice.operators.skew import join_summary
from spokeslice.operators.timelines import asof_join
from spokeslice.plans.reviews.sentiment import deduplicate_reviews, score_sentiment
from spokeslice.runtime.concurrency import run_concurrently
from spokeslice.runtime.intermediates import materialised
from spokeslice.sources.replay import FileFeed
from spokeslice.sources.table_store import TableSpec, TableStore
from spokeslice.sources.tables import LINE_SCHEMA, SCHEMAS
from spokeslice.streaming.runner import run_stream

MIN_NEGATIVE_FOR_ALERT = 2
MATCH_WITHIN_DAYS = 30

REVIEW_SCORES = TableSpec(
    "review_scores",
    "review_id bigint, store_id bigint, week_start date, score bigint",
    partition_by="week_start",
    key=("review_id",),
)
NEGATIVE_REVIEWS = TableSpec(
    "negative_reviews",
    f"{SCHEMAS['diner_reviews']}, score bigint",
    partition_by="posted_at",
)
STORE_WEEKS = TableSpec(
    "store_weeks",
    "store_id bigint, week_start date, reviews bigint, negative bigint, mean_score double, alert boolean",
    partition_by="week_start",
    key=("store_id", "week_start"),
)

PURCHASES = TableSpec(
    "purchases",
    "customer_id bigint, order_ts timestamp_ntz, line_id bigint, order_id bigint",
    partition_by="order_ts",
)
MATCHES = TableSpec(
    "matches",
    "review_id bigint, customer_id bigint, posted_at timestamp_ntz, "
    "verified boolean, line_id bigint, order_id bigint, order_ts timestamp_ntz",
    partition_by="posted_at",
    key=("review_id",),
)
_REVIEW_COLUMNS = ["review_id", "customer_id", "posted_at"]


def _aggregate_store_weeks(scores: DataFrame) -> DataFrame:
    weekly_stats = scores.groupBy(*STORE_WEEKS.key).agg(
        count("*").alias("reviews"),
        count_if(col("score") < 0).alias("negative"),
        avg("score").alias("mean_score"),
    )
    negative = col("negative")
    return weekly_stats.withColumn(
        "alert", (negative >= MIN_NEGATIVE_FOR_ALERT) & (2 * negative > col("reviews"))
    )


def update_alerts(store: TableStore, reviews: DataFrame, terms: DataFrame) -> None:
    """Score new reviews, save the negative ones for customer service, and recompute the affected weeks."""
    valid = reviews.filter(all_not_null("store_id", "posted_at")).withColumn(
        "week_start", week_start("posted_at")
    )
    scores = score_sentiment(valid, terms, keep=STORE_WEEKS.key)
    new_scores, partitions = store.append_unseen(
        REVIEW_SCORES, scores, store.partitions_of(valid, "week_start")
    )
    negative = deduplicate_reviews(valid).join(
        new_scores.filter("score < 0").select("review_id", "score"), "review_id"
    )
    run_concurrently(
        store.spark,
        partial(
            store.recompute,
            STORE_WEEKS,
            new_scores,
            store.read(REVIEW_SCORES, partitions),
            _aggregate_store_weeks,
            partitions,
        ),
        partial(store.append, NEGATIVE_REVIEWS, negative),
    )


def run_alerts(
    store: TableStore, reviews: FileFeed, terms: DataFrame, every: str | None = None
) -> DataFrame:
    """Incrementally update sentiment per store and week, flag mostly negative weeks, and return the stored table."""
    handler = partial(update_alerts, terms=terms)
    run_stream(
        reviews.stream(store.spark, SCHEMAS["diner_reviews"]), store, handler, every
    )
    return store.read(STORE_WEEKS)


def _get_candidate_partitions(store: TableStore, arrivals: DataFrame) -> set[str]:
    """Return the partitions covering the match window after each new purchase and before each new review."""
    order_date = date_of("order_ts")
    review_date = date_of("posted_at")
    start_days = arrivals.select(
        coalesce(order_date, review_date - MATCH_WITHIN_DAYS).alias("day")
    ).distinct()
    days = start_days.select(
        explode_outer(sequence("day", col("day") + MATCH_WITHIN_DAYS)).alias("day")
    )
    return store.partitions_of(days, "day")


def _select_latest_match(matches: DataFrame) -> DataFrame:
    return first_per_group(matches, ["review_id"], [desc("order_ts"), desc("line_id")])


def _summarize_batch(arrivals: DataFrame) -> DataFrame:
    """Reduce a batch to its distinct reviews and purchase dates."""
    reviewer_id = when(all_not_null("review_id"), col("customer_id")).alias(
        "customer_id"
    )
    return arrivals.select(
        "review_id", reviewer_id, "posted_at", date_of("order_ts").alias("order_ts")
    ).distinct()


def _filter_to_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    return join_summary(
        df, customers.select("customer_id").distinct(), ["customer_id"], "left_semi"
    )


def _match_reviews_to_purchases(reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    matched = asof_join(
        reviews,
        _filter_to_customers(purchases, reviews),
        keys=["customer_id"],
        left_time="posted_at",
        right_time="order_ts",
        values=["line_id", "order_id", "order_ts"],
        within_hours=24 * MATCH_WITHIN_DAYS,
    )
    return matched.withColumn("verified", all_not_null("line_id"))


def update_matches(store: TableStore, arrivals: DataFrame) -> None:
    """Match new reviews to purchases, and rematch stored reviews that a new purchase could have preceded.

    Purchases are never retracted, so each review keeps the more recent purchase of its stored and new matches.
    """
    last_line_aggs = F.max("line_id").alias("line_id"), max_by(
        "order_id", "line_id"
    ).alias("order_id")
    purchases = (
        arrivals.filter(all_not_null("line_id"))
        .groupBy("customer_id", "order_ts")
        .agg(*last_line_aggs)
    )
    # Materialise a summary: every action on the batch scans both feeds' files, even if it only needs the reviews.
    with materialised(_summarize_batch(arrivals), "arrivals") as summary:
        (new_purchases, _), partitions = run_concurrently(
            store.spark,
            partial(store.append, PURCHASES, purchases),
            partial(_get_candidate_partitions, store, summary),
        )
        new_reviews = summary.filter(all_not_null("review_id")).select(*_REVIEW_COLUMNS)
        affected_reviews = _filter_to_customers(
            store.read(MATCHES, partitions), new_purchases
        ).select(*_REVIEW_COLUMNS)
        with materialised(
            new_reviews.union(affected_reviews), "pending-reviews"
        ) as pending:
            store.upsert(
                MATCHES,
                _match_reviews_to_purchases(pending, store.read(PURCHASES, partitions)),
                _select_latest_match,
                partitions,
            )


def run_order_match(
    store: TableStore, reviews: FileFeed, lines: FileFeed, every: str | None = None
) -> DataFrame:
    """Match each review to the reviewer's latest purchase in the preceding 30 days, and return the stored table.

    Both feeds are unioned into one query, so each batch sees a consistent state and either side may arrive first.
    """
    review_stream = reviews.stream(store.spark, SCHEMAS["diner_reviews"]).select(
        *_REVIEW_COLUMNS
    )
    purchase_stream = (
        lines.stream(store.spark, LINE_SCHEMA)
        .filter(all_not_null("customer_id", "order_ts") & (col("quantity") > 0))
        .select("customer_id", "order_ts", "line_id", "order_id")
    )
    run_stream(
        review_stream.unionByName(purchase_stream, allowMissingColumns=True),
        store,
        update_matches,
        every,
    )
    return store.read(MATCHES).drop("customer_id", "posted_at", "line_id")
