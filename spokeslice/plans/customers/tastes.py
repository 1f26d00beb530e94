"""What customers like: segments by their mix of categories, what they order again, and what to suggest next.

The suggestions treat a purchase as two choices: a category, by the customer's own habits, and then an item within it,
by everybody's. Within a category all customers therefore rank the items alike, so only the head of each ranking has to
be looked at and customers are never paired with the whole menu.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lead,
    lit,
    mode,
    row_number,
    sequence,
)

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.numeric import magnitude_block, safe_divide
from spokeslice.functions.wallclock import date_of, midnight
from spokeslice.operators.clustering import cluster_by_shares
from spokeslice.operators.ranking import top_per_group
from spokeslice.operators.running import with_running_sum
from spokeslice.runtime.intermediates import materialise
from spokeslice.sources.extracts import write_table

_CUSTOMER_ITEM_KEY = ["customer_id", "item_name"]


def run_taste_segments(
    lines: DataFrame, output_dir: str, k: int = 4, min_units: int = 5
) -> DataFrame:
    """Cluster customers by each category's share of their pizzas, and write each segment's profile to ``segments``."""
    bought = lines.filter(
        all_not_null("customer_id", "category") & (col("quantity") > 0)
    )
    members, segments = cluster_by_shares(
        bought, "customer_id", "category", "quantity", k, min_units
    )
    write_table(
        segments.withColumnRenamed("cluster_id", "segment_id"), output_dir, "segments"
    )
    return members.withColumnsRenamed({"total": "units", "cluster_id": "segment_id"})


def compute_trial_and_repeat(lines: DataFrame, follow_up_days: int = 90) -> DataFrame:
    """Per pizza, how many customers try it and how many order it again, to tell one to promote from one to revise.

    A trial is a customer's first date with the item. It is ``observed`` once the ``follow_up_days`` after it lie within
    the data, ``returned`` if the customer bought anything on one of them, and ``repeated`` if they bought the item.
    ``repeat_rate`` is taken over those who returned, so customers who left for other reasons do not count against it.
    """
    used = lines.filter(
        all_not_null(*_CUSTOMER_ITEM_KEY, "order_ts") & (col("quantity") > 0)
    )
    purchases = materialise(
        used.select(*_CUSTOMER_ITEM_KEY, date_of("order_ts").alias("day")).distinct(),
        "purchase-days",
    )
    of_item, of_customer = (
        Window.partitionBy(*keys).orderBy("day")
        for keys in (_CUSTOMER_ITEM_KEY, ["customer_id"])
    )
    visits = (
        purchases.select("customer_id", "day")
        .distinct()
        .withColumn("next_visit", lead("day").over(of_customer))
    )
    trials = purchases.withColumns(
        {"next_time": lead("day").over(of_item), "time": row_number().over(of_item)}
    )
    until = col("day") + follow_up_days
    observed = col("is_observed")
    return (
        trials.filter(col("time") == 1)
        .join(visits, ["customer_id", "day"])
        .withColumn("is_observed", until <= purchases.agg(F.max("day")).scalar())
        .groupBy("item_name")
        .agg(
            count("*").alias("buyers"),
            count_if(observed).alias("observed"),
            count_if(observed & (col("next_visit") <= until)).alias("returned"),
            count_if(observed & (col("next_time") <= until)).alias("repeated"),
        )
        .withColumn(
            "reach",
            safe_divide(
                "buyers", purchases.agg(count_distinct("customer_id")).scalar()
            ),
        )
        .select("item_name", "buyers", "reach", "observed", "returned", "repeated")
        .withColumn("repeat_rate", safe_divide("repeated", "returned"))
    )


def _filter_purchases(lines: DataFrame) -> DataFrame:
    return lines.filter(all_not_null(*_CUSTOMER_ITEM_KEY) & (col("quantity") > 0))


def _compute_item_stats(bought: DataFrame, history: DataFrame) -> DataFrame:
    """Each item's ``lines``, their ``overall_share``, its ``buyers``, and the category that most of its lines name."""
    category = coalesce(mode("category", deterministic=True), lit(""))
    return (
        history.groupBy("item_name")
        .agg(F.sum("lines").alias("lines"), count("*").alias("buyers"))
        .withColumn(
            "overall_share", safe_divide("lines", history.agg(F.sum("lines")).scalar())
        )
        .join(bought.groupBy("item_name").agg(category.alias("category")), "item_name")
    )


def _rank_by_popularity(
    items: DataFrame, within: Sequence[str], popularity: str
) -> DataFrame:
    """Each item's ``position`` from 1 and its ``share`` of the popularity."""
    order_by = [desc(popularity), "item_name"]
    block = -magnitude_block(popularity)
    sums = {"position": lit(1), "through": popularity}
    ranked = with_running_sum(items, within, order_by, block, sums, {"all": "through"})
    return ranked.select(
        *within,
        "position",
        "item_name",
        "overall_share",
        safe_divide(popularity, "all").alias("share"),
    )


def _generate_candidates(
    history: DataFrame, ranking: DataFrame, within: Sequence[str], k: int
) -> DataFrame:
    """As many leading items as are sure to include ``k`` that the customer has not tried, if that many exist."""
    habits = history.groupBy("customer_id", *within).agg(
        count("*").alias("tried"), F.sum("lines").alias("own_lines")
    )
    positions = habits.withColumn(
        "position", explode(sequence(lit(1), col("tried") + k))
    )
    return positions.join(ranking, [*within, "position"])


def _select_top_untried(candidates: DataFrame, history: DataFrame, k: int) -> DataFrame:
    """The menu bounds a customer's rows, so one shuffle by customer serves both to strike out and to rank."""
    untried = (
        candidates.select(*_CUSTOMER_ITEM_KEY, "score")
        .unionByName(
            history.select(*_CUSTOMER_ITEM_KEY, "lines"), allowMissingColumns=True
        )
        .repartition("customer_id")
        .groupBy(*_CUSTOMER_ITEM_KEY)
        .agg(F.max("score").alias("score"), count("lines").alias("tried"))
        .filter(col("tried") == 0)
    )
    best = top_per_group(untried, ["customer_id"], [desc("score"), "item_name"], k)
    return best.select("customer_id", "place", "item_name")


def recommend_items(
    history: DataFrame, items: DataFrame, k: int = 3, prior_lines: float = 2.0
) -> DataFrame:
    """The ``k`` likeliest untried items per customer. Everyone starts with ``prior_lines`` lines of average taste."""
    categorised = history.join(items.select("item_name", "category"), "item_name")
    familiar = _generate_candidates(
        categorised, _rank_by_popularity(items, ["category"], "lines"), ["category"], k
    )
    popular = _generate_candidates(
        history, _rank_by_popularity(items, [], "lines"), [], k
    )
    prior = prior_lines * col("overall_share")
    own_taste = col("own_lines") * col("share")
    candidates = familiar.select(
        *_CUSTOMER_ITEM_KEY, (prior + own_taste).alias("score")
    ).union(popular.select(*_CUSTOMER_ITEM_KEY, prior))
    return _select_top_untried(candidates, history, k)


def recommend_popular_items(
    history: DataFrame, items: DataFrame, k: int = 3
) -> DataFrame:
    """The baseline: the ``k`` untried items with most buyers."""
    candidates = _generate_candidates(
        history, _rank_by_popularity(items, [], "buyers"), [], k
    )
    return _select_top_untried(
        candidates.withColumn("score", -col("position")), history, k
    )


def hit_rates(discoveries: DataFrame, **suggestions: DataFrame) -> DataFrame:
    """For each set of suggestions, the share of the customers with a discovery who made a suggested one."""
    for name, suggested in suggestions.items():
        discoveries = discoveries.join(
            suggested.select(*_CUSTOMER_ITEM_KEY, lit(1).alias(name)),
            _CUSTOMER_ITEM_KEY,
            "left",
        )
    customers = discoveries.groupBy("customer_id").agg(
        *[F.max(name).alias(name) for name in suggestions]
    )
    return customers.agg(
        count("*").alias("customers"),
        *[
            safe_divide(count(name), count("*")).alias(f"{name}_hit_rate")
            for name in suggestions
        ],
    )


def run_recommendations(
    lines: DataFrame, output_dir: str, as_of: date, k: int = 3
) -> DataFrame:
    """Write ``suggestions`` learnt from the lines before ``as_of``, and their ``hit_rates`` on the lines since."""
    earlier = col("order_ts") < midnight(as_of)
    known = _filter_purchases(lines.filter(earlier))
    history = materialise(
        known.groupBy(*_CUSTOMER_ITEM_KEY).agg(count("*").alias("lines")), "purchases"
    )
    items = materialise(_compute_item_stats(known, history), "items")
    suggestions = write_table(
        recommend_items(history, items, k), output_dir, "suggestions"
    )

    discoveries = (
        _filter_purchases(lines.filter(~earlier))
        .select(*_CUSTOMER_ITEM_KEY)
        .distinct()
        .join(history, _CUSTOMER_ITEM_KEY, "left_anti")
        .join(items, "item_name", "left_semi")
        .join(suggestions, "customer_id", "left_semi")
    )
    rates = hit_rates(
        discoveries,
        model=suggestions,
        baseline=recommend_popular_items(history, items, k),
    )
    write_table(rates, output_dir, "hit_rates")
    return suggestions
