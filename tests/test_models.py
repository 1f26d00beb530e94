"""Models have no single expected result, so these tests check that they beat a holdout baseline without data leakage."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import expr

from spokeslice.plans.bikes import demand, stations
from spokeslice.plans.customers import (
    campaigns,
    churn,
    churn_models,
    churn_scoring,
    tastes,
)
from spokeslice.plans.customers.queries import (
    CHURN_HORIZON,
    RECOMMENDATION_DATE,
    SAVED_MODEL_HORIZON,
)
from spokeslice.plans.reviews import learning, sentiment, topics
from spokeslice.plans.sales import forecast
from spokeslice.plans.sales.queries import FORECAST_START
from spokeslice.sources.tables import read_table
from tests.support import (
    assert_rows,
    connect_duckdb,
    make_df,
    get_test_data_dir,
    collect_rows,
    read_parquet_records,
)


@pytest.fixture
def table(spark):
    return lambda name: read_table(spark, get_test_data_dir("sf0.01"), name)


@pytest.fixture
def awkward(spark, data_dirs):
    return lambda name: read_table(spark, data_dirs["awkward"], name)


def query_duckdb(sql):
    return connect_duckdb(get_test_data_dir("sf0.01")).sql(sql).df()


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def fit_ridge_logistic(features, labels, penalty):
    """Fit by Newton's method on standardised features. Return the weights (intercept last) and a predict function."""

    def build_design_matrix(samples):
        return np.column_stack(
            [
                (samples - features.mean(axis=0)) / features.std(axis=0),
                np.ones(len(samples)),
            ]
        )

    def predict(samples):
        return 1 / (1 + np.exp(-build_design_matrix(samples) @ weights))

    design_matrix, weights = build_design_matrix(features), np.zeros(
        features.shape[1] + 1
    )
    penalty_matrix = np.diag([penalty] * features.shape[1] + [0]) * len(features)
    for _ in range(50):
        probabilities = predict(features)
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
            + penalty_matrix
        )
        weights -= np.linalg.solve(
            hessian,
            design_matrix.T @ (probabilities - labels) + penalty_matrix @ weights,
        )
    return weights, predict


def test_churn_auc_is_comparable_to_recency_baseline(table, tmp_path):
    scores = to_pandas(
        churn_models.run_churn_study(
            table("pizza_lines"), table("diners"), CHURN_HORIZON, str(tmp_path)
        )
    )
    holdout = scores[scores.held_out].merge(pd.read_parquet(tmp_path / "features"))
    auc = area_under_roc(holdout.churned, holdout.churn_probability)
    assert auc >= area_under_roc(holdout.churned, holdout.recency_days) - 0.04
    assert read_parquet_records(tmp_path / "quality")[0][
        "area_under_roc"
    ] == pytest.approx(auc)


def test_churn_model_learns_synthetic_rule_despite_missing_accounts_and_prices(
    spark, tmp_path
):
    def make_line(customer, days_before_cutoff):
        order_ts = datetime(2024, 1, 1) - timedelta(days=days_before_cutoff)
        return {"order_id": customer, "customer_id": customer, "order_ts": order_ts}

    lines = [make_line(customer, customer) for customer in range(1, 201)] + [
        make_line(customer, -9) for customer in range(100)
    ]
    diners = [
        {"customer_id": customer, "distance_km": math.nan}
        for customer in range(0, 200, 3)
    ]
    tables = make_df(spark, "pizza_lines", lines), make_df(spark, "diners", diners)
    churn_models.run_churn_study(*tables, CHURN_HORIZON, str(tmp_path))
    assert read_parquet_records(tmp_path / "quality")[0]["area_under_roc"] == 1


def test_churn_scores_ignore_holdout_orders_after_cutoff(awkward, tmp_path):
    def score_customers(lines):
        return churn_models.run_churn_study(
            lines, awkward("diners"), CHURN_HORIZON, str(tmp_path)
        ).drop("churned")

    original = collect_rows(score_customers(awkward("pizza_lines")))
    assert all(0 <= probability <= 1 for *_, probability in original)
    assert_rows(
        score_customers(
            awkward("pizza_lines").where(
                "customer_id % 5 != 0 OR year(order_ts) < 2024"
            )
        ),
        original,
    )


@pytest.mark.parametrize("source", ["table", "awkward"])
def test_odds_ratios_and_fold_scores_match_reference_solver(request, source, tmp_path):
    features_df = churn.build_order_features(
        request.getfixturevalue(source)("pizza_lines"), CHURN_HORIZON
    )
    customers = to_pandas(features_df)
    features = customers[list(churn.ORDER_FEATURES)].to_numpy(float)
    churned = customers.churned.to_numpy(float)

    weights, _ = fit_ridge_logistic(np.log1p(features.clip(0)), churned, 0.01)
    assert_rows(
        churn_models.compute_odds_ratios(features_df),
        zip([*churn.ORDER_FEATURES, "intercept"], np.exp(weights)),
        1e-6,
    )

    expected = []
    for penalty in churn_models.PENALTIES:
        for fold in range(5):
            in_fold = (customers.customer_id % 5 == fold).to_numpy()
            _, predict = fit_ridge_logistic(
                features[~in_fold], churned[~in_fold], float(penalty)
            )
            expected.append(
                (
                    penalty,
                    fold,
                    in_fold.sum(),
                    np.mean((predict(features[in_fold]) - churned[in_fold]) ** 2),
                )
            )
    assert_rows(churn_models.cross_validate(features_df, str(tmp_path)), expected, 1e-7)
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numFeatures == 4


def test_demand_model_beats_hourly_mean_baseline(table, tmp_path):
    hours = to_pandas(demand.run_demand_model(table("bike_hours"), str(tmp_path)))
    hourly_mean = (
        hours.rides.mask(hours.held_out)
        .groupby([hours.scheme_id, hours.timestamp.dt.hour])
        .transform("mean")
    )
    errors = hours.predicted_rides - hours.rides, hourly_mean - hours.rides
    model_mae, baseline_mae = (error[hours.held_out].abs().mean() for error in errors)
    assert model_mae <= 0.6 * baseline_mae
    assert read_parquet_records(tmp_path / "errors") == [
        pytest.approx(
            {
                "readings": hours.held_out.sum(),
                "model_mae": model_mae,
                "baseline_mae": baseline_mae,
            }
        )
    ]


def test_demand_predictions_ignore_holdout_counts(awkward, tmp_path):
    hours = awkward("bike_hours")
    original = collect_rows(demand.run_demand_model(hours, str(tmp_path)).drop("rides"))
    assert all(0 <= predicted < math.inf for *_, predicted in original)
    perturbed_df = hours.withColumn(
        "cnt", expr("if(day(timestamp) % 5 = 0 AND cnt >= 0, cnt + 500, cnt)")
    )
    assert_rows(
        demand.run_demand_model(perturbed_df, str(tmp_path)).drop("rides"), original
    )


@pytest.mark.parametrize(
    "counts", [f"if(reading_id % 97 = 0, {2**53}, cnt)", "0L", "7L"]
)
def test_demand_model_handles_outliers_and_constant_counts(awkward, tmp_path, counts):
    hours = awkward("bike_hours").withColumn("cnt", expr(counts))
    assert all(
        0 <= predicted < math.inf
        for *_, predicted in collect_rows(demand.run_demand_model(hours, str(tmp_path)))
    )


def test_forecast_beats_seasonal_naive_baseline(table, tmp_path):
    days = to_pandas(
        forecast.run_forecast(table("pizza_lines"), str(tmp_path), FORECAST_START)
    )
    daily_orders = query_duckdb(
        "SELECT store_id, order_ts::DATE::TEXT, count(DISTINCT order_id) FROM pizza_lines GROUP BY ALL"
    )
    orders = {(store, day): count for store, day, count in daily_orders.to_numpy()}

    def get_lagged_orders(lag_fn):
        return [
            orders.get((store, str(day - lag_fn(day))), 0)
            for store, day in zip(days.store_id, days.order_date)
        ]

    assert list(days.actual_orders) == get_lagged_orders(lambda day: timedelta())
    last_week = get_lagged_orders(
        lambda day: timedelta(weeks=(day - FORECAST_START).days // 7 + 1)
    )
    errors = days.actual_orders - days.forecast_orders, days.actual_orders - last_week
    model_rmse, baseline_rmse = (math.sqrt((error**2).mean()) for error in errors)
    assert model_rmse <= 0.85 * baseline_rmse
    assert read_parquet_records(tmp_path / "errors") == [
        pytest.approx(
            {
                "store_days": len(days),
                "model_rmse": model_rmse,
                "baseline_rmse": baseline_rmse,
            }
        )
    ]


def test_forecast_ignores_future_orders_and_covers_stores_with_one_day_of_history(
    spark, tmp_path
):
    def build_forecast(*sales):
        lines = [
            {"order_id": n, "store_id": store, "order_ts": ts}
            for n, (store, ts) in enumerate(sales)
        ]
        return forecast.run_forecast(
            make_df(spark, "pizza_lines", lines), str(tmp_path), date(2024, 11, 1)
        )

    history = (1, datetime(2024, 10, 31, 23, 59)), (2, datetime(2020, 1, 1))
    original = collect_rows(build_forecast(*history).drop("actual_orders"))
    assert len(original) == 2 * 28 and all(
        0 <= orders < math.inf for *_, orders in original
    )
    future_sales = (1, datetime(2024, 11, 1)), (3, datetime(2024, 11, 2))
    assert_rows(build_forecast(*history, *future_sales).drop("actual_orders"), original)


def test_forecast_applies_exponential_weights_to_full_history(spark):
    start = date(2024, 11, 1)
    orders_by_age = {900: 10**9, 10: 3, 1: 5}
    daily_df = make_df(
        spark,
        "store_id bigint, order_date date, orders bigint",
        [(1, start - timedelta(age), n) for age, n in orders_by_age.items()],
    )
    seasonality = [
        1 + sum(orders for age, orders in orders_by_age.items() if age % 7 == weekday)
        for weekday in range(7)
    ]
    weights = {age: 0.5 ** (age / 28) for age in range(1, 901)}
    level = sum(weights[age] * orders for age, orders in orders_by_age.items()) / sum(
        w * seasonality[age % 7] for age, w in weights.items()
    )
    expected = [
        (1, start + timedelta(days_ahead), level * seasonality[-days_ahead % 7])
        for days_ahead in range(7)
    ]
    assert_rows(
        forecast.forecast_orders(daily_df, start, days=7), expected, tolerance=1e-6
    )


def test_saved_churn_model_ranks_customers_out_of_time_without_leakage(table, tmp_path):
    lines = table("pizza_lines")
    diners = table("diners")
    model_dir = str(tmp_path / "model")
    as_of = SAVED_MODEL_HORIZON.end
    churn_scoring.train_churn_model(lines, diners, SAVED_MODEL_HORIZON, model_dir)
    scores = to_pandas(
        churn_scoring.score_with_saved_model(
            lines, diners, model_dir, as_of, str(tmp_path)
        )
    )
    actuals = query_duckdb(
        "SELECT customer_id, min(order_ts) >= '2024-01-01' AS is_new, max(order_ts) < '2024-07-01' AS churned, "
        "DATE '2024-07-01' - max(order_ts::DATE) FILTER (order_ts < '2024-07-01') AS recency_days FROM pizza_lines "
        "WHERE customer_id IS NOT NULL AND order_ts < '2025-01-01' GROUP BY ALL HAVING min(order_ts) < '2024-07-01'"
    )
    labelled = scores.merge(actuals).sort_values(
        ["churn_probability", "customer_id"], ascending=[False, True]
    )
    assert list(labelled.place) == list(range(1, len(actuals) + 1)) and len(
        scores
    ) == len(actuals)
    recency_auc = area_under_roc(labelled.churned, labelled.recency_days)
    assert (
        area_under_roc(labelled.churned, labelled.churn_probability)
        >= recency_auc - 0.04
    )

    new_customer_id = int(scores[scores.is_new].customer_id.min())
    filtered_lines = lines.where(
        f"order_ts < '{as_of}' AND customer_id <> {new_customer_id}"
    )
    rescored_df = churn_scoring.score_with_saved_model(
        filtered_lines, diners, model_dir, as_of, str(tmp_path)
    )
    expected = scores[scores.customer_id != new_customer_id]
    assert_rows(
        rescored_df.select("customer_id", "churn_probability"),
        zip(expected.customer_id, expected.churn_probability),
    )


def test_polarity_classifier_meets_holdout_auc_threshold(table, tmp_path):
    scores = to_pandas(
        learning.run_polarity_classifier(table("diner_reviews"), str(tmp_path))
    )
    holdout = scores[scores.held_out & scores.label.notna()]
    auc = area_under_roc(holdout.label == "positive", holdout.positive_probability)
    assert auc >= 0.85
    assert read_parquet_records(tmp_path / "quality")[0][
        "area_under_roc"
    ] == pytest.approx(auc)


def test_polarity_classifier_ignores_case_and_holdout_ratings(awkward, tmp_path):
    reviews = awkward("diner_reviews")
    original = collect_rows(
        learning.run_polarity_classifier(reviews, str(tmp_path)).drop("label")
    )
    perturbed_df = reviews.withColumns(
        {
            "stars": expr("if(review_id % 5 = 0, 6 - stars, stars)"),
            "body": expr("upper(coalesce(body, ''))"),
        }
    )
    assert_rows(
        learning.run_polarity_classifier(perturbed_df, str(tmp_path)).drop("label"),
        original,
    )


def test_negation_handling_improves_agreement_with_ratings(table):
    scores = to_pandas(
        sentiment.score_with_negation(table("diner_reviews"), table("review_terms"))
    )
    rated = scores.merge(
        query_duckdb(
            "SELECT DISTINCT review_id, stars FROM diner_reviews WHERE stars IN (1, 2, 4, 5)"
        )
    )
    accuracy, baseline_accuracy = (
        (np.sign(score) == np.sign(rated.stars - 3)).mean()
        for score in (rated.score, rated.plain_score)
    )
    assert accuracy > baseline_accuracy + 0.02


def test_removed_lexicon_terms_are_recovered_with_correct_polarity(table):
    terms = table("review_terms")
    suggestions = to_pandas(
        learning.find_lexicon_gaps(
            table("diner_reviews"), terms.where("weight IS NULL")
        )
    )
    removed = to_pandas(terms.where("weight != 0")).merge(suggestions, how="left")
    agreement = np.sign(removed.weight * removed.suggested_weight)
    assert (agreement == 1).mean() > 0.75 and not (agreement == -1).any()


def test_topics_align_with_lexicon_aspects(table, tmp_path):
    stop_words = table("review_terms").where("is_stop")
    assignments = to_pandas(
        topics.run_topics(table("diner_reviews"), stop_words, str(tmp_path))
    )
    single_aspect_reviews = query_duckdb(
        "SELECT review_id, min(aspect) AS aspect FROM diner_reviews JOIN review_terms "
        r"ON term IN regexp_extract_all(lower(body), '\p{L}+') GROUP BY ALL HAVING count(DISTINCT aspect) = 1"
    ).merge(assignments)
    overlap = pd.crosstab(single_aspect_reviews.topic_id, single_aspect_reviews.aspect)
    assert (
        assignments.review_id.is_unique
        and len(assignments)
        == query_duckdb("SELECT DISTINCT review_id FROM diner_reviews").size
    )
    assert overlap.max(axis=1).sum() >= 0.75 * len(single_aspect_reviews)
    assert set(overlap.idxmax(axis=1)) == set(overlap.columns)


def test_synthetic_topics_are_recovered_and_reviews_without_usable_terms_are_unassigned(
    spark, tmp_path
):
    # Synthetic reviews: random words from one of two topics, followed by reviews with no usable terms.
    topic_words = [
        ["crust", "dough", "sauce", "生地"],
        ["courier", "late", "bicycle", "door"],
    ]
    rng = random.Random(2)
    bodies = [
        f"The {' '.join(rng.sample(topic_words[n % 2], 3))}!" for n in range(60)
    ] + [None, "", "the", "👍 once"]
    reviews = make_df(
        spark,
        "diner_reviews",
        [{"review_id": n, "body": body} for n, body in enumerate(bodies)] * 2,
    )
    stop_words = make_df(spark, "review_terms", [("the", None, None, True)])
    assignments = sorted(
        collect_rows(
            topics.run_topics(reviews, stop_words, str(tmp_path), k=2, leading_words=4)
        )
    )
    assert [words and set(words.split(", ")) for *_, words in assignments] == [
        *map(set, topic_words)
    ] * 30 + [None] * 4


def test_topic_model_does_not_truncate_large_vocabulary(spark, tmp_path):
    # Synthetic reviews in pairs, with 100 words unique to each pair.
    words = map("".join, product(ascii_lowercase, repeat=4))
    bodies = [" ".join(islice(words, 100)) for _ in range(250)] * 2
    reviews = make_df(
        spark,
        "diner_reviews",
        [{"review_id": n, "body": body} for n, body in enumerate(bodies)],
    )
    assignments = topics.run_topics(
        reviews,
        make_df(spark, "review_terms", []),
        str(tmp_path),
        k=2,
        passes=2,
        max_slots=4096,
    )
    assert assignments.dropna().count() == 500


def assert_valid_clusters(assignments, amounts, k, min_total, share_left):
    """Assert that the clusters match the input data, have converged and are compact.

    ``assignments`` has columns (key, total, cluster, distance); ``amounts`` has (key, part, amount).
    ``share_left`` is the maximum fraction of variance left unexplained.
    """
    assignments = (
        assignments.set_axis(["key", "total", "cluster", "distance"], axis=1)
        .set_index("key")
        .sort_index()
    )
    totals = amounts.set_axis(["key", "part", "amount"], axis=1).pivot_table(
        "amount", "key", "part", "sum", 0
    )
    totals = totals[totals.sum(axis=1) >= min_total]
    profiles = totals.div(totals.sum(axis=1), axis=0)
    centroids = profiles.groupby(assignments.cluster).mean()
    distances = pd.DataFrame(
        {
            cluster: np.linalg.norm(profiles - centroid, axis=1)
            for cluster, centroid in centroids.iterrows()
        }
    )

    assert assignments.total.to_dict() == totals.sum(axis=1).to_dict()
    assert [
        keys.min() for keys in assignments.groupby("cluster").groups.values()
    ] == list(centroids.index) and len(centroids) == k
    assert list(assignments.distance) == pytest.approx(
        [distances[cluster][n] for n, cluster in enumerate(assignments.cluster)]
    )
    assert (
        assignments.distance.to_numpy() <= distances.min(axis=1) + 1e-12
    ).mean() >= 0.98
    assert (assignments.distance**2).sum() <= share_left * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_taste_segments_are_compact_and_converged(table, tmp_path):
    assignments = to_pandas(
        tastes.run_taste_segments(table("pizza_lines"), str(tmp_path))
    )
    purchases = query_duckdb(
        "SELECT customer_id, category, quantity FROM pizza_lines WHERE quantity > 0"
    ).dropna()
    assert_valid_clusters(assignments, purchases, k=4, min_total=5, share_left=0.5)
    sizes = {
        segment["segment_id"]: segment["size"]
        for segment in read_parquet_records(tmp_path / "segments")
    }
    assert sizes == dict(assignments.segment_id.value_counts())


@pytest.mark.parametrize("tables, share_left", [("larger", 0.6), ("awkward", 1.0)])
def test_station_clusters_are_compact_and_converged(
    spark, data_dirs, tables, share_left, tmp_path
):
    data_dir = data_dirs.get(tables) or get_test_data_dir("sf0.01")
    assignments = to_pandas(
        stations.run_usage_clusters(
            read_table(spark, data_dir, "bike_trips"), str(tmp_path)
        )
    )
    departures = connect_duckdb(data_dir).sql(
        "SELECT origin_id, hour(started_at), 1 FROM (SELECT DISTINCT * FROM bike_trips) "
        "WHERE isodow(started_at) <= 5 AND origin_id IS NOT NULL"
    )
    assert_valid_clusters(
        assignments, departures.df(), k=3, min_total=20, share_left=share_left
    )


def test_segmentation_handles_high_cardinality_categories(spark, tmp_path):
    purchases = [(n, f"main {n % 4}", 900) for n in range(40)] + [
        (n % 40, f"stray {n}", 1) for n in range(12_000)
    ]
    lines = make_df(
        spark,
        "pizza_lines",
        [dict(zip(["customer_id", "category", "quantity"], row)) for row in purchases],
    )
    assignments = to_pandas(tastes.run_taste_segments(lines, str(tmp_path)))
    assert_valid_clusters(
        assignments, pd.DataFrame(purchases), k=4, min_total=5, share_left=0.01
    )


@pytest.mark.parametrize("tastes_found", [1, 2, 4])
def test_segment_count_does_not_exceed_distinct_profiles(spark, tmp_path, tastes_found):
    lines = [
        {"customer_id": n, "category": str(n % tastes_found), "quantity": 5 + n}
        for n in range(20)
    ]
    segments = tastes.run_taste_segments(
        make_df(spark, "pizza_lines", lines), str(tmp_path)
    )
    assert_rows(segments, [(n, 5 + n, n % tastes_found, 0.0) for n in range(20)])


@pytest.mark.parametrize("tables", ["larger", "awkward"])
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, data_dirs, tables, tmp_path
):
    data_dir = data_dirs.get(tables) or get_test_data_dir("sf0.01")
    result = tastes.run_recommendations(
        read_table(spark, data_dir, "pizza_lines"), str(tmp_path), RECOMMENDATION_DATE
    )
    recommendations = (
        to_pandas(result)
        .groupby("customer_id")
        .agg({"item_name": set, "place": sorted})
    )
    purchases = (
        connect_duckdb(data_dir)
        .sql(
            f"SELECT DISTINCT customer_id, item_name, order_ts < '{RECOMMENDATION_DATE}' AS earlier FROM pizza_lines "
            "WHERE quantity > 0 AND customer_id IS NOT NULL AND item_name IS NOT NULL AND order_ts IS NOT NULL"
        )
        .df()
    )
    history, holdout = (
        purchases[purchases.earlier == flag].groupby("customer_id").item_name.agg(set)
        for flag in (True, False)
    )
    buyer_counts = purchases[purchases.earlier].item_name.value_counts()
    best_sellers = sorted(
        buyer_counts.index, key=lambda item: (-buyer_counts[item], item)
    )
    hits = []
    for customer, past_items in history.items():
        candidates = [item for item in best_sellers if item not in past_items]
        items = recommendations.item_name.get(customer, set())
        assert items <= set(candidates) and len(items) == min(3, len(candidates))
        assert recommendations.place.get(customer, []) == [1, 2, 3][: len(items)]
        if new_items := holdout.get(customer, set()).intersection(candidates):
            hits.append(
                (bool(new_items & items), bool(new_items.intersection(candidates[:3])))
            )

    model_hit_rate, baseline_hit_rate = np.mean(hits, axis=0)
    assert read_parquet_records(tmp_path / "hit_rates") == [
        pytest.approx(
            {
                "customers": len(hits),
                "model_hit_rate": model_hit_rate,
                "baseline_hit_rate": baseline_hit_rate,
            }
        )
    ]
    assert model_hit_rate > baseline_hit_rate or tables == "awkward"


def test_buyer_sampling_is_uniform_independent_and_reproducible(spark):
    repeat_buyers = [customer for customer in range(100) for _ in range(5)]
    sales = [
        (f"item {item}", customer)
        for item in range(30)
        for customer in [*repeat_buyers, *range(100, 220)]
    ]
    lines = [
        {"item_name": item, "customer_id": customer, "quantity": 1}
        for item, customer in [*sales, ("rare", 7)]
    ]
    diners = make_df(
        spark,
        "diners",
        [
            {"customer_id": customer, "opted_in": customer < 200}
            for customer in range(210)
        ],
    )

    def draw_sample(seed):
        random.shuffle(lines)
        return sorted(
            collect_rows(
                campaigns.sample_buyers(
                    make_df(spark, "pizza_lines", lines), diners, seed
                )
            )
        )

    *sampled_rows, rare_item_row = draw_sample(seed=1)
    assert rare_item_row == ("rare", 1, 7, 1, 1.0)
    assert [(rank, buyer_count) for _, rank, _, buyer_count, _ in sampled_rows] == [
        (n + 1, 200) for n in range(30)
    ] * 30
    assert len({(item, customer) for item, _, customer, *_ in sampled_rows}) == 900
    assert (
        0.45 < np.mean([customer < 100 for _, _, customer, *_ in sampled_rows]) < 0.55
    )
    assert 190 < len({customer for _, _, customer, *_ in sampled_rows}) <= 200
    assert draw_sample(seed=1) == [*sampled_rows, rare_item_row] != draw_sample(seed=2)
