"""Test that models beat baselines on held-out data, avoid data leakage and handle edge cases."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, query_duckdb, normalize_rows
from tests.shops import write_shop
from tillworks.models import (
    buying,
    clusters,
    forecast,
    jobs,
    recommendations,
    sentiment,
)
from tillworks.plans import sales
from tillworks.schema import REVIEWS
from tillworks.session import create_small_dataframe
from tillworks.sources.data_folder import DataFolder

JUNE = date(2024, 6, 30)
SEPTEMBER = date(2024, 9, 30)
ORDER_COLUMNS = (
    "order_id string, customer_id string, order_date date, order_amount decimal(18,4)"
)


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.01")


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    return (
        (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(scores) - n_pos)
    )


def test_clusters_are_compact_and_ordered_by_spend(spark, sample):
    customers = (
        jobs.customer_clusters(spark, sample).toPandas().astype({"monetary": float})
    )
    features = np.log(
        [1 + customers.recency, customers.frequency, 1 + customers.monetary.clip(0)]
    ).T
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[customers.cluster == i].mean(axis=0) for i in range(1, 6)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest + 1 == customers.cluster).mean() >= 0.99
    assert ((features - centroids[customers.cluster - 1]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()
    assert customers.groupby("cluster").monetary.mean().is_monotonic_increasing


@pytest.mark.parametrize("amounts", [[5], [-5, 10, 1000], [1, 2, 3, 1000, 100_000]])
def test_few_distinct_feature_vectors_get_separate_clusters(spark, amounts):
    order_amounts = [amounts[0]] * 200 + amounts
    orders = [(None, str(i), JUNE, amount) for i, amount in enumerate(order_amounts)]
    clusters_df = clusters.cluster_customers(
        create_small_dataframe(spark, orders, ORDER_COLUMNS), SEPTEMBER
    )
    assert_same_rows(
        clusters_df.select("cluster", "monetary").distinct(), enumerate(amounts, 1)
    )


def test_churn_model_beats_recency_baseline(spark, sample):
    expected_sql = """
        SELECT customer_id, DATE '2024-09-30' - max(order_date) FILTER (known) AS idle,
               bool_and(known)
        FROM (SELECT *, order_date <= '2024-09-30' AS known FROM shop_orders)
        WHERE customer_id IS NOT NULL AND order_date <= '2024-12-31'
        GROUP BY customer_id HAVING idle IS NOT NULL ORDER BY customer_id"""
    expected = query_duckdb(sample, expected_sql)
    predictions = jobs.churn_prediction(spark, sample).orderBy("customer_id").toPandas()
    assert_same_rows(
        predictions[["customer_id", "churned"]], expected.drop(columns="idle")
    )
    baseline_auc = compute_roc_auc(expected.idle.astype(int), predictions.churned)
    assert (
        compute_roc_auc(predictions.churn_probability, predictions.churned)
        > baseline_auc
    )
    assert (
        (predictions.churn_probability - predictions.churned) ** 2
    ).mean() < 0.7 * predictions.churned.var()


def test_predicted_spend_approximates_actual_ranking_and_total(spark, sample):
    expected_sql = """
        SELECT customer_id, coalesce(sum(order_amount) FILTER (known), 0),
               coalesce(sum(order_amount) FILTER (NOT known), 0)
        FROM (SELECT *, order_date <= '2024-06-30' AS known FROM shop_orders)
        WHERE customer_id IS NOT NULL AND order_date <= '2024-12-31'
        GROUP BY customer_id HAVING bool_or(known)"""
    predictions = jobs.future_spend_prediction(spark, sample).toPandas()
    assert_same_rows(
        predictions.drop(columns="predicted_spend"), query_duckdb(sample, expected_sql)
    )
    actual = predictions.actual_spend.astype(float)
    assert predictions.predicted_spend.rank().corr(actual.rank()) > 0.6
    assert 0.7 < predictions.predicted_spend.sum() / actual.sum() < 1.4


def test_returns_predictions_with_insufficient_training_history(spark):
    orders_df = create_small_dataframe(
        spark, [("1", "a", JUNE, -5), ("2", "b", JUNE, None)], ORDER_COLUMNS
    )
    churn_rows = buying.churn_probabilities(orders_df, JUNE).collect()
    assert [0 < row.churn_probability < 1 for row in churn_rows] == [True, True]
    assert [
        row.predicted_spend for row in buying.expected_spend(orders_df, JUNE).collect()
    ] == [0, 0]


def test_sentiment_has_high_auc_on_held_out_reviews(spark, sample):
    held_out = jobs.review_sentiment(spark, sample).where("held_out").toPandas()
    assert len(held_out) > 300
    assert compute_roc_auc(held_out.sentiment, held_out.label == 1) > 0.9


def test_sentiment_uses_full_text_and_is_case_insensitive(spark):
    # These reviews are synthetic test data.
    rated = [(5.0, "not bad"), (4.0, "good"), (1.0, "not good"), (2.0, "bad")]
    unrated = ["not bad", "NOT Bad", "not good", "... " * 10_000 + "not good"]
    rows = [(None, None, None, rating, text, JUNE) for rating, text in rated]
    rows += [(str(i), None, None, None, text, None) for i, text in enumerate(unrated)]
    reviews_df = create_small_dataframe(spark, rows, REVIEWS.schema.toDDL())
    scored_df = (
        sentiment.scores(reviews_df, JUNE).where("label IS NULL").orderBy("review_id")
    )
    lowercase_score, mixed_case_score, short_score, long_score = (
        row.sentiment for row in scored_df.collect()
    )
    assert lowercase_score == mixed_case_score > 0.5 > short_score == long_score

    positive_only_df = sentiment.scores(reviews_df.where("rating > 3"), JUNE)
    assert normalize_rows(positive_only_df.select("sentiment").distinct()) == [(0.5,)]


def compute_forecast_errors(spark, data_dir, cutoff):
    """Return the total absolute errors of the forecast and a trailing four-week mean baseline."""
    daily_sql = f"""
        SELECT category, order_date, sum(unit_price * quantity)::DOUBLE AS revenue
        FROM shop_order_items
        JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
        WHERE category IS NOT NULL AND order_date - DATE '{cutoff}' BETWEEN -27 AND 28
        GROUP BY ALL HAVING revenue <> 0"""
    daily = query_duckdb(data_dir, daily_sql)
    predictions = jobs.revenue_forecast(spark, data_dir, cutoff=cutoff).toPandas()
    actual = predictions["actual_revenue"] = predictions.actual_revenue.astype(float)
    assert (predictions.groupby("category").forecast_date.nunique() == 28).all()
    assert_same_rows(
        predictions[actual != 0].iloc[:, :3], daily[daily.order_date > cutoff]
    )

    trailing_mean = (
        daily[daily.order_date <= cutoff].groupby("category").revenue.sum() / 28
    )
    baseline = predictions.category.map(trailing_mean.astype(float)).fillna(0)
    return (predictions.forecast_revenue - actual).abs().sum(), (
        baseline - actual
    ).abs().sum()


def test_forecast_beats_trailing_mean_at_each_quarter_end(spark, samples):
    quarter_ends = date(2023, 12, 31), date(2024, 3, 31), JUNE, SEPTEMBER
    results = [
        compute_forecast_errors(spark, str(samples / "sf0.1"), cutoff)
        for cutoff in quarter_ends
    ]
    errors, baseline_errors = np.transpose(results)
    assert (errors < baseline_errors).all()
    assert errors.sum() < 0.9 * baseline_errors.sum()


def test_line_count_forecast_captures_weekly_and_yearly_seasonality():
    weekly_pattern = np.array([1, 1, 1, 1, 2, 3, 5]) * 1e6
    history = np.tile(weekly_pattern, 56)
    assert forecast.forecast_line_counts(history, 10) == pytest.approx(
        np.resize(weekly_pattern, 10), rel=1e-3
    )
    history[28:56] *= 1.5
    assert forecast.forecast_line_counts(history, 7) == pytest.approx(
        1.5 * weekly_pattern, rel=1e-3
    )


def test_yearly_seasonality_uses_all_years_and_tolerates_zero_sales_day():
    history = np.full(28 + 2 * 364, 1e6)
    history[28:56] *= 2
    assert forecast.forecast_line_counts(history, 7) == pytest.approx(
        [2**0.5 * 1e6] * 7, rel=1e-3
    )
    history[364 + 3] = 0
    assert forecast.forecast_line_counts(history, 7) == pytest.approx(
        [2**0.5 * 1e6] * 7, rel=0.02
    )


def test_forecast_beats_baseline_by_ten_percent_on_million_order_items(spark, samples):
    """Bootstrap the orders to five times the sample size, resampling their dates independently.

    Dates are jittered by whole weeks to preserve weekly seasonality and smooth out sample noise.
    """
    shop = DataFolder(spark, samples / "sf0.1")
    rng = np.random.default_rng(0)
    source_orders = shop.orders.select("order_id", "order_date").dropna().toPandas()
    source_orders = source_orders.sort_values(
        ["order_id", "order_date"]
    ).drop_duplicates("order_id")
    order_count = 5 * len(source_orders)
    order_dates = rng.choice(
        source_orders.order_date.to_numpy("datetime64[D]"), order_count
    )
    resampled = {
        "order_id": rng.choice(source_orders.order_id, order_count),
        "new_id": np.arange(order_count).astype(str),
        "order_date": order_dates + 7 * rng.integers(-1, 2, order_count),
    }
    orders_df = spark.createDataFrame(pa.table(resampled))
    order_items_df = shop.order_items.join(orders_df, "order_id").withColumn(
        "order_id", F.col("new_id")
    )
    assert order_items_df.count() > 1_000_000
    forecast_df = forecast.daily_revenue(
        order_items_df,
        orders_df.withColumn("order_id", F.col("new_id")),
        shop.products,
        SEPTEMBER,
    )
    error_exprs = (
        f"sum(abs({prefix}_revenue - actual_revenue))"
        for prefix in ("forecast", "baseline")
    )
    error, baseline_error = forecast_df.selectExpr(*error_exprs).first()
    assert error <= 0.9 * baseline_error


def get_purchases_between(data_dir, start, end):
    query = f"""SELECT customer_id, list(DISTINCT product_id)
               FROM shop_order_items JOIN shop_orders USING (order_id)
               WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
                 AND order_date BETWEEN '{start}' AND '{end}' GROUP BY ALL"""
    return {
        customer: set(products)
        for customer, products in query_duckdb(data_dir, query).values
    }


def get_validated_recommendations(spark, data_dir):
    """Return purchases and recommendations per customer, asserting full lists of unpurchased items."""
    history = get_purchases_between(data_dir, date.min, JUNE)
    catalog = set().union(*history.values())
    recs = {customer: {} for customer in history}
    for customer, rank, product in jobs.product_recommendations(
        spark, data_dir
    ).collect():
        recs[customer][product] = rank
    for customer, product_ranks in recs.items():
        candidates = catalog - history[customer]
        assert product_ranks.keys() <= candidates
        assert sorted(product_ranks.values()) == list(
            range(1, min(5, len(candidates)) + 1)
        )
    return history, recs


def test_recommendations_are_personalized_and_match_or_beat_popularity_baseline(
    spark, sample
):
    history, recs = get_validated_recommendations(spark, sample)
    buyer_counts = pd.Series(
        [product for purchased in history.values() for product in purchased]
    ).value_counts()
    popular = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [p for p in popular if p not in purchased][:5]
        for customer, purchased in history.items()
    }
    held_out = get_purchases_between(sample, JUNE + timedelta(1), "2024-12-31")

    def count_hits(customer_recs):
        return sum(
            bool(held_out.get(customer, set()) & set(items))
            for customer, items in customer_recs.items()
        )

    assert count_hits(recs) >= count_hits(baseline)
    assert (
        sum(set(recs[customer]) != set(baseline[customer]) for customer in history)
        > len(history) / 2
    )


def test_recommendations_are_complete_on_edge_case_data(at_scale, awkward_shop):
    get_validated_recommendations(at_scale, awkward_shop)


def brute_force_recommendations(baskets):
    """Yield each customer's top five unpurchased products from ``(customer, products)`` orders."""
    histories = defaultdict(set)
    pair_counts = defaultdict(Counter)
    for customer, products in baskets:
        histories[customer].update(products)
        for a, b in permutations(set(products), 2):
            pair_counts[a][b] += 1
    buyer_counts = Counter(
        product for purchased in histories.values() for product in purchased
    )
    popularity = {
        product: count / buyer_counts.total() for product, count in buyer_counts.items()
    }

    def compute_lift(a, b):
        excess_rate = (pair_counts[a][b] - pair_counts[a].total() * popularity[b]) / (
            pair_counts[a].total() + 50
        )
        return (
            int(excess_rate * 1e6)
            if pair_counts[a][b] >= 3 and excess_rate >= 0.005
            else 0
        )

    for customer, purchased in histories.items():
        candidates = popularity.keys() - set(purchased)
        lifts = {
            b: sum(compute_lift(a, b) for a in purchased) / 1e6 / len(purchased) ** 0.75
            for b in candidates
        }
        ranked = sorted(
            (-popularity[b] - lifts[b], -buyer_counts[b], b) for b in candidates
        )
        yield from ((customer, rank, b) for rank, (*_, b) in enumerate(ranked[:5], 1))


def recommend_from_baskets(spark, baskets):
    order_items = [
        (str(i), product)
        for i, (_, products) in enumerate(baskets)
        for product in products
    ]
    orders = [(str(i), customer, JUNE, 1) for i, (customer, _) in enumerate(baskets)]
    return recommendations.offers(
        create_small_dataframe(
            spark, order_items, "order_id string, product_id string"
        ),
        create_small_dataframe(spark, orders, ORDER_COLUMNS),
        JUNE,
    )


@pytest.mark.parametrize("piece", [3, 10_000])
def test_recommendations_match_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(recommendations, "_PIECE", piece)
    rng = random.Random(0)
    products = [f"p{i}" for i in range(60)]
    baskets = [
        (str(rng.randrange(120)), rng.choices(products, range(1, 61), k=basket_size))
        for basket_size in [1, 2, 5, 10] * 60 + [80, 300, 10_000]
    ]
    assert_same_rows(
        recommend_from_baskets(spark, baskets), brute_force_recommendations(baskets)
    )


@pytest.mark.parametrize("products", [10_000, 10_001])
def test_association_rules_are_independent_of_purchase_history_length(spark, products):
    adjacent_pairs = [[f"p{i}", f"p{i + 1}"] for i in range(products - 1)]
    baskets = [(customer, pair) for customer in "abc" for pair in adjacent_pairs] + [
        ("d", ["p5000"])
    ]
    recs_df = (
        recommend_from_baskets(spark, baskets)
        .where("customer_id = 'd'")
        .select("place", "product_id")
    )
    assert_same_rows(recs_df, enumerate(["p4999", "p5001", "p0", "p1", "p10"], 1))


def test_recommends_remaining_products_when_customer_purchased_nearly_all(spark):
    rows = [("big", f"p{i}") for i in range(25_000)] + [("small", "y"), ("small", "z")]
    order_items_df = create_small_dataframe(
        spark, rows, "order_id string, product_id string"
    )
    orders_df = create_small_dataframe(
        spark, [("big", "guest", JUNE, 1), ("small", "a", JUNE, 1)], ORDER_COLUMNS
    )
    recs_df = recommendations.offers(order_items_df, orders_df, JUNE).where(
        "customer_id = 'guest'"
    )
    assert_same_rows(recs_df, [("guest", 1, "y"), ("guest", 2, "z")])


PREDICTIONS = {
    "churn": lambda shop, orders: buying.churn_probabilities(orders, JUNE).drop(
        "churned"
    ),
    "spend": lambda shop, orders: buying.expected_spend(orders, JUNE).drop(
        "actual_spend"
    ),
    "offers": lambda shop, orders: recommendations.offers(
        shop.order_items, orders, JUNE
    ),
    "revenue": lambda shop, orders: forecast.daily_revenue(
        shop.order_items, orders, shop.products, JUNE
    ).drop("actual_revenue"),
}


@pytest.mark.parametrize("name", PREDICTIONS)
def test_orders_after_cutoff_do_not_leak_into_predictions(spark, small_shop, name):
    shop = DataFolder(spark, small_shop)
    full_data_predictions = normalize_rows(PREDICTIONS[name](shop, shop.orders))
    assert full_data_predictions and not {None, "NaN"} & {
        row[-1] for row in full_data_predictions
    }
    train_orders_df = shop.orders.where(F.col("order_date") <= JUNE)
    assert_same_rows(PREDICTIONS[name](shop, train_orders_df), full_data_predictions)


def test_ratings_after_cutoff_do_not_leak_into_sentiment(spark, small_shop):
    reviews_df = DataFolder(spark, small_shop).reviews
    flipped_rating = F.expr(f"if(review_date <= '{JUNE}', rating, 6 - rating)")
    flipped_df = reviews_df.withColumn("rating", flipped_rating)
    assert_same_rows(
        *(sentiment.scores(df, JUNE).drop("label") for df in (reviews_df, flipped_df))
    )


def test_backtests_score_every_model(spark, sample):
    scores = {
        row[:2]: row.value for row in jobs.model_backtests(spark, sample).collect()
    }
    assert len(scores) == 12
    assert scores["churn_prediction", "brier_skill"] > 0.3
    assert scores["review_sentiment", "accuracy"] > 0.85
    assert scores["future_spend_prediction", "total_ratio"] == pytest.approx(1, abs=0.3)
    assert 0.1 < scores["product_recommendations", "hit_rate"] < 1
    recs_model = "product_recommendations"
    revenue_model = "revenue_forecast"
    assert scores[recs_model, "hit_rate"] > scores[recs_model, "baseline_hit_rate"]
    assert (
        scores[revenue_model, "relative_error"]
        < scores[revenue_model, "baseline_relative_error"]
    )


def test_backtests_reuse_purchases_for_recommendations_and_baseline(spark, tmp_path):
    rng = random.Random(1)
    products = [f"p{i}" for i in range(60)]
    baskets = [
        (str(rng.randrange(120)), rng.choices(products, range(1, 61), k=basket_size))
        for basket_size in [80] + [1, 2, 5, 10] * 90
    ]
    train, test = baskets[:240], baskets[240:330]
    order_dates = (
        [JUNE] * 240
        + [date(2024, 7, 1), date(2024, 12, 31)] * 45
        + [date(2025, 1, 1)] * 31
    )
    tables = {"shop_orders": [], "shop_order_items": []}
    for order_id, ((customer, items), order_date) in enumerate(
        zip(baskets, order_dates, strict=True)
    ):
        tables["shop_orders"].append(
            (str(order_id), order_date, customer, None, "COD", "Delivered")
        )
        tables["shop_order_items"] += [
            (None, str(order_id), item, 1, None) for item in items
        ]

    with (
        mock.patch.object(sales, "counted_join", wraps=sales.counted_join) as join_spy,
        mock.patch.object(
            recommendations, "rank_all", wraps=recommendations.rank_all
        ) as rank_spy,
    ):
        scores_df = jobs.model_backtests(spark, write_shop(tmp_path, tables))
    metrics = {row.metric: row.value for row in scores_df.collect()}

    train_pairs, test_pairs = (
        {(c, p) for c, items in split for p in items} for split in (train, test)
    )
    buyer_counts = Counter(p for _, p in train_pairs)
    customers = {c for c, _ in train_pairs}
    ranked = sorted(buyer_counts, key=lambda p: (-buyer_counts[p], p))
    candidates = {
        c: [p for p in ranked if (c, p) not in train_pairs] for c in customers
    }
    recs_by_metric = {
        "hit_rate": {(c, p) for c, _, p in brute_force_recommendations(train)},
        "baseline_hit_rate": {(c, p) for c in customers for p in candidates[c][:5]},
    }
    for metric, pairs in recs_by_metric.items():
        hits = {c for c, _ in pairs & test_pairs}
        assert hits and metrics[metric] == round(len(hits) / len(customers), 6)
    assert (
        sum("customer_id" in call.args[1].columns for call in join_spy.call_args_list)
        == 1
    )
    assert rank_spy.call_count == 1


def test_backtests_ignore_reviews_after_as_of_date(spark, small_datasets, tmp_path):
    as_of = date(2023, 12, 31)
    past_reviews = [
        row for row in small_datasets["shop_reviews"] if row[-1] and row[-1] <= as_of
    ]
    shops = [
        write_shop(tmp_path / str(len(rows)), {"shop_reviews": rows})
        for rows in (past_reviews, small_datasets["shop_reviews"])
    ]
    as_of_scores_df, full_scores_df = (
        jobs.model_backtests(spark, shop, as_of=as_of).dropna() for shop in shops
    )
    assert not as_of_scores_df.isEmpty()
    assert_same_rows(as_of_scores_df, full_scores_df)


def test_empty_dataset_produces_no_predictions(spark, empty_shop):
    assert jobs.customer_clusters(spark, empty_shop).isEmpty()
    assert {row.value for row in jobs.model_backtests(spark, empty_shop).collect()} == {
        None
    }
