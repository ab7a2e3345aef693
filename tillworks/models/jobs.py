"""Model job entry points. The default cutoffs hold out the end of the closed year for evaluation.

For live predictions, set ``cutoff`` to the last date covered by the tables.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import shift_months_preserving_month_end
from tillworks.models import (
    backtests,
    buying,
    clusters,
    forecast,
    recommendations,
    sentiment,
)
from tillworks.operators.grouping import union_all
from tillworks.periods import YEAR_END
from tillworks.plans.sales import get_purchases
from tillworks.session import run_concurrently
from tillworks.sources.data_folder import DataFolder
from tillworks.sources.scratch import materialize, temporary_steps

LAST_QUARTER_CUTOFF = shift_months_preserving_month_end(YEAR_END, -3)
LAST_HALF_YEAR_CUTOFF = shift_months_preserving_month_end(YEAR_END, -6)


def customer_clusters(
    spark: SparkSession, folder: str, *, as_of: date = YEAR_END
) -> DataFrame:
    """Cluster customers into five segments, numbered by ascending mean spend."""
    return clusters.cluster_customers(DataFolder(spark, folder).orders, as_of)


def churn_prediction(
    spark: SparkSession, folder: str, *, cutoff: date = LAST_QUARTER_CUTOFF
) -> DataFrame:
    """Return each customer's churn probability (no orders for three months) and actual outcome."""
    return buying.churn_probabilities(DataFolder(spark, folder).orders, cutoff)


def future_spend_prediction(
    spark: SparkSession, folder: str, *, cutoff: date = LAST_HALF_YEAR_CUTOFF
) -> DataFrame:
    """Return each customer's predicted and actual spend for the next six months."""
    return buying.expected_spend(DataFolder(spark, folder).orders, cutoff)


def review_sentiment(
    spark: SparkSession, folder: str, *, cutoff: date = LAST_HALF_YEAR_CUTOFF
) -> DataFrame:
    """Score the sentiment of each review's text, including reviews without a rating."""
    return sentiment.scores(DataFolder(spark, folder).reviews, cutoff)


def revenue_forecast(
    spark: SparkSession,
    folder: str,
    *,
    cutoff: date = LAST_QUARTER_CUTOFF,
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily revenue per category, by default for the next four weeks."""
    tables = DataFolder(spark, folder)
    predictions = forecast.daily_revenue(
        tables.order_items, tables.orders, tables.products, cutoff, days
    )
    return predictions.drop("baseline_revenue")


def product_recommendations(
    spark: SparkSession,
    folder: str,
    *,
    cutoff: date = LAST_HALF_YEAR_CUTOFF,
    places: int = 5,
) -> DataFrame:
    """Recommend the products each customer is most likely to buy, excluding past purchases."""
    tables = DataFolder(spark, folder)
    return recommendations.offers(tables.order_items, tables.orders, cutoff, places)


def model_backtests(
    spark: SparkSession, folder: str, *, as_of: date = YEAR_END
) -> DataFrame:
    """Backtest each model on the most recent months to validate it before use.

    Data after ``as_of`` is excluded. Baseline metrics evaluate a naive predictor: each category's
    recent mean, or the most popular products.
    """
    tables = DataFolder(spark, folder)
    quarter_cutoff = shift_months_preserving_month_end(as_of, -3)
    half_year_cutoff = shift_months_preserving_month_end(as_of, -6)
    sales_tables = tables.order_items, tables.orders
    tasks = (
        partial(buying.churn_probabilities, tables.orders, quarter_cutoff),
        partial(buying.expected_spend, tables.orders, half_year_cutoff),
        partial(
            sentiment.scores,
            tables.reviews.filter(F.col("review_date") <= as_of),
            half_year_cutoff,
        ),
        partial(forecast.daily_revenue, *sales_tables, tables.products, quarter_cutoff),
        partial(_hit_rates, *sales_tables, half_year_cutoff, as_of),
    )
    churn, spend, reviews, revenue, hit_rates = run_concurrently(spark, tasks)
    metrics_by_job = {
        churn_prediction: [
            backtests.evaluate_probabilities(churn, "churn_probability", "churned")
        ],
        future_spend_prediction: [
            backtests.evaluate_amounts(spend, "predicted_spend", "actual_spend")
        ],
        review_sentiment: [
            backtests.evaluate_probabilities(
                reviews.filter("held_out"), "sentiment", "label"
            )
        ],
        revenue_forecast: [
            backtests.evaluate_amounts(revenue, "forecast_revenue", "actual_revenue"),
            backtests.label_as_baseline(
                backtests.evaluate_amounts(
                    revenue, "baseline_revenue", "actual_revenue"
                )
            ),
        ],
        product_recommendations: [hit_rates],
    }
    return union_all(
        union_all(metrics).selectExpr(f"'{job.__name__}' AS model", "*")
        for job, metrics in metrics_by_job.items()
    )


def _hit_rates(
    order_items: DataFrame, orders: DataFrame, cutoff: date, until: date
) -> DataFrame:
    """Evaluate the recommender and baseline, joining items to orders once for train and test."""
    spark = orders.sparkSession
    order_date = F.col("order_date")
    with temporary_steps(spark) as checkpoint:
        purchases = checkpoint(
            get_purchases(order_items, orders.filter(order_date <= until))
        )
        history = recommendations.build_purchase_history(
            purchases.filter(order_date <= cutoff), checkpoint
        )
        recommend = partial(recommendations.best_offers, history)
        model_metrics, baseline_metrics = (
            backtests.evaluate_recommendations(
                predictions, purchases.filter(order_date > cutoff)
            )
            for predictions in run_concurrently(
                spark, [recommend, partial(recommend, use_rules=False)]
            )
        )
        return materialize(
            model_metrics.unionByName(backtests.label_as_baseline(baseline_metrics))
        )
