"""Customer lifetime value, spend, repeat purchase and churn reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import age_in_years, days_since
from tillworks.functions.money import (
    RATE_TYPE,
    percentage,
    rounded_ratio,
    safe_divide,
    round_to_cents,
    total,
)
from tillworks.operators.grouping import count_occurrences
from tillworks.operators.ordering import Ranking, exact_percentiles, rank_all
from tillworks.operators.skew import counted_join
from tillworks.periods import INACTIVE_MONTHS, get_activity_cutoff
from tillworks.plans.sales import orders_with_revenue

# A customer with more orders than this is a repeat buyer.
OCCASIONAL_ORDERS = 3

# Ages at or above this value come from placeholder birth dates such as 1900-01-01.
IMPLAUSIBLE_AGE = 110


def compute_lifetime_values(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute total line revenue, rounded to cents, for each known customer with an order line."""
    customer_revenue = (
        orders_with_revenue(orders, order_items, "customer_id")
        .groupBy("customer_id")
        .agg(total("revenue").alias("revenue"))
    )
    account_counts = count_occurrences(customers.select("customer_id"), "accounts")
    return customer_revenue.join(account_counts, "customer_id").select(
        "customer_id",
        round_to_cents(F.expr("revenue * accounts")).alias("lifetime_value"),
    )


def compute_lifetime_value_percentiles(
    lifetime_values: DataFrame, percents: Sequence[int] = range(0, 101, 5)
) -> DataFrame:
    """Compute exact, interpolated lifetime value percentiles and the count of customers with a value."""
    percentiles = exact_percentiles(lifetime_values, "lifetime_value", percents)
    return percentiles.withColumnRenamed("value_count", "customer_count")


def flag_repeat_buyers(
    orders: DataFrame, order_threshold: int = OCCASIONAL_ORDERS
) -> DataFrame:
    """Flag whether each customer id, including null, has more than ``order_threshold`` distinct orders."""
    return orders.groupBy("customer_id").agg(
        (F.count_distinct("order_id") > order_threshold).alias("repeats")
    )


def compute_repeat_rate(
    orders: DataFrame, order_threshold: int = OCCASIONAL_ORDERS
) -> DataFrame:
    """Compute the percentage of buyers who are repeat buyers, or null if there are no orders."""
    return flag_repeat_buyers(orders, order_threshold).agg(
        percentage(F.count_if("repeats"), F.count("*")).alias("pct_repeat_buyers")
    )


def compute_purchase_gaps(orders: DataFrame) -> DataFrame:
    """Compute the mean days between consecutive orders for each customer.

    Only customers with multiple orders, at least one of them dated, are included. The mean is null
    if only one order is dated. The gaps sum to the time between the first and last order, so no
    sort is needed.
    """
    order_spans = orders.groupBy("customer_id").agg(
        F.expr("count(*) AS order_rows"),
        F.expr("count(order_date) - 1 AS gaps"),
        F.expr("datediff(max(order_date), min(order_date)) AS days"),
    )
    return order_spans.filter("order_rows > 1 AND gaps >= 0").select(
        "customer_id",
        rounded_ratio("days", "gaps", RATE_TYPE).alias("avg_days_between_orders"),
    )


def count_churned_customers(
    orders: DataFrame, as_of: date, inactive_months: int = INACTIVE_MONTHS
) -> DataFrame:
    """Count buyers who last ordered over ``inactive_months`` ago. Null customer ids count as one buyer."""
    last_order_dates = orders.groupBy("customer_id").agg(
        F.expr("max(order_date) AS last_order_date")
    )
    is_churned = F.col("last_order_date") < get_activity_cutoff(as_of, inactive_months)
    return last_order_dates.agg(F.count_if(is_churned).alias("churned_customers"))


def get_churned_contacts(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    inactive_months: int = INACTIVE_MONTHS,
) -> DataFrame:
    """Return customers who last ordered over ``inactive_months`` ago, with spend and ``min(email)``."""
    churned_customers = (
        orders.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.expr("max(order_date) AS last_order_date"),
            days_since(F.max("order_date"), as_of).alias("days_inactive"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            total("order_amount").alias("total_spend"),
        )
        .filter(F.col("last_order_date") < get_activity_cutoff(as_of, inactive_months))
    )
    emails = customers.groupBy("customer_id").agg(F.expr("min(email) AS email"))
    return churned_customers.join(emails, "customer_id", "left")


def rank_customers_by_spend(orders: DataFrame) -> DataFrame:
    """Rank customer ids, including null, by descending spend. Ties share a rank; null spend is first."""
    return _build_spend_ranking(orders).rows.drop("running_total")


def get_top_spenders(orders: DataFrame, percent: int = 10) -> DataFrame:
    """Return the top ``percent`` of customers by spend, including ties at the cutoff, with revenue shares."""
    ranking = _build_spend_ranking(orders.dropna(subset="order_amount"))
    max_rank = (ranking.row_count * percent + 99) // 100
    total_revenue = F.lit(ranking.grand_total)
    return ranking.rows.filter(F.col("rank") <= max_rank).select(
        "customer_id",
        "total_spend",
        "rank",
        safe_divide("total_spend", total_revenue).alias("revenue_share"),
        safe_divide("running_total", total_revenue).alias("cumulative_share"),
    )


def _build_spend_ranking(orders: DataFrame) -> Ranking:
    customer_spend = orders.groupBy("customer_id").agg(
        total("order_amount").alias("total_spend")
    )
    return rank_all(
        customer_spend,
        "total_spend",
        summing="total_spend",
        descending=True,
        spread=["customer_id"],
    )


def compute_spend_by_demographics(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and spend by gender and ten-year age band as of the order date."""
    daily_spend = orders.groupBy("customer_id", "order_date").agg(
        F.expr("count(*) AS order_rows"), total("order_amount").alias("amount")
    )
    demographics = customers.select("customer_id", "dob", "gender")
    age_band = F.expr(
        f"if(age >= 0 AND age < {IMPLAUSIBLE_AGE}, age div 10 * 10, NULL)"
    )
    return (
        counted_join(daily_spend, demographics, "customer_id", left_keys=orders)
        .withColumn("age", age_in_years("dob", "order_date"))
        .groupBy(age_band.alias("age_band"), "gender")
        .agg(
            F.expr("sum(order_rows * matches) AS order_rows"),
            F.expr("count(DISTINCT customer_id) AS buyer_count"),
            total(F.expr("amount * matches")).alias("total_amount"),
        )
    )
