"""Revenue trends and average order value by segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import (
    CENTS_TYPE,
    TOTAL_TYPE,
    matched_revenue,
    percentage,
    rounded_ratio,
    round_to_cents,
    sum_or_zero,
)
from tillworks.operators.skew import skew_join, counted_join
from tillworks.operators.timelines import with_previous_month
from tillworks.plans.customers import OCCASIONAL_ORDERS, flag_repeat_buyers
from tillworks.plans.sales import (
    aggregate_category_sales,
    join_lines_to_orders,
    order_month,
    orders_with_revenue,
)


def compute_monthly_revenue(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Sum line revenue per calendar month, rounded to cents. Undated orders get a null month."""
    return (
        orders_with_revenue(orders, order_items, order_month())
        .groupBy("month")
        .agg(round_to_cents(F.sum("revenue")).alias("total_revenue"))
    )


def compute_revenue_trend(monthly_revenue: DataFrame) -> DataFrame:
    """Add month-over-month change and year-to-date totals to ``compute_monthly_revenue`` output.

    Rows with a null month or revenue are dropped.
    """
    ytd_window = Window.partitionBy(F.year("month")).orderBy("month")
    change = F.expr("total_revenue - previous_revenue")
    return with_previous_month(
        monthly_revenue.dropna(), "total_revenue", "previous_revenue"
    ).withColumns(
        {
            "change_pct": percentage(change, "previous_revenue", CENTS_TYPE),
            "year_to_date": F.sum("total_revenue").over(ytd_window),
        }
    )


def compute_change_drivers(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Decompose each month's revenue change from the previous calendar month into its drivers.

    A product is active in a month if its net units are positive. If it is active in both months,
    the volume effect is its change in units at the previous average price, and the price effect is
    the remainder. Otherwise, its entire change is attributed to started, stopped or other.
    """
    priced_lines = order_items.dropna(subset=["quantity", "unit_price"])
    product_changes = (
        join_lines_to_orders(
            priced_lines, orders.dropna(subset="order_date"), order_month("sold")
        )
        .groupBy("product_id", "sold")
        .agg(
            F.expr("sum(quantity * matches) AS n"),
            F.sum(matched_revenue()).alias("amount"),
        )
        .selectExpr(
            "*", "stack(2, sold, true, add_months(sold, 1), false) AS (month, is_own)"
        )
        .groupBy("product_id", "month")
        .agg(
            F.expr("any(is_own) AS has_lines"),
            F.expr("sum(if(is_own, n, 0)) AS units"),
            F.expr("sum(if(is_own, 0, n)) AS old_units"),
            sum_or_zero(F.expr("if(is_own, 0, amount)")).alias("old_revenue"),
            sum_or_zero(F.expr("if(is_own, amount, -amount)")).alias("change"),
        )
    )
    # Scale by 100 so that rounding to two decimals keeps four decimals of the original amount.
    scaled_volume_effect = rounded_ratio(
        F.expr("old_revenue * (units - old_units) * 100"), "old_units"
    )
    effects = {
        "volume_effect": "if(units > 0 AND old_units > 0, volume, 0)",
        "price_effect": "if(units > 0 AND old_units > 0, change - volume, 0)",
        "started_effect": "if(units > 0 AND old_units <= 0, change, 0)",
        "stopped_effect": "if(units <= 0 AND old_units > 0, change, 0)",
        "other_effect": "if(units <= 0 AND old_units <= 0, change, 0)",
    }
    return (
        product_changes.withColumn(
            "volume", (scaled_volume_effect / 100).cast(TOTAL_TYPE)
        )
        .groupBy("month")
        .agg(
            F.expr("any(has_lines) AS has_lines"),
            sum_or_zero("change").alias("revenue_change"),
            *(sum_or_zero(F.expr(expr)).alias(name) for name, expr in effects.items()),
        )
        .filter("has_lines")
        .drop("has_lines")
    )


def compute_order_value_by_category(
    orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the average spend per order in each category.

    An order counts in every category it has a line in.
    """
    per_category = aggregate_category_sales(order_items, products, orders).groupBy(
        "category"
    )
    return per_category.agg(
        rounded_ratio(F.sum("revenue"), F.count("*")).alias("avg_order_value")
    )


def compute_order_value_by_customer_group(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame, *columns: str
) -> DataFrame:
    """Return the order count and average order value, grouped by the given customer ``columns``."""
    order_revenue = orders_with_revenue(orders, order_items, "customer_id")
    customer_groups = customers.select("customer_id", *columns)
    return (
        counted_join(order_revenue, customer_groups, "customer_id", left_keys=orders)
        .groupBy(*columns)
        .agg(*_order_value_aggregates(F.expr("revenue * matches")))
    )


def compute_order_value_by_buyer_type(
    orders: DataFrame, order_items: DataFrame, order_threshold: int = OCCASIONAL_ORDERS
) -> DataFrame:
    """Return the average order value of repeat, occasional and unknown (null id) buyers."""
    order_revenue = orders_with_revenue(orders, order_items, "customer_id")
    buyers = flag_repeat_buyers(orders, order_threshold)
    buyer_type = F.expr(
        "CASE repeats WHEN true THEN 'repeat' WHEN false THEN 'occasional' END"
    )
    return (
        skew_join(order_revenue, buyers, "customer_id", "left", left_keys=orders)
        .groupBy(F.coalesce(buyer_type, F.lit("unknown")).alias("customer_type"))
        .agg(
            F.expr("count(DISTINCT customer_id) AS customer_count"),
            *_order_value_aggregates("revenue"),
        )
    )


def _order_value_aggregates(revenue: Column | str) -> list[Column]:
    order_count = F.count_distinct("order_id")
    return [
        order_count.alias("order_count"),
        rounded_ratio(F.sum(revenue), order_count).alias("avg_order_value"),
    ]
