"""Shared joins and aggregations of orders and order items, used by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import truncate_to_month
from tillworks.functions.money import line_revenue, matched_revenue, total
from tillworks.operators.skew import skew_join, counted_join

LINE_COLUMNS = ("order_id", "product_id", "quantity", "unit_price")


def order_month(name: str = "month") -> Column:
    return truncate_to_month("order_date").alias(name)


def orders_with_revenue(
    orders: DataFrame, order_items: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return ``order_id``, ``columns``, ``line_count`` and ``revenue`` per order row with items.

    Line items are pre-aggregated, so the join shuffles one row per order and can't fan out.
    """
    totals = order_items.groupBy("order_id").agg(
        F.expr("count(*) AS line_count"), total(line_revenue()).alias("revenue")
    )
    return skew_join(orders.select("order_id", *columns), totals, "order_id")


def join_lines_to_orders(
    order_items: DataFrame, orders: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner join line items to orders, adding the order's ``columns`` and a ``matches`` count."""
    lines = order_items.select(*LINE_COLUMNS)
    return counted_join(lines, orders.select("order_id", *columns), "order_id")


def aggregate_category_sales(
    order_items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    *columns: Column | str,
    keep_unlisted: bool = False,
) -> DataFrame:
    """Aggregate ``line_count`` and ``revenue`` by ``order_id``, ``category`` and order ``columns``.

    Line items with no matching product are dropped, unless ``keep_unlisted`` is set, in which case
    they get a null category.
    """
    lines = counted_join(
        order_items.select(*LINE_COLUMNS),
        products.select("product_id", "category"),
        "product_id",
        "left" if keep_unlisted else "inner",
    )

    def aggregate_by_category(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id", "category").agg(
            F.expr("sum(matches) AS line_count"),
            total(matched_revenue()).alias("revenue"),
        )

    order_details = orders.select("order_id", *columns)
    sales = counted_join(
        lines,
        order_details,
        "order_id",
        left_keys=order_items,
        condense=aggregate_by_category,
    )
    scaled_metrics = {
        name: F.expr(f"{name} * matches") for name in ("line_count", "revenue")
    }
    return sales.withColumns(scaled_metrics).drop("matches")


def get_purchases(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each purchase's order, customer, product and date, all non-null. Rows may repeat."""
    lines = order_items.select("order_id", "product_id").dropna()
    customer_orders = orders.select("order_id", "customer_id", "order_date").dropna()
    joined = counted_join(
        lines, customer_orders, "order_id", condense=lambda df: df.distinct()
    )
    return joined.select("order_id", "customer_id", "product_id", "order_date")
