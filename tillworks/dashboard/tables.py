"""Denormalized tables that let the dashboard avoid joins at query time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.cells import finite_or_null
from tillworks.functions.money import TOTAL_TYPE, line_revenue, total
from tillworks.operators.grouping import min_row_per_key
from tillworks.operators.sizing import can_broadcast
from tillworks.operators.skew import skew_join, find_hot_keys
from tillworks.periods import get_activity_cutoff
from tillworks.plans.sales import aggregate_category_sales, order_month
from tillworks.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, ShopTables, Table

_ORDER_DETAIL_COLUMNS = ("order_date", "customer_id", "payment_method", "order_status")
_REGION_COLUMNS = ("country", "state")


def sales_facts(shop: ShopTables) -> DataFrame:
    """Return one row per order line, enriched with order, product and customer attributes.

    Attributes are null if the parent row is missing. Duplicate parent keys resolve to the first row
    when sorted by the table's columns. The output is partitioned by ``order_month``, and months that
    are too large for one task are split across partitions.
    """
    orders = _enrich_orders_with_region(shop)
    order_items = skew_join(
        shop.order_items,
        _deduplicate_by_key(shop, PRODUCTS, "category"),
        "product_id",
        "left",
    )
    order_columns = (
        "order_date",
        "order_month",
        "customer_id",
        "payment_method",
        "order_status",
    )
    detail_columns = *order_columns, "category", *_REGION_COLUMNS
    rebalanced = (
        skew_join(order_items, orders, "order_id", "left", left_keys=shop.order_items)
        .withColumn("order_month", order_month())
        .select(*ORDER_ITEMS.columns, *detail_columns)
        .hint("rebalance", "order_month")
        .sortWithinPartitions("order_month")
    )
    # Revenue is a wide decimal, so compute it after the rows are shuffled and sorted for the write.
    revenue = line_revenue().cast(TOTAL_TYPE).alias("line_revenue")
    return rebalanced.select(*ORDER_ITEMS.columns, revenue, *detail_columns)


def _enrich_orders_with_region(shop: ShopTables) -> DataFrame:
    """Deduplicate orders by ID and add the customer's country and state.

    If the customer join requires a shuffle, deduplication runs after it. That leaves the orders
    partitioned for the join to order lines and saves a shuffle. Hot order IDs rule this out: their
    duplicates must be dropped before reaching a single task, and their lines are joined across tasks.
    """
    regions = _deduplicate_by_key(shop, CUSTOMERS, *_REGION_COLUMNS)

    def join_regions(orders: DataFrame) -> DataFrame:
        return skew_join(orders, regions, "customer_id", "left", left_keys=shop.orders)

    key = ORDERS.key
    if (
        can_broadcast(regions)
        or find_hot_keys(shop.order_items, key)
        or find_hot_keys(shop.orders, key)
    ):
        return join_regions(_deduplicate_by_key(shop, ORDERS, *_ORDER_DETAIL_COLUMNS))
    orders = join_regions(shop.orders.dropna(subset=key)).repartition(key)
    return min_row_per_key(orders, key, [*ORDERS.attributes, *_REGION_COLUMNS]).drop(
        "order_amount"
    )


def _deduplicate_by_key(shop: ShopTables, table: Table, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of the first row per non-null key, sorted by table attributes.

    Attributes after the last requested column cannot affect the result, so they are not read.
    """
    sort_columns = table.attributes[: max(map(table.attributes.index, columns)) + 1]
    df = shop.table(table.name).dropna(subset=table.key)
    return min_row_per_key(df, table.key, sort_columns).select(table.key, *columns)


def build_customer_profiles(shop: ShopTables, as_of: date) -> DataFrame:
    """Return order metrics, favourite category, ratings and churn status for each customer ID.

    Customers without orders are included.
    """
    customers = (
        shop.customers.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.expr("min(signup_date) AS signup_date"))
    )
    order_stats = shop.orders.groupBy("customer_id").agg(
        F.expr("count(*) AS order_rows"),
        F.expr("min(order_date) AS first_order_date"),
        F.expr("max(order_date) AS last_order_date"),
        total("order_amount").alias("total_spend"),
    )
    review_stats = shop.reviews.groupBy("customer_id").agg(
        F.expr("count(*) AS review_count"),
        F.expr(f"avg({finite_or_null('rating')}) AS avg_rating"),
    )
    return (
        customers.join(order_stats, "customer_id", "left")
        .join(_get_favourite_categories(shop), "customer_id", "left")
        .join(review_stats, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "signup_date",
            "zeroifnull(order_rows) AS order_rows",
            "first_order_date",
            "last_order_date",
            "zeroifnull(total_spend) AS total_spend",
            "favourite_category",
            "zeroifnull(review_count) AS review_count",
            "avg_rating",
            f"(last_order_date < DATE'{get_activity_cutoff(as_of)}') IS TRUE AS churned",
        )
    )


def _get_favourite_categories(shop: ShopTables) -> DataFrame:
    """Return each customer's top category by order count, breaking ties by category name."""
    categorised_products = shop.products.dropna(subset="category")
    return (
        aggregate_category_sales(
            shop.order_items, categorised_products, shop.orders, "customer_id"
        )
        .groupBy("customer_id", "category")
        .agg(F.expr("count(*) AS orders"))
        .groupBy("customer_id")
        .agg(F.expr("min(struct(-orders, category)).category AS favourite_category"))
    )
