"""Cascade delete long-inactive customers and all rows that reference them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.grouping import union_all
from tillworks.operators.skew import skew_join, exclude_keys
from tillworks.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, REVIEWS
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import Warehouse

PURGED_CUSTOMERS_TABLE = "purged_customers"
PRE_PURGE_COUNTS_TABLE = "row_counts_before_purge"
AFFECTED_TABLES = (CUSTOMERS.name, ORDERS.name, ORDER_ITEMS.name, REVIEWS.name)


def find_inactive_customers(
    customers_df: DataFrame, orders_df: DataFrame, cutoff: date
) -> DataFrame:
    """Return the IDs of existing customers whose latest dated order is before the cutoff."""
    return (
        orders_df.groupBy("customer_id")
        .agg(F.expr("max(order_date) AS last_order_date"))
        .filter(F.col("last_order_date") < cutoff)
        .join(customers_df.select("customer_id").distinct(), "customer_id")
        .select("customer_id")
    )


def purge_inactive(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Delete inactive customers and their orders, items and reviews, and return per-table counts.

    Child rows are deleted before their parents, so no intermediate state has new orphans. The
    customer IDs and initial row counts are saved first and reused until the customers table changes
    in the last step. An interrupted run therefore resumes with the same IDs and initial counts.
    """
    customers_df, orders_df, order_items_df, reviews_df = map(
        warehouse.read, AFFECTED_TABLES
    )
    label = f"before-{cutoff}-from-version-{warehouse.version(CUSTOMERS.name)}"
    initial_counts_df = warehouse.replace(
        PRE_PURGE_COUNTS_TABLE, _count_table_rows(warehouse, "rows_before"), label=label
    )
    inactive_df = find_inactive_customers(customers_df, orders_df, cutoff)
    purge_ids_df = warehouse.replace(PURGED_CUSTOMERS_TABLE, inactive_df, label=label)
    orders_to_delete_df = skew_join(
        orders_df.select("order_id", "customer_id"),
        purge_ids_df,
        "customer_id",
        "left_semi",
    )
    order_ids_df = materialize(orders_to_delete_df.select("order_id").distinct())

    remaining_reviews_df = exclude_keys(reviews_df, purge_ids_df, "customer_id")
    warehouse.replace_all(
        {
            ORDER_ITEMS.name: exclude_keys(order_items_df, order_ids_df, "order_id"),
            REVIEWS.name: exclude_keys(
                remaining_reviews_df, order_ids_df, "order_id", left_keys=reviews_df
            ),
        }
    )
    warehouse.replace(ORDERS.name, exclude_keys(orders_df, purge_ids_df, "customer_id"))
    warehouse.replace(
        CUSTOMERS.name, exclude_keys(customers_df, purge_ids_df, "customer_id")
    )

    return initial_counts_df.join(
        _count_table_rows(warehouse, "rows_after"), "table_name"
    ).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )


def _count_table_rows(warehouse: Warehouse, count_column: str) -> DataFrame:
    return union_all(
        warehouse.read(name).selectExpr(
            f"'{name}' AS table_name", f"count(*) AS {count_column}"
        )
        for name in AFFECTED_TABLES
    )
