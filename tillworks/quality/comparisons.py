"""Reconcile pairs of datasets, using a union and aggregation to avoid join fan-out."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import TOTAL_TYPE, line_revenue, total
from tillworks.schema import PRODUCTS


def find_unreconciled_orders(
    orders: DataFrame, order_items: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return orders whose header and lines don't reconcile, with the first matching ``finding``."""
    headers = orders.selectExpr("order_id", "true AS is_header", "order_amount")
    lines = order_items.selectExpr(
        "order_id", "false AS is_header", "quantity", "unit_price"
    )
    return (
        headers.unionByName(lines, allowMissingColumns=True)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.expr("count_if(is_header) AS header_rows"),
            F.expr("count_if(NOT is_header) AS line_rows"),
            total("order_amount").alias("header_amount"),
            total(line_revenue()).alias("line_amount"),
        )
        .selectExpr("*", "header_amount - line_amount AS difference")
        .selectExpr(
            "*",
            f"""CASE WHEN header_rows = 0 THEN 'no_header'
                     WHEN line_rows = 0 THEN 'no_lines'
                     WHEN difference IS NULL THEN 'no_amount'
                     WHEN abs(difference) > {tolerance:f} THEN 'mismatch' END AS finding""",
        )
        .filter("finding IS NOT NULL")
    )


def diff_products(old_products: DataFrame, new_products: DataFrame) -> DataFrame:
    """Return added, removed and changed products, with their maximum price in each snapshot.

    A product has changed if any of its rows appears in only one snapshot. Duplicates are ignored.
    """
    combined = old_products.selectExpr(
        *PRODUCTS.columns, "false AS is_new"
    ).unionByName(new_products.selectExpr(*PRODUCTS.columns, "true AS is_new"))
    return (
        combined.groupBy(*PRODUCTS.columns)
        .agg(F.expr("any(NOT is_new) AS in_old"), F.expr("any(is_new) AS in_new"))
        .groupBy("product_id")
        .agg(
            F.expr(
                """CASE WHEN product_id IS NULL THEN NULL
                        WHEN NOT any(in_old) THEN 'added'
                        WHEN NOT any(in_new) THEN 'removed'
                        WHEN any(in_old <> in_new) THEN 'changed' END AS change_kind"""
            ),
            F.expr("max(price) FILTER (WHERE in_old) AS old_price"),
            F.expr("max(price) FILTER (WHERE in_new) AS new_price"),
        )
        .filter("change_kind IS NOT NULL")
        .selectExpr("*", f"cast(new_price - old_price AS {TOTAL_TYPE}) AS price_change")
    )
