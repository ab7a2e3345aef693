"""Cross-table checks for rows that are valid on their own but inconsistent with their parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.skew import skew_join


def find_inconsistencies(
    customers: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per ``finding`` for each inconsistent order or review, with its parent ID.

    ``order_before_signup`` and ``review_before_order`` include ``days_early``; these rows distort
    cohorts and review delays. ``review_by_other_customer`` flags a reviewer who isn't the order's
    customer. For duplicate parent keys, the earliest date is used, and the customer is only checked
    if the duplicates agree on it.
    """
    signups = customers.groupBy("customer_id").agg(
        F.expr("min(signup_date) AS signup_date")
    )
    order_details = orders.select("order_id", "customer_id", "order_date")
    order_findings = (
        skew_join(order_details, signups, "customer_id")
        .filter("order_date < signup_date")
        .selectExpr(
            "'order_before_signup' AS finding",
            "order_id AS row_id",
            "customer_id AS parent_id",
            "bigint(datediff(signup_date, order_date)) AS days_early",
        )
    )

    deduplicated_orders = orders.groupBy("order_id").agg(
        F.expr("min(order_date) AS order_date"),
        F.expr(
            "if(min(customer_id) = max(customer_id), min(customer_id), NULL) AS buyer"
        ),
    )
    review_details = reviews.select(
        "review_id", "order_id", "customer_id", "review_date"
    )
    review_findings = (
        skew_join(review_details, deduplicated_orders, "order_id")
        .selectExpr("*", "bigint(datediff(order_date, review_date)) AS days")
        .selectExpr(
            "*",
            """stack(2, 'review_before_order', days > 0, days,
                        'review_by_other_customer', customer_id <> buyer, NULL)
               AS (finding, applies, days_early)""",
        )
        .filter("applies")
        .selectExpr(
            "finding", "review_id AS row_id", "order_id AS parent_id", "days_early"
        )
    )
    return order_findings.unionByName(review_findings)
