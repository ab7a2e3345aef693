"""Cohort analysis by signup month. Cohorts include customers who have never ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import month_number, truncate_to_month
from tillworks.functions.money import percentage, rounded_ratio, total, sum_or_zero
from tillworks.plans.sales import order_month


def assign_cohorts(customers: DataFrame) -> DataFrame:
    """Return each customer id with its ``cohort_month``. An id with two signup months is in both."""
    cohort_month = truncate_to_month("signup_date").alias("cohort_month")
    return customers.select("customer_id", cohort_month).dropna().distinct()


def compute_retention_grid(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the active customer count and retention percentage per cohort and order month.

    ``month_number`` is 1 in the signup month, lower for earlier orders and null for undated ones.
    """
    cohorts = assign_cohorts(customers)
    active_months = orders.select("customer_id", order_month("order_month")).distinct()
    return (
        cohorts.join(active_months, "customer_id")
        .groupBy("cohort_month", "order_month")
        .agg(F.expr("count(*) AS active_customers"))
        .join(_count_cohort_sizes(cohorts), "cohort_month")
        .select(
            "cohort_month",
            "order_month",
            month_number("cohort_month", "order_month").alias("month_number"),
            "active_customers",
            percentage("active_customers", "cohort_size").alias("retention_rate"),
        )
    )


def compute_first_month_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute month 1 of ``compute_retention_grid``, sorted by cohort, without building the full grid."""
    active_months = orders.select("customer_id", order_month("cohort_month")).distinct()
    active_customers = F.count("ordered")
    return (
        assign_cohorts(customers)
        .join(
            active_months.withColumn("ordered", F.lit(True)),
            ["customer_id", "cohort_month"],
            "left",
        )
        .groupBy("cohort_month")
        .agg(
            active_customers.alias("active_customers"),
            percentage(active_customers, F.count("*")).alias("retention_rate"),
        )
        .filter("active_customers > 0")
        .orderBy("cohort_month")
    )


def compute_cumulative_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each cohort's cumulative revenue from its signup month, in total and per customer.

    Each customer id is assigned only to its earliest signup month to avoid double counting.
    """
    cohorts = (
        customers.dropna(subset=["customer_id", "signup_date"])
        .groupBy("customer_id")
        .agg(truncate_to_month(F.min("signup_date")).alias("cohort_month"))
    )
    monthly_spend = orders.groupBy("customer_id", order_month()).agg(
        total("order_amount").alias("amount")
    )
    running_total = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("month_number")
    )
    return (
        monthly_spend.join(cohorts, "customer_id")
        .groupBy(
            "cohort_month", month_number("cohort_month", "month").alias("month_number")
        )
        .agg(sum_or_zero("amount").alias("revenue"))
        .filter("month_number >= 1")
        .join(_count_cohort_sizes(cohorts), "cohort_month")
        .select("cohort_month", "month_number", "cohort_size", "revenue")
        .withColumn("cumulative_revenue", running_total)
        .withColumn(
            "cumulative_per_customer",
            rounded_ratio("cumulative_revenue", "cohort_size"),
        )
    )


def _count_cohort_sizes(cohorts: DataFrame) -> DataFrame:
    return cohorts.groupBy("cohort_month").agg(F.expr("count(*) AS cohort_size"))
