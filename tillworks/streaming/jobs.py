"""Streaming job entry points. Each processes the available files in a data folder, then stops.

Rerunning a job with the same ``target`` warehouse resumes from its checkpoint. Without a target,
the job does a trial run in a new warehouse in the cluster's shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillworks.periods import YEAR_END
from tillworks.schema import ORDER_ITEMS, ORDERS, REVIEWS
from tillworks.sources.arrivals import stream_file_paths
from tillworks.sources.data_folder import DataFolder
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming import customers, orders, revenue, reviews


def stream_load_orders(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    splittable: Sequence[str] = (),
) -> DataFrame:
    """Clean new order extracts and append them to the orders table."""
    source = DataFolder(spark, folder)
    warehouse = Warehouse(spark, target)
    if csv_source := source.delivered_csv(ORDERS.name):
        paths_df = stream_file_paths(spark, csv_source)
        pipeline = orders.build_csv_load_pipeline(
            paths_df, warehouse, rules, splittable=ORDERS.name in splittable
        )
    else:
        pipeline = orders.build_load_pipeline(
            source.extract_stream(ORDERS.name), warehouse, rules
        )
    pipeline.catch_up()
    return warehouse.read(ORDERS.name)


def stream_order_state(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Apply the change log and return the current state of every non-deleted order."""
    source = DataFolder(spark, folder)
    warehouse = Warehouse(spark, target)
    orders.build_order_state_pipeline(source.change_stream(), warehouse).catch_up()
    return orders.get_current_orders_table(warehouse).read()


def stream_hourly_order_intake(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Aggregate order inserts into hourly counts and amounts, counting late ones separately."""
    source = DataFolder(spark, folder)
    warehouse = Warehouse(spark, target)
    orders.build_order_intake_feed(source.change_stream(), warehouse).catch_up()
    return warehouse.read(orders.HOURLY_INTAKE_TABLE)


def stream_monthly_revenue(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Update monthly revenue totals from new order items."""
    source = DataFolder(spark, folder)
    warehouse = Warehouse(spark, target)
    revenue.build_revenue_feed(
        source.table_stream(ORDER_ITEMS.name), source.orders, warehouse
    ).catch_up()
    return revenue.read_current_revenue(warehouse)


def stream_customer_activity(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = YEAR_END,
    target: str | None = None,
) -> DataFrame:
    """Update each customer's recency, frequency, spend and churn status from new orders."""
    source = DataFolder(spark, folder)
    warehouse = Warehouse(spark, target)
    customers.build_activity_pipeline(
        source.table_stream(ORDERS.name), warehouse
    ).catch_up()
    return customers.read_current_activity(warehouse, as_of)


def stream_order_reviews(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Join incoming orders to reviews submitted within 30 days of the order date."""
    source = DataFolder(spark, folder)
    warehouse = Warehouse(spark, target)
    streams = source.table_stream(ORDERS.name), source.table_stream(REVIEWS.name)
    reviews.build_order_review_join_feed(*streams, warehouse).catch_up()
    return warehouse.read(reviews.REVIEWED_ORDERS_TABLE)
