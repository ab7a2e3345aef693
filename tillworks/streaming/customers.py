"""Per-customer purchase metrics, updated incrementally from the order stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import days_since
from tillworks.functions.money import total
from tillworks.periods import get_activity_cutoff
from tillworks.sources.revisions import MergeOnReadTable
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.batches import StreamPipeline


def build_activity_pipeline(orders: DataFrame, warehouse: Warehouse) -> StreamPipeline:
    """Build a pipeline that aggregates orders by customer.

    State holds four values per customer, and each batch upserts only the affected customers.
    """
    table = _get_activity_table(warehouse)
    activity_df = (
        orders.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS frequency"),
            total("order_amount").alias("monetary"),
            F.expr("min(order_date) AS first_order_date"),
            F.expr("max(order_date) AS last_order_date"),
        )
    )
    return StreamPipeline(
        table.name, activity_df, lambda df, label: table.revise(df), warehouse, "update"
    )


def read_current_activity(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Read customer activity with recency and churn status as of the given date.

    Both are computed at read time because they change even when no new orders arrive.
    """
    churned = F.expr(f"(last_order_date < DATE'{get_activity_cutoff(as_of)}') IS TRUE")
    recency = days_since("last_order_date", as_of)
    return (
        _get_activity_table(warehouse)
        .read()
        .withColumns({"recency": recency, "churned": churned})
    )


def _get_activity_table(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(warehouse, "customer_activity", "customer_id")
