"""Monthly revenue, updated incrementally from the order item stream."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import line_revenue, round_to_cents, total
from tillworks.operators.grouping import count_occurrences
from tillworks.plans.sales import order_month
from tillworks.sources.scratch import materialize_bucketed
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.batches import StreamPipeline, add_to_totals

RUNNING_REVENUE_TABLE = "running_monthly_revenue"


def build_order_month_lookup(orders: DataFrame) -> DataFrame:
    """Count rows per order ID and month, bucketed by ID so that joins don't shuffle the lookup."""
    order_months_df = orders.dropna(subset="order_id").select("order_id", order_month())
    return materialize_bucketed(
        count_occurrences(order_months_df, "copies"), "order_id"
    )


def compute_batch_revenue(
    order_items: DataFrame, month_lookup_df: DataFrame
) -> DataFrame:
    order_totals_df = order_items.groupBy("order_id").agg(
        F.expr("count(*) AS lines"), total(line_revenue()).alias("amount")
    )
    return (
        month_lookup_df.join(order_totals_df, "order_id")
        .groupBy("month")
        .agg(
            F.expr("sum(lines * copies) AS line_count"),
            total(F.expr("amount * copies")).alias("revenue"),
        )
    )


def build_revenue_feed(
    order_items: DataFrame, orders: DataFrame, warehouse: Warehouse
) -> StreamPipeline:
    """Build a pipeline that joins order items to static ``orders`` and updates monthly revenue.

    The orders are read and shuffled once per run, when the first batch arrives.
    """
    get_month_lookup = cache(lambda: build_order_month_lookup(orders))

    def aggregate_batch(batch_df: DataFrame, label: str) -> None:
        add_to_totals(
            warehouse,
            RUNNING_REVENUE_TABLE,
            compute_batch_revenue(batch_df, get_month_lookup()),
            label,
        )

    items_df = order_items.select("order_id", "quantity", "unit_price")
    return StreamPipeline(RUNNING_REVENUE_TABLE, items_df, aggregate_batch, warehouse)


def read_current_revenue(warehouse: Warehouse) -> DataFrame:
    """Read the running monthly totals, rounding only on read to avoid cumulative rounding error."""
    return warehouse.read(RUNNING_REVENUE_TABLE).select(
        "month", "line_count", round_to_cents("revenue").alias("total_revenue")
    )
