"""Join the order and review streams, regardless of which side arrives first.

Without a watermark, a stream-stream join would keep every row in the state store indefinitely and
send all rows for a hot order ID to one task. Instead, events are stored in a table partitioned by
periods the length of the review window. A review can only match orders in the same or previous
period, so each batch reads only its own and adjacent periods. The period is also part of the join
key, so rows for a hot ID that are far apart in time are never compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.skew import skew_join
from tillworks.sources import files
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.batches import StreamPipeline

ARRIVALS_TABLE = "arrived_orders_and_reviews"
REVIEWED_ORDERS_TABLE = "reviewed_orders"

_ORDER_COLUMNS = ("order_id", "customer_id", "order_status", "order_date")
_REVIEW_COLUMNS = ("order_id", "review_id", "rating", "review_date")


def build_order_review_join_feed(
    orders: DataFrame, reviews: DataFrame, warehouse: Warehouse, within_days: int = 30
) -> StreamPipeline:
    """Build a pipeline that joins orders to reviews submitted up to ``within_days`` days later.

    Matches are appended to ``REVIEWED_ORDERS_TABLE``.
    """
    events_df = (
        orders.select(*_ORDER_COLUMNS)
        .unionByName(reviews.select(*_REVIEW_COLUMNS), allowMissingColumns=True)
        .withColumn(
            "period",
            F.expr(_date_bucket_expr("coalesce(order_date, review_date)", within_days)),
        )
        .dropna(subset=["order_id", "period"])
    )

    def join_batch(batch_df: DataFrame, label: str) -> None:
        new_df = warehouse.append(
            ARRIVALS_TABLE, batch_df, label=label, partition_by=["period"]
        )
        history_paths = _list_earlier_partitions(warehouse, new_df)
        new_df = new_df.drop("period")
        if history_paths:
            history_df = warehouse.spark.read.schema(new_df.schema).parquet(
                *history_paths
            )
            new_order_matches_df = pairs_among(
                new_df, new_df.unionByName(history_df), within_days
            )
            matches_df = new_order_matches_df.unionByName(
                pairs_among(history_df, new_df, within_days)
            )
        else:
            matches_df = pairs_among(new_df, new_df, within_days)
        warehouse.append(REVIEWED_ORDERS_TABLE, matches_df, label=label)

    return StreamPipeline(REVIEWED_ORDERS_TABLE, events_df, join_batch, warehouse)


def _date_bucket_expr(date_expr: str, within_days: int) -> str:
    return f"floor(unix_date({date_expr}) / {within_days + 1})"


def _list_earlier_partitions(warehouse: Warehouse, new_df: DataFrame) -> list[str]:
    """List partitions from earlier batches in or adjacent to the periods in ``new_df``.

    Collecting the distinct periods is safe because the date range bounds their number.
    """
    *earlier_folders, _ = warehouse.folders(ARRIVALS_TABLE)
    periods = new_df.select("period").distinct().collect() if earlier_folders else ()
    candidates = {
        f"period={period + offset}" for (period,) in periods for offset in (-1, 0, 1)
    }
    partitions = (
        files.glob_paths(warehouse.spark, folder, "period=*")
        for folder in earlier_folders
    )
    return [
        path
        for paths in partitions
        for path in paths
        if path.rpartition("/")[2] in candidates
    ]


def pairs_among(
    with_orders: DataFrame, with_reviews: DataFrame, within_days: int
) -> DataFrame:
    """Join orders in ``with_orders`` to reviews in ``with_reviews`` within the review window."""
    order_period, review_period = (
        _date_bucket_expr(column, within_days)
        for column in ("order_date", "review_date")
    )
    orders = (
        with_orders.filter("order_date IS NOT NULL")
        .selectExpr(
            *_ORDER_COLUMNS,
            f"explode(array({order_period}, {order_period} + 1)) AS period",
        )
        .selectExpr(*_ORDER_COLUMNS, "period || ' ' || order_id AS period_and_id")
    )
    reviews = with_reviews.filter("review_date IS NOT NULL").selectExpr(
        *_REVIEW_COLUMNS[1:], f"{review_period} || ' ' || order_id AS period_and_id"
    )
    return (
        skew_join(orders, reviews, "period_and_id", both_sides=True)
        .selectExpr(
            "order_id",
            "review_id",
            "customer_id",
            "order_status",
            "order_date",
            "review_date",
            "bigint(datediff(review_date, order_date)) AS days_to_review",
            "rating",
        )
        .filter(f"days_to_review BETWEEN 0 AND {within_days}")
    )
