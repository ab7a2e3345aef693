"""Maintain an incrementally refreshed summary table of monthly order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import sum_or_zero
from tillworks.maintenance import months
from tillworks.plans.sales import order_month
from tillworks.schema import ORDERS
from tillworks.session import create_small_dataframe
from tillworks.sources.revisions import REMOVED_COLUMN, MergeOnReadTable
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import Warehouse

SUMMARY_TABLE = "monthly_order_totals"
SOURCE_PARTITIONS_TABLE = "monthly_order_totals_sources"


def get_or_create_summary(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the summary table, building it from the orders table if it doesn't exist."""
    table = MergeOnReadTable(warehouse, SUMMARY_TABLE, "month")
    if not table.exists():
        months.partition_by_month(warehouse, ORDERS.name)
        _record_source_partitions(warehouse, [], warehouse.parts(ORDERS.name))
        table.revise(totals(warehouse.read(ORDERS.name)))
    return table


def totals(orders: DataFrame) -> DataFrame:
    """Aggregate order row count and total amount by month. Undated orders get a null month."""
    return orders.groupBy(order_month()).agg(
        F.expr("count(*) AS order_count"),
        sum_or_zero("order_amount").alias("total_amount"),
    )


def refresh_summary(warehouse: Warehouse) -> DataFrame:
    """Refresh the summary from the orders table and return each month's previous and new totals.

    The summary tracks the order partitions it was computed from. Files are immutable, so only
    months whose partitions differ are recomputed, regardless of which job changed the orders.
    """
    table = get_or_create_summary(warehouse)
    current_paths = warehouse.parts(ORDERS.name)
    previous_df = table.read().toDF("month", "previous_count", "previous_amount")
    processed_paths = _get_source_partitions(warehouse)
    current_df = _compute_current_totals(
        warehouse, table.read(), set(processed_paths), current_paths
    )
    comparison_df = materialize(
        previous_df.unionByName(current_df, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            F.expr("zeroifnull(sum(previous_count)) AS previous_count"),
            sum_or_zero("previous_amount").alias("previous_amount"),
            F.expr("zeroifnull(sum(order_count)) AS order_count"),
            sum_or_zero("total_amount").alias("total_amount"),
        )
        .selectExpr(
            "*",
            "order_count <> previous_count OR total_amount <> previous_amount AS changed",
        )
    )
    updates_df = comparison_df.filter("changed").selectExpr(
        "month", "order_count", "total_amount", f"order_count = 0 AS {REMOVED_COLUMN}"
    )
    if updates_df.isEmpty():
        _record_source_partitions(warehouse, current_paths, current_paths)
    else:
        _record_source_partitions(warehouse, processed_paths, current_paths)
        table.revise(updates_df)
    return comparison_df


def _compute_current_totals(
    warehouse: Warehouse,
    summary_df: DataFrame,
    processed_paths: set[str],
    current_paths: list[str],
) -> DataFrame:
    if not all(map(months.month_of_part, processed_paths.union(current_paths))):
        return totals(warehouse.read(ORDERS.name))
    stale_months = set(
        map(months.month_of_part, processed_paths.symmetric_difference(current_paths))
    )
    refresh_paths = [
        path for path in current_paths if months.month_of_part(path) in stale_months
    ]
    unchanged_df = summary_df.filter(
        ~months.month_partition_value("month").isin(stale_months)
    )
    return unchanged_df.unionByName(
        totals(months.read_partitions(warehouse, ORDERS.name, refresh_paths))
    )


def _record_source_partitions(
    warehouse: Warehouse, processed_paths: list[str], pending_paths: list[str]
) -> None:
    """Record both path lists before a revision, so the state is valid whether or not it commits."""
    state = [(warehouse.version(SUMMARY_TABLE), processed_paths, pending_paths)]
    schema = "version bigint, now array<string>, once_revised array<string>"
    warehouse.replace(
        SOURCE_PARTITIONS_TABLE, create_small_dataframe(warehouse.spark, state, schema)
    )


def _get_source_partitions(warehouse: Warehouse) -> list[str]:
    state = warehouse.read(SOURCE_PARTITIONS_TABLE).first()
    return (
        state.now
        if warehouse.version(SUMMARY_TABLE) == state.version
        else state.once_revised
    )
