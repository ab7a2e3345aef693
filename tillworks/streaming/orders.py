"""Streaming pipelines for order extracts and the order change log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import HOUR_MICROS, truncate_to_utc_hour
from tillworks.functions.money import sum_or_zero
from tillworks.loading.extracts import LoadReport, append_extract
from tillworks.maintenance.merges import IS_DELETE, get_latest_changes
from tillworks.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillworks.operators.sizing import repartition_small_input
from tillworks.operators.skew import exclude_keys
from tillworks.schema import ORDERS
from tillworks.session import create_small_dataframe
from tillworks.sources.csv_extracts import group_files_by_header, read_extract
from tillworks.sources.revisions import REMOVED_COLUMN, MergeOnReadTable
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.batches import StreamPipeline, add_to_totals

COUNTED_INSERTS_TABLE = "order_inserts"
LATE_INSERTS_TABLE = "late_order_inserts"
HOURLY_INTAKE_TABLE = "hourly_order_intake"


def build_load_pipeline(
    extracts_df: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_RULES,
    on_batch: Callable[[LoadReport], object] = lambda report: None,
) -> StreamPipeline:
    """Build a pipeline that cleans and appends order extracts, passing reports to ``on_batch``."""

    def load_batch(batch_df: DataFrame, label: str) -> None:
        on_batch(
            append_extract(
                repartition_small_input(batch_df),
                warehouse,
                ORDERS,
                rules,
                delivery=label,
            )
        )

    return StreamPipeline(ORDERS.name, extracts_df, load_batch, warehouse)


def build_csv_load_pipeline(
    paths_df: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_RULES,
    on_batch: Callable[[LoadReport], object] = lambda report: None,
    *,
    splittable: bool = False,
) -> StreamPipeline:
    """Build a pipeline like ``build_load_pipeline`` from a stream of CSV file paths.

    Files are parsed as in the batch load. Each micro-batch is grouped by header, and each group is
    appended and reported separately. A malformed file fails the stream.
    """
    spark = warehouse.spark

    def load_batch(batch_df: DataFrame, label: str) -> None:
        file_groups = group_files_by_header(
            spark, (path for (path,) in batch_df.collect())
        )
        extract_dfs = [
            read_extract(spark, group, splittable=splittable) for group in file_groups
        ]
        for index, raw_df in enumerate(
            extract_dfs or [create_small_dataframe(spark, [], f"{ORDERS.key} string")]
        ):
            projected_df = raw_df.drop(*set(raw_df.columns) - set(ORDERS.columns))
            group_label = f"part-{index}-of-{label}"
            on_batch(
                append_extract(
                    projected_df, warehouse, ORDERS, rules, delivery=group_label
                )
            )

    return StreamPipeline(ORDERS.name, paths_df, load_batch, warehouse)


def get_current_orders_table(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(warehouse, "current_orders", ORDERS.key)


def build_order_state_pipeline(
    changes_df: DataFrame, warehouse: Warehouse
) -> StreamPipeline:
    """Build a pipeline that upserts each order's latest change into the ``current_orders`` table.

    Deletes stay in the streaming state as tombstones, so an older change arriving out of order
    can't restore a deleted order. Each batch writes only the affected orders.
    """
    table = get_current_orders_table(warehouse)
    latest_df = get_latest_changes(changes_df).selectExpr(
        *ORDERS.columns,
        "change_id AS last_change_id",
        f"{IS_DELETE} AS {REMOVED_COLUMN}",
    )
    return StreamPipeline(
        table.name, latest_df, lambda df, label: table.revise(df), warehouse, "update"
    )


def build_order_intake_feed(
    changes_df: DataFrame, warehouse: Warehouse, late_after_hours: int = 24
) -> StreamPipeline:
    """Build a pipeline that aggregates new order counts and amounts by UTC hour of placement.

    Inserts logged more than ``late_after_hours`` after their event time are counted and stored
    separately. Redelivered changes are deduplicated no matter how late they arrive.
    """
    delay_micros = F.expr("unix_micros(logged_at) - unix_micros(changed_at)")
    inserts_df = changes_df.filter("change_type = 'insert'").withColumn(
        "late", delay_micros > late_after_hours * HOUR_MICROS
    )

    def aggregate_batch(batch_df: DataFrame, label: str) -> None:
        new_df = warehouse.append(
            COUNTED_INSERTS_TABLE,
            _filter_uncounted_changes(batch_df, warehouse),
            label=label,
        )
        warehouse.append(
            LATE_INSERTS_TABLE, new_df.filter("late").drop("late"), label=label
        )
        hourly_df = new_df.groupBy(
            truncate_to_utc_hour("changed_at").alias("hour_start")
        ).agg(
            F.expr("count_if(NOT late) AS order_count"),
            F.expr("count_if(late) AS late_count"),
            sum_or_zero(F.expr("if(late, NULL, order_amount)")).alias("total_amount"),
        )
        add_to_totals(warehouse, HOURLY_INTAKE_TABLE, hourly_df, label)

    return StreamPipeline(HOURLY_INTAKE_TABLE, inserts_df, aggregate_batch, warehouse)


def _filter_uncounted_changes(batch_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate the batch and drop changes that have already been counted.

    Change IDs increase over time, so filtering on the batch's ID range skips most stored files.
    """
    if not warehouse.exists(COUNTED_INSERTS_TABLE):
        return batch_df.distinct()
    min_id, max_id = batch_df.selectExpr("min(change_id)", "max(change_id)").first()
    counted_df = warehouse.read(COUNTED_INSERTS_TABLE).filter(
        F.col("change_id").between(min_id, max_id)
    )
    return exclude_keys(batch_df, counted_df, "change_id").distinct()
