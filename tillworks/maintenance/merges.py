"""Merge incoming batches into warehouse tables by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillworks.loading.extracts import CONTENT_TOTALS, content_label
from tillworks.maintenance import months
from tillworks.operators.grouping import max_row_per_key
from tillworks.operators.skew import exclude_keys
from tillworks.schema import ORDERS, Table
from tillworks.session import cached, create_small_dataframe
from tillworks.sources.scratch import materialize, temporary_steps
from tillworks.sources.warehouse import Warehouse

APPLIED_CHANGES_TABLE = "applied_order_changes"
IS_DELETE = "change_type = 'delete'"

_MERGE_COUNT_EXPRS = (
    "count(*) AS row_count",
    "zeroifnull(max(rows_before)) - count_if(NOT added) AS rows_removed",
    "count_if(added) AS rows_added",
)


def get_null_key_table_name(name: str) -> str:
    """Return the name of the quarantine table for null-key rows from the last merge."""
    return f"{name}_without_id"


def upsert(warehouse: Warehouse, table: Table, source_df: DataFrame) -> DataFrame:
    """Upsert one source row per key, replacing all target rows with that key.

    Duplicate source keys resolve to the greatest row, compared column by column. Returns the table
    with an ``action`` for each row: ``updated``, ``inserted`` or ``kept``.
    """
    target_df = warehouse.read(table.name)
    key = table.key
    with cached(source_df):
        warehouse.replace(
            get_null_key_table_name(table.name), source_df.filter(f"{key} IS NULL")
        )
        deduplicated_df = materialize(
            max_row_per_key(source_df.dropna(subset=key), key, table.attributes)
        )

    existing_keys_df = target_df.selectExpr(key, "true AS known").distinct()
    upserts_df = deduplicated_df.join(existing_keys_df, key, "left").selectExpr(
        *table.columns, "if(known, 'updated', 'inserted') AS action"
    )
    unchanged_df = exclude_keys(target_df, deduplicated_df, key).selectExpr(
        "*", "'kept' AS action"
    )
    return warehouse.replace(
        table.name, unchanged_df.unionByName(upserts_df), notes=["action"]
    )


def merge_batch(warehouse: Warehouse, table: Table, source_df: DataFrame) -> DataFrame:
    """Insert the distinct source rows, replacing all target rows with a matching key.

    Returns one row: ``row_count``, ``rows_removed``, ``rows_added`` and ``rows_set_aside``. The
    metadata behind these metrics is committed in the same write as the table, labeled by the batch
    content, so a retry or replay reports the same metrics as an uninterrupted first run. Only
    reruns read the merged table back; the first run collects the metrics during the write.
    """
    target_df = warehouse.read(table.name)
    key = table.key
    initial_version = warehouse.version(table.name)
    source_metrics = Observation()
    write_metrics = Observation()
    with temporary_steps(warehouse.spark) as materialize_temp:
        metric_exprs = *CONTENT_TOTALS, f"count_if({key} IS NULL) AS keyless"
        source_df = materialize_temp(
            source_df.select(*table.columns).observe(
                source_metrics, *map(F.expr, metric_exprs)
            )
        )
        warehouse.replace(
            get_null_key_table_name(table.name), source_df.filter(f"{key} IS NULL")
        )
        added_df = (
            source_df.dropna(subset=key).distinct().selectExpr("*", "true AS added")
        )
        unchanged_df = exclude_keys(
            target_df, source_df.select(key).distinct(), key
        ).selectExpr("*", "false")
        merged_df = added_df.union(unchanged_df).withColumn(
            "rows_before", F.lit(target_df.count()).cast("bigint")
        )
        merged_df = warehouse.replace(
            table.name,
            merged_df.observe(write_metrics, *map(F.expr, _MERGE_COUNT_EXPRS)),
            label=f"merged-{content_label(source_df, source_metrics)[0]}",
            notes=["added", "rows_before"],
        )
    is_replay = warehouse.version(table.name) == initial_version
    counts = (
        merged_df.selectExpr(*_MERGE_COUNT_EXPRS).first()
        if is_replay
        else write_metrics.get.values()
    )
    return create_small_dataframe(
        warehouse.spark,
        [(*counts, source_metrics.get["keyless"])],
        "row_count bigint, rows_removed bigint, rows_added bigint, rows_set_aside bigint",
    )


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each order by ``changed_at``, breaking ties by ``change_id``."""
    sort_columns = ["changed_at", "change_id", "change_type", *ORDERS.attributes]
    return max_row_per_key(changes_df, ORDERS.key, sort_columns)


def apply_changes(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Apply a change log batch to the orders table and return the updated table.

    Batches can be replayed or arrive out of order. The latest change per order is retained,
    including deletes, so a late-arriving older change cannot overwrite a newer one or restore a
    deleted order. Only month partitions containing a changed order's old or new row are rewritten.
    """
    latest_df = get_latest_changes(batch_df)
    if warehouse.exists(APPLIED_CHANGES_TABLE):
        applied_df = warehouse.read(APPLIED_CHANGES_TABLE).join(
            latest_df, ORDERS.key, "left_semi"
        )
        latest_df = get_latest_changes(latest_df.unionByName(applied_df))
    latest_df = warehouse.append(APPLIED_CHANGES_TABLE, latest_df)

    upserts_df = latest_df.filter(f"NOT {IS_DELETE}").select(*ORDERS.columns)
    return months.replace_orders(warehouse, ORDERS.name, latest_df, upserts_df)
