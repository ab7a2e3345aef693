"""SCD Type 2 order history: every version of each order with its validity interval."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import truncate_to_utc_hour
from tillworks.maintenance import months
from tillworks.maintenance.merges import IS_DELETE
from tillworks.operators.skew import skew_join
from tillworks.schema import ORDERS
from tillworks.sources.scratch import temporary_steps
from tillworks.sources.warehouse import Warehouse

HISTORY_TABLE = "order_history"
RECORDED_CHANGES_TABLE = "order_history_changes"


def start(warehouse: Warehouse, orders_df: DataFrame) -> None:
    """Create the history table if missing, giving the initial orders unbounded validity."""
    if not warehouse.exists(HISTORY_TABLE):
        scd_columns = {
            "change_id": "bigint",
            "valid_from": "timestamp",
            "valid_to": "timestamp",
        }
        initial_df = orders_df.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in scd_columns.items()}
        )
        months.write_partitioned(
            warehouse, HISTORY_TABLE, _select_version_columns(initial_df)
        )


def record(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Merge a change log batch into the history table and return the updated history.

    Versions of the affected orders are rebuilt from all of their changes, so batches can be
    replayed or arrive out of order, and late-arriving changes are sequenced correctly.
    """
    key = ORDERS.key
    appended_df = warehouse.append(RECORDED_CHANGES_TABLE, batch.drop("logged_at"))
    with temporary_steps(warehouse.spark) as materialize_temp:
        keys_df = materialize_temp(appended_df.select(key).distinct())
        recorded_df = skew_join(
            warehouse.read(RECORDED_CHANGES_TABLE), keys_df, key, "left_semi"
        )
        changes_df = materialize_temp(recorded_df.distinct())
        first_changes_df = changes_df.groupBy(key).agg(
            F.min("changed_at").alias("valid_to")
        )
        initial_df = (
            warehouse.read(HISTORY_TABLE).filter("change_id IS NULL").drop("valid_to")
        )
        expired_df = skew_join(initial_df, first_changes_df, key)
        change_versions_df = _add_validity_intervals(changes_df).filter(
            f"NOT {IS_DELETE}"
        )
        versions_df = materialize_temp(
            _select_version_columns(expired_df).union(
                _select_version_columns(change_versions_df)
            )
        )
        return months.replace_orders(warehouse, HISTORY_TABLE, keys_df, versions_df)


def as_of(history_df: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the orders at ``timestamp``."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= timestamp)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > timestamp)
    return history_df.filter(has_started & not_expired).select(*ORDERS.columns)


def _select_version_columns(df: DataFrame) -> DataFrame:
    scd_exprs = "change_id", "valid_from", "valid_to", "valid_to IS NULL AS is_current"
    return df.selectExpr(*ORDERS.columns, *scd_exprs)


def _add_validity_intervals(changes_df: DataFrame) -> DataFrame:
    """Set ``valid_from`` to each change's timestamp and ``valid_to`` to the order's next change.

    The window is partitioned by order and hour so a hot key doesn't send all its changes to one
    task. The last change in an hour expires at the first change in the order's next active hour.
    """
    hourly_df = changes_df.withColumn("hour", truncate_to_utc_hour("changed_at"))
    first_per_hour_df = hourly_df.groupBy(ORDERS.key, "hour").agg(
        F.min("changed_at").alias("first")
    )
    next_hour_first_change = F.lead("first").over(
        Window.partitionBy(ORDERS.key).orderBy("hour")
    )
    hour_window = Window.partitionBy(ORDERS.key, "hour").orderBy(
        "changed_at", "change_id"
    )
    return (
        hourly_df.join(
            first_per_hour_df.withColumn("first_later", next_hour_first_change),
            [ORDERS.key, "hour"],
        )
        .withColumn(
            "valid_to",
            F.coalesce(F.lead("changed_at").over(hour_window), "first_later"),
        )
        .withColumnRenamed("changed_at", "valid_from")
    )
