"""Maintenance jobs that modify tables in the warehouse at ``target``, never the data folder.

Tables missing from the warehouse are initialized from the data folder. Without a target, a job does
a dry run against a new warehouse in the cluster's shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.maintenance import history, merges, monthly_totals, purge, repairs
from tillworks.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_extract
from tillworks.periods import RETENTION_START
from tillworks.schema import CUSTOMERS, DATE, ORDER_ITEMS, ORDERS
from tillworks.sources.data_folder import LOADED_PREFIX, DataFolder
from tillworks.sources.warehouse import Warehouse


def repair_customer_names(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Fill missing customer names with the local part of the email address."""
    return repairs.fill_missing_names(
        DataFolder(spark, folder).working_copy(target, CUSTOMERS.name)
    )


def retype_order_date(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    splittable: Sequence[str] = (),
) -> DataFrame:
    """Convert the orders table's ``order_date`` column from string to date."""
    warehouse = Warehouse(spark, target)
    if not warehouse.exists(ORDERS.name):
        warehouse.replace(
            ORDERS.name, DataFolder(spark, folder, splittable).extract(ORDERS.name)
        )
    repairs.convert_column_type(warehouse, ORDERS.name, "order_date", DATE)
    return warehouse.read(ORDERS.name)


def deduplicate_order_items(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Keep the most complete row for each order item ID and quarantine the rest."""
    warehouse = DataFolder(spark, folder).working_copy(target, ORDER_ITEMS.name)
    return repairs.deduplicate(warehouse, ORDER_ITEMS)


def upsert_customers(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    splittable: Sequence[str] = (),
) -> DataFrame:
    """Upsert customers from the cleaned extract, leaving all other customers unchanged."""
    data_folder = DataFolder(spark, folder, splittable)
    source_df = clean_extract(data_folder.extract(CUSTOMERS.name), CUSTOMERS, rules)
    return merges.upsert(
        data_folder.working_copy(target, CUSTOMERS.name), CUSTOMERS, source_df
    )


def merge_order_changes(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Apply the folder's change log to the orders table as an incremental batch."""
    data_folder = DataFolder(spark, folder)
    return merges.apply_changes(
        data_folder.working_copy(target, ORDERS.name), data_folder.order_changes()
    )


def order_version_history(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Merge the change log into the SCD Type 2 order history table."""
    data_folder = DataFolder(spark, folder)
    warehouse = Warehouse(spark, target)
    history.start(warehouse, data_folder.orders)
    return history.record(warehouse, data_folder.order_changes())


def refresh_monthly_totals(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Apply the change log and refresh the affected months in the summary table."""
    data_folder = DataFolder(spark, folder)
    warehouse = data_folder.working_copy(target, ORDERS.name)
    monthly_totals.get_or_create_summary(warehouse)
    merges.apply_changes(warehouse, data_folder.order_changes())
    return monthly_totals.refresh_summary(warehouse)


def cascade_delete_customers(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    cutoff: date = RETENTION_START,
) -> DataFrame:
    """Delete customers who last ordered before the cutoff, and their orders, items and reviews."""
    warehouse = DataFolder(spark, folder).working_copy(target, *purge.AFFECTED_TABLES)
    counts_df = purge.purge_inactive(warehouse, cutoff)
    return counts_df.withColumn(
        "table_name", F.concat(F.lit(LOADED_PREFIX), "table_name")
    )
