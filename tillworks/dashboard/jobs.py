"""Dashboard jobs that read from a data folder and write to the warehouse at ``target``.

If no target is given, jobs do a trial run against a new warehouse in the cluster's shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.dashboard import drops, live, rollup, tables, views
from tillworks.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_extract
from tillworks.periods import HALF_YEAR_END, YEAR_END
from tillworks.schema import TABLES, Table
from tillworks.sources.csv_extracts import read_extract
from tillworks.sources.data_folder import DataFolder
from tillworks.sources.warehouse import Warehouse

DEFAULT_DROPS = (
    "reviews:cascade",
    "reviews:cascade",
    "order_amount_summary",
    "orders",
    "products:cascade",
    "customers:cascade",
)


def publish_dashboard_views(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = YEAR_END,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the five dashboard views over the loaded tables and return their control totals."""
    views.publish_views(
        DataFolder(spark, folder), Warehouse(spark, target), as_of, database
    )
    return views.compute_control_totals(spark, database)


def extracts_to_dashboard(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = HALF_YEAR_END,
    target: str | None = None,
    database: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    splittable: Sequence[str] = (),
) -> DataFrame:
    """Load all extracts, publish the dashboard views and return the customer RFM view."""
    locations = DataFolder(spark, folder).extract_files
    warehouse = Warehouse(spark, target)
    views.load_and_publish(
        locations, warehouse, as_of, database, rules, splittable=splittable
    )
    return views.read(spark, "customer_rfm", database)


def merge_extracts_into_history(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = HALF_YEAR_END,
    target: str | None = None,
    database: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    splittable: Sequence[str] = (),
) -> DataFrame:
    """Run an incremental load: merge the extracts into the loaded tables and publish the views."""
    source = DataFolder(spark, folder)

    def read_cleaned_extract(table: Table) -> DataFrame:
        location = source.extract_files(table.name)
        is_splittable = table.name in splittable
        return clean_extract(
            read_extract(spark, location, splittable=is_splittable), table, rules
        )

    return views.merge_and_publish(
        read_cleaned_extract, source.working_copy(target, *TABLES), as_of, database
    )


def drop_tables_and_views(
    spark: SparkSession,
    folder: str,
    *,
    objects: Sequence[str] = (),
    database: str | None = None,
    as_of: date = YEAR_END,
) -> DataFrame:
    """Drop objects given as NAME or NAME:cascade and report what remains after each drop.

    If no database is given, the drops run against a sandbox copy of the folder's tables and views.
    If no objects are given either, a default sequence exercises every kind of drop.
    """
    if database is None:
        database = drops.create_sandbox_database(DataFolder(spark, folder), as_of)
        objects = objects or DEFAULT_DROPS
    return drops.drop_sequentially(spark, database, objects)


def sales_fact_table(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Write order lines with their order, product and customer attributes, partitioned by month."""
    facts = tables.sales_facts(DataFolder(spark, folder))
    warehouse = Warehouse(spark, target)
    return warehouse.replace(
        "sales_facts", facts, partition_by=["order_month"], gathered=True
    )


def customer_profile_table(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = YEAR_END,
    target: str | None = None,
) -> DataFrame:
    """Write one row per customer with order metrics, favourite category, ratings and churn status."""
    profiles = tables.build_customer_profiles(DataFolder(spark, folder), as_of)
    return Warehouse(spark, target).replace("customer_profiles", profiles)


def dashboard_sales_rollup(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Write revenue, order and buyer counts by month, category and country, with all subtotals."""
    cube = rollup.build_sales_cube(DataFolder(spark, folder))
    return Warehouse(spark, target).replace("sales_rollup", cube)


def dashboard_direct_queries(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = YEAR_END,
    start: date | None = None,
    end: date | None = None,
    countries: Sequence[str] = (),
    categories: Sequence[str] = (),
    payment_methods: Sequence[str] = (),
    panels: Sequence[str] = tuple(live.PANELS),
) -> DataFrame:
    """Return dashboard panel metrics for the given filters, or for all data by default."""
    filters = live.DashboardFilters(
        as_of, start, end, countries, categories, payment_methods
    )
    return live.query_panels(DataFolder(spark, folder), filters, panels)
