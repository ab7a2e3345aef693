"""The five named views that back the dashboard.

Each view reads a materialized result, so opening a dashboard page doesn't re-sort or re-join the
source tables. Republish the views to refresh them after the tables are reloaded.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.money import TOTAL_TYPE
from tillworks.functions.sql_text import quoted
from tillworks.loading.extracts import LoadFailed, Locations, load_extracts
from tillworks.maintenance.merges import merge_batch
from tillworks.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillworks.operators.grouping import union_all
from tillworks.plans import cohorts, customers, orders, products, rfm
from tillworks.schema import REVIEWS, TABLES, ShopTables, Table
from tillworks.session import run_concurrently
from tillworks.sources.catalog import (
    register_external_table,
    qualify_table_name,
    get_or_create_database,
)
from tillworks.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ViewDefinition:
    """A view's query for an as-of date, its source tables and its control total column."""

    compute: Callable[[ShopTables, date], DataFrame]
    tables: tuple[str, ...]
    control_column: str


VIEWS = {
    "order_amount_summary": ViewDefinition(
        lambda shop, as_of: orders.summarize_amounts(shop.orders),
        ("orders",),
        "total_order_value",
    ),
    "customer_rfm": ViewDefinition(
        lambda shop, as_of: rfm.compute_scores(shop.customers, shop.orders, as_of),
        ("customers", "orders"),
        "monetary",
    ),
    "customer_spend_rank": ViewDefinition(
        lambda shop, as_of: customers.rank_customers_by_spend(shop.orders),
        ("orders",),
        "total_spend",
    ),
    "top_products": ViewDefinition(
        lambda shop, as_of: products.rank_products_by_revenue(
            shop.order_items, shop.orders, shop.products
        ),
        ("order_items", "orders", "products"),
        "total_revenue",
    ),
    "cohort_first_month": ViewDefinition(
        lambda shop, as_of: cohorts.compute_first_month_retention(
            shop.customers, shop.orders
        ),
        ("customers", "orders"),
        "active_customers",
    ),
}


def publish_views(
    shop: ShopTables, warehouse: Warehouse, as_of: date, database: str | None = None
) -> None:
    """Materialize the results of all views, then create or replace the views over them.

    The views are session-scoped temp views by default, or persistent catalog views in ``database``.
    """
    spark = warehouse.spark
    if database:
        get_or_create_database(spark, database)

    def materialize_view(name: str) -> DataFrame:
        return warehouse.replace(name, VIEWS[name].compute(shop, as_of))

    results = run_concurrently(
        spark, (partial(materialize_view, name) for name in VIEWS)
    )
    for name, result_df in zip(VIEWS, results):
        if database is None:
            result_df.createOrReplaceTempView(name)
        else:
            (path,) = warehouse.folders(name)
            query = f"SELECT * FROM parquet.{quoted(path)}"
            spark.sql(
                f"CREATE OR REPLACE VIEW {qualify_table_name(database, name)} AS {query}"
            )


def load_and_publish(
    locations: Locations,
    warehouse: Warehouse,
    as_of: date,
    database: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    *,
    splittable: Collection[str] = (),
) -> None:
    """Load the extracts, filling in missing names, and publish the views over them.

    If any source table of the views fails to load, raise ``LoadFailed`` and leave the existing
    views unchanged, so that they never mix stale and fresh data.
    """
    reports = load_extracts(
        locations, warehouse, rules, splittable=splittable, database=database
    )
    load_errors = {
        r.table_name: r.error
        for r in reports
        if r.error and r.table_name != REVIEWS.name
    }
    if load_errors:
        raise LoadFailed(f"the views weren't published: {load_errors}")
    publish_views(warehouse.shop(), warehouse, as_of, database)


def merge_and_publish(
    get_batch: Callable[[Table], DataFrame],
    warehouse: Warehouse,
    as_of: date,
    database: str | None = None,
) -> DataFrame:
    """Merge each table's cleaned batch, then publish the views once all merges have finished.

    Return a report with each table's merge counts and each view's control totals.
    """

    def merge_table(table: Table) -> DataFrame:
        counts_df = merge_batch(warehouse, table, get_batch(table))
        if database:
            register_external_table(
                warehouse, table.name, get_or_create_database(warehouse.spark, database)
            )
        return counts_df.selectExpr(f"'{table.name}' AS object_name", "*")

    merge_reports = run_concurrently(
        warehouse.spark, (partial(merge_table, table) for table in TABLES.values())
    )
    publish_views(warehouse.shop(), warehouse, as_of, database)
    totals_df = compute_control_totals(warehouse.spark, database).withColumnRenamed(
        "view_name", "object_name"
    )
    return union_all(merge_reports).unionByName(totals_df, allowMissingColumns=True)


def read(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    return spark.table(qualify_table_name(database, name))


def drop_views(spark: SparkSession, database: str | None = None) -> None:
    """Drop the views if they exist, without deleting their materialized results."""
    for name in VIEWS:
        if database is None:
            spark.catalog.dropTempView(name)
        else:
            spark.sql(f"DROP VIEW IF EXISTS {qualify_table_name(database, name)}")


def compute_control_totals(
    spark: SparkSession, database: str | None = None
) -> DataFrame:
    """Return each view's row count and control total, querying it by name as the dashboard does."""
    return union_all(
        read(spark, name, database).selectExpr(
            f"'{name}' AS view_name",
            "count(*) AS row_count",
            f"cast(sum({view.control_column}) AS {TOTAL_TYPE}) AS control_total",
        )
        for name, view in VIEWS.items()
    )
