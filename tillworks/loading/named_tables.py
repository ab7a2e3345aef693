"""Register the five tables in a catalog database and audit them from a separate Spark session."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.loading.extracts import LoadFailed, Locations, load_extracts
from tillworks.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillworks.schema import TABLES, ShopTables, Table
from tillworks.session import run_concurrently, create_small_dataframe
from tillworks.sources import catalog
from tillworks.sources.warehouse import Warehouse


def load_and_reload(
    shop: ShopTables,
    locations: Locations,
    warehouse: Warehouse,
    database: str | None,
    rules: CleaningRules = DEFAULT_RULES,
    *,
    splittable: Collection[str] = (),
) -> DataFrame:
    """Write the shop tables (load 1), overwrite them with the extracts (load 2), and audit both."""
    spark = warehouse.spark
    database = catalog.get_or_create_database(warehouse.spark, database)
    warehouse.replace_all({name: shop.table(name) for name in TABLES})
    for name in TABLES:
        catalog.register_external_table(warehouse, name, database)
    initial_audit = audit_tables(spark, database)

    reports = load_extracts(
        locations, warehouse, rules, splittable=splittable, database=database
    )
    if errors := {
        report.table_name: report.error for report in reports if report.error
    }:
        raise LoadFailed(f"these tables keep the rows of the first load: {errors}")
    audits = enumerate((initial_audit, audit_tables(spark, database)), 1)
    return create_small_dataframe(
        spark,
        [(load_no, *counts) for load_no, audit in audits for counts in audit],
        "load_no bigint, table_name string, rows_by_name bigint, rows_at_location bigint,"
        " distinct_keys bigint, null_cells bigint",
    )


def audit_tables(spark: SparkSession, database: str) -> list[tuple]:
    """Count each table's rows (by name and location), distinct keys and nulls in a new session."""
    audit_session = spark.newSession()

    def audit_table(table: Table) -> tuple:
        null_count_expr = " + ".join(
            f"count_if({column} IS NULL)" for column in table.columns
        )
        catalog_df = audit_session.table(
            catalog.qualify_table_name(database, table.name)
        )
        key_count_expr = f"count(DISTINCT {table.key})"
        row_count, key_count, null_count = catalog_df.selectExpr(
            "count(*)", key_count_expr, null_count_expr
        ).first()
        location_row_count = catalog.read_table_location(
            audit_session, database, table.name
        ).count()
        return table.name, row_count, location_row_count, key_count, null_count

    return run_concurrently(
        audit_session, (partial(audit_table, table) for table in TABLES.values())
    )
