"""Data quality jobs. Jobs that save their results write to the warehouse at ``target``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_extract
from tillworks.operators.grouping import union_all
from tillworks.quality import columns, comparisons, consistency, extracts, keys
from tillworks.schema import ORDERS, PRODUCTS, TABLES
from tillworks.sources.data_folder import EXTRACT_PREFIX, LOADED_PREFIX, DataFolder
from tillworks.sources.warehouse import Warehouse


def missing_value_profile(
    spark: SparkSession, folder: str, *, splittable: Sequence[str] = ()
) -> DataFrame:
    """Profile the missing and whitespace-padded values in each extract column."""
    return extracts.profile_missing_values(
        DataFolder(spark, folder, splittable).extracts()
    )


def infer_column_types(
    spark: SparkSession, folder: str, *, splittable: Sequence[str] = ()
) -> DataFrame:
    """Infer each extract column's type and count its cells by type."""
    return extracts.profile_column_types(
        DataFolder(spark, folder, splittable).extracts()
    )


def rejected_cells(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    splittable: Sequence[str] = (),
) -> DataFrame:
    """Write the extracts' unparseable dates and numbers to the warehouse."""
    data_folder = DataFolder(spark, folder, splittable)
    rejected = union_all(
        extracts.find_unparseable_cells(data_folder.extract(name), table).selectExpr(
            f"'{EXTRACT_PREFIX}{name}' AS table_name", "*"
        )
        for name, table in TABLES.items()
    )
    return Warehouse(spark, target).replace("rejected_cells", rejected)


def order_rule_audit(
    spark: SparkSession, folder: str, *, splittable: Sequence[str] = ()
) -> DataFrame:
    """Report how a load would rewrite statuses and payment methods, by order count and amount."""
    return extracts.audit_order_rules(
        DataFolder(spark, folder, splittable).extract(ORDERS.name)
    )


def catalog_changes(
    spark: SparkSession,
    folder: str,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    splittable: Sequence[str] = (),
) -> DataFrame:
    """Return the products that loading the new extract would add, remove or change."""
    data_folder = DataFolder(spark, folder, splittable)
    new_products = clean_extract(data_folder.extract(PRODUCTS.name), PRODUCTS, rules)
    return comparisons.diff_products(data_folder.products, new_products)


def column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Register the loaded tables as temp views and describe their columns."""
    return columns.catalog(spark, DataFolder(spark, folder).register(LOADED_PREFIX))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-null count and approximate distinct count of each loaded column."""
    return columns.estimate_distinct_counts(DataFolder(spark, folder).loaded_tables())


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find null or duplicate primary keys in the loaded tables."""
    return keys.broken_keys(DataFolder(spark, folder), LOADED_PREFIX)


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys that reference a missing customer, order or product."""
    return keys.orphans(DataFolder(spark, folder), LOADED_PREFIX)


def data_quality_report(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Write the number of violating rows per loaded table and declared rule to the warehouse."""
    violations = keys.rule_violations(DataFolder(spark, folder), LOADED_PREFIX)
    return Warehouse(spark, target).replace(
        "data_quality_report", violations.hint("rebalance")
    )


def order_amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose amount doesn't match the sum of their line items."""
    shop = DataFolder(spark, folder)
    return comparisons.find_unreconciled_orders(shop.orders, shop.order_items)


def cross_table_contradictions(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that predate signup, and reviews that predate the order or aren't the buyer's."""
    shop = DataFolder(spark, folder)
    return consistency.find_inconsistencies(shop.customers, shop.orders, shop.reviews)
