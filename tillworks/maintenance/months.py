"""Partition order tables by month so that updates rewrite only the affected partitions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.skew import skew_join, exclude_keys
from tillworks.schema import ORDERS
from tillworks.sources.warehouse import Warehouse

_MONTH_COLUMN = "order_month"


def month_partition_value(date_column: str = "order_date") -> Column:
    """Return the first day of the date's month as a string, or ``undated`` for a null date."""
    return F.expr(f"nvl(string(trunc({date_column}, 'month')), 'undated')").alias(
        _MONTH_COLUMN
    )


def month_of_part(part: str) -> str | None:
    """Extract the month partition value from a path, or return None if it is unpartitioned."""
    match = re.search(rf"/{_MONTH_COLUMN}=([^/]+)$", part)
    return match and match[1]


def read_partitions(warehouse: Warehouse, name: str, paths: list[str]) -> DataFrame:
    table_df = warehouse.read(name)
    return (
        warehouse.spark.read.schema(table_df.schema).parquet(*paths)
        if paths
        else table_df.limit(0)
    )


def write_partitioned(
    warehouse: Warehouse, name: str, df: DataFrame, retained_paths: Sequence[str] = ()
) -> None:
    with_month_df = df.select("*", month_partition_value())
    warehouse.replace(
        name,
        with_month_df,
        notes=[_MONTH_COLUMN],
        partition_by=[_MONTH_COLUMN],
        keeping=retained_paths,
    )


def partition_by_month(warehouse: Warehouse, name: str) -> None:
    """Rewrite any unpartitioned data in the table into month partitions."""
    paths = warehouse.parts(name)
    if unpartitioned_paths := [path for path in paths if not month_of_part(path)]:
        write_partitioned(
            warehouse,
            name,
            read_partitions(warehouse, name, unpartitioned_paths),
            [*filter(month_of_part, paths)],
        )


def replace_orders(
    warehouse: Warehouse, name: str, keys_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Replace all rows matching the distinct ``keys_df`` with ``updates_df`` and return the table.

    Only the key and date columns are scanned to find the partitions containing those orders. Those
    partitions, the partitions of the new rows, and any unpartitioned data are rewritten; all other
    files are left in place.
    """
    key, paths = ORDERS.key, warehouse.parts(name)
    retained_paths = list(filter(month_of_part, paths))
    if retained_paths:
        dates_df = read_partitions(warehouse, name, retained_paths).select(
            key, "order_date"
        )
        matched_df = skew_join(dates_df, keys_df.select(key), key, "left_semi")
        months_df = (
            matched_df.select(month_partition_value())
            .union(updates_df.select(month_partition_value()))
            .distinct()
        )
        affected_months = {month for (month,) in months_df.collect()}
        retained_paths = [
            path
            for path in retained_paths
            if month_of_part(path) not in affected_months
        ]
    unchanged_df = exclude_keys(
        read_partitions(warehouse, name, sorted({*paths} - {*retained_paths})),
        keys_df,
        key,
    )
    write_partitioned(
        warehouse, name, unchanged_df.unionByName(updates_df), retained_paths
    )
    return warehouse.read(name)
