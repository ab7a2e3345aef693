"""One-off data fixes for warehouse tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillworks.functions import cells
from tillworks.operators.cleaning import PARSERS, normalize_text, with_sql_columns
from tillworks.operators.grouping import nulls_last_sort_key, unpack_struct
from tillworks.operators.skew import exclude_keys
from tillworks.quality.keys import offending_rows, repeated_keys
from tillworks.schema import CUSTOMERS, TEXT, Table
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import SchemaMismatch, Warehouse

log = logging.getLogger(__name__)

NAMES_TO_REPAIR_TABLE = "customers_before_name_repair"
MISSING_NAMES_TABLE = "customers_without_name"


def fill_missing_names(warehouse: Warehouse) -> DataFrame:
    """Fill null customer names with the email's local part and flag those rows as ``repaired``.

    The pre-repair rows and the rows still missing a name are saved in separate tables for review.
    """
    customers_df = warehouse.read(CUSTOMERS.name)
    is_repairable = "name IS NULL AND email IS NOT NULL"
    updated_df = with_sql_columns(
        customers_df,
        {
            "name": f"coalesce(name, {cells.mailbox('email')})",
            "repaired": is_repairable,
        },
    )
    warehouse.replace_all(
        {
            NAMES_TO_REPAIR_TABLE: customers_df.filter(is_repairable),
            MISSING_NAMES_TABLE: updated_df.filter("name IS NULL").drop("repaired"),
        }
    )
    return warehouse.replace(CUSTOMERS.name, updated_df, notes=["repaired"])


def convert_column_type(
    warehouse: Warehouse, name: str, column: str, target_type: DataType
) -> int:
    """Convert a string column using the load-time parsers, preserving all rows and other columns.

    Returns the number of values that failed to convert and were set to null.
    """
    df = warehouse.read(name)
    current_type = df.schema[column].dataType
    if current_type == target_type:
        return 0
    if current_type != TEXT:
        raise SchemaMismatch(
            f"{name}.{column} is {current_type.simpleString()}, not text"
        )

    metrics = Observation()
    converted_df = (
        with_sql_columns(
            normalize_text(df, [column]),
            {column: PARSERS[target_type](column), "_text": column},
        )
        .observe(metrics, F.expr(f"count(_text) - count({column}) AS lost"))
        .drop("_text")
    )
    warehouse.replace(name, converted_df)
    log.info(
        "%s.%s: %d values couldn't be converted", name, column, metrics.get["lost"]
    )
    return metrics.get["lost"]


def get_dropped_rows_table_name(name: str) -> str:
    """Return the table name for distinct rows removed by ``deduplicate``, counted in ``copies``."""
    return f"{name}_dropped"


def deduplicate(warehouse: Warehouse, table: Table) -> DataFrame:
    """Keep the row with the fewest nulls per key, breaking ties by the smallest values.

    Rows with a null key are also dropped. Returns the table with each key's number of
    ``source_rows`` and whether they were ``conflicting``.
    """
    df, key = warehouse.read(table.name), table.key
    duplicate_keys_df = repeated_keys(df, key)
    violations_df = materialize(offending_rows(df, key, duplicate_keys_df))

    null_count = F.expr(
        " + ".join(f"int(isnull({column}))" for column in table.attributes)
    )
    resolved_df = (
        violations_df.dropna(subset=key)
        .groupBy(key)
        .agg(
            F.min(nulls_last_sort_key(table.attributes, null_count)).alias("best"),
            F.expr("sum(copies) AS source_rows"),
            F.expr("count(*) > 1 AS conflicting"),
        )
        .select(
            key, *unpack_struct("best", table.attributes), "source_rows", "conflicting"
        )
    )
    unique_df = exclude_keys(df.dropna(subset=key), duplicate_keys_df, key)
    deduplicated_df = unique_df.selectExpr(
        "*", "1L AS source_rows", "false AS conflicting"
    ).unionByName(resolved_df)
    dropped_df = (
        violations_df.unionByName(
            resolved_df.selectExpr(*table.columns, "-1 AS copies")
        )
        .groupBy(*table.columns)
        .agg(F.expr("sum(copies) AS copies"))
        .filter("copies > 0")
    )
    # Save the dropped rows first. The label makes the append idempotent per table version.
    label = f"from-version-{warehouse.version(table.name)}"
    warehouse.append(get_dropped_rows_table_name(table.name), dropped_df, label=label)
    return warehouse.replace(
        table.name, deduplicated_df, notes=["source_rows", "conflicting"]
    )
