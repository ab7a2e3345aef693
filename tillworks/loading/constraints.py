"""Load extracts while enforcing primary and foreign key constraints, and quarantine rejected rows.

Each cleaned row gets the first outcome that applies:

``null_key``
    The primary key is null.
``conflicting_key``
    A different row has the same primary key. All rows with that key are rejected.
``copy``
    The row is an exact duplicate, other than the first occurrence.
``no_parent``
    A foreign key has no accepted parent row, so rejections cascade to orders, items and reviews.
``accepted``
    All other rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_extract
from tillworks.operators.grouping import count_occurrences, union_all
from tillworks.operators.skew import skew_join
from tillworks.schema import TABLES, Table
from tillworks.session import run_concurrently
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import Warehouse


def get_rejected_table_name(name: str) -> str:
    """Return the table name for distinct rejected rows and their ``outcome`` and ``row_count``."""
    return f"{name}_refused"


def validate_and_load(
    read_extract: Callable[[str], DataFrame],
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the five tables with their accepted rows and return the row counts per outcome.

    Extracts are cleaned concurrently. Each table then waits for its parent tables to load, and
    fails if any of them fails.
    """
    load_futures = {name: Future() for name in TABLES}

    def load_table(table: Table) -> None:
        try:
            cleaned_df = clean_extract(read_extract(table.name), table, rules).select(
                *table.columns
            )
            distinct_df = materialize(count_occurrences(cleaned_df, "copies"))
            parents = {
                column: load_futures[name].result()
                for column, name in table.parents.items()
            }
            load_futures[table.name].set_result(
                _write_accepted_and_rejected(distinct_df, table, parents, warehouse)
            )
        except Exception as error:
            load_futures[table.name].set_exception(error)
            raise

    run_concurrently(
        warehouse.spark, (partial(load_table, table) for table in TABLES.values())
    )
    return count_outcomes(warehouse)


def count_outcomes(warehouse: Warehouse) -> DataFrame:
    """Count the stored accepted and rejected rows by table and outcome."""
    outcome_dfs = []
    for name in TABLES:
        table_name_expr = f"'{name}' AS table_name"
        outcome_dfs += [
            warehouse.read(name).selectExpr(
                table_name_expr, "'accepted' AS outcome", "1 AS row_count"
            ),
            warehouse.read(get_rejected_table_name(name)).selectExpr(
                table_name_expr, "outcome", "row_count"
            ),
        ]
    grouped = union_all(outcome_dfs).groupBy("table_name", "outcome")
    return grouped.agg(F.expr("sum(row_count) AS row_count"))


def _write_accepted_and_rejected(
    distinct_df: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    warehouse: Warehouse,
) -> DataFrame:
    """Write accepted and rejected rows to separate tables and return the accepted rows."""
    rejected_keys_df = _find_rejected_keys(distinct_df, table.key, parents)
    flagged_df = skew_join(distinct_df, rejected_keys_df, table.key, "left").selectExpr(
        *table.columns,
        "copies",
        f"if({table.key} IS NULL, 'null_key', refusal) AS refusal",
    )
    duplicate_count_expr = (
        "if(refusal IN ('null_key', 'conflicting_key'), 0, copies - 1)"
    )
    rejected_df = flagged_df.selectExpr(
        *table.columns,
        f"stack(2, refusal, copies - {duplicate_count_expr}, 'copy', {duplicate_count_expr}) AS (outcome, row_count)",
    )
    accepted_df, _ = warehouse.replace_all(
        {
            table.name: flagged_df.filter("refusal IS NULL").select(*table.columns),
            get_rejected_table_name(table.name): rejected_df.filter(
                "outcome IS NOT NULL AND row_count > 0"
            ),
        }
    )
    return accepted_df


def _find_rejected_keys(
    distinct_df: DataFrame, key: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each rejected key with its reason in ``refusal``. Only key columns are shuffled."""
    keys_df = distinct_df.selectExpr(key, *parents, "false AS orphaned")
    for foreign_key, parent_df in parents.items():
        parent_keys_df = parent_df.selectExpr(foreign_key, "true AS found")
        keys_df = (
            skew_join(
                keys_df, parent_keys_df, foreign_key, "left", left_keys=distinct_df
            )
            .withColumn(
                "orphaned",
                F.expr(f"orphaned OR {foreign_key} IS NOT NULL AND found IS NULL"),
            )
            .drop(foreign_key, "found")
        )
    reason_expr = """CASE WHEN count(*) > 1 THEN 'conflicting_key'
                      WHEN any(orphaned) THEN 'no_parent' END AS refusal"""
    return materialize(keys_df.groupBy(key).agg(F.expr(reason_expr)).dropna())
