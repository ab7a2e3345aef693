"""Profile extracts before loading to find values that are missing, malformed or will be rewritten.

These checks reuse the load's parsing and cleaning functions, so their results match the load's.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions import cells
from tillworks.functions.money import total
from tillworks.operators.cleaning import (
    DEFAULT_RULES,
    PARSERS,
    CleaningRules,
    normalize_text,
    get_table_corrections,
    build_cast_expr,
)
from tillworks.operators.grouping import union_all
from tillworks.schema import DATE, ORDERS, Table
from tillworks.session import create_small_dataframe

# Minimum percentage of a column's non-missing cells that must match its likely type.
LIKELY_TYPE_MIN_PERCENT = 90


def profile_missing_values(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count each column's null, blank, missing-value marker, padded and plain cells."""
    categories = {
        "null_cells": "text IS NULL",
        "blank_cells": "text = ''",
        "marker_cells": cells.is_missing("text"),
        "padded_cells": "text <> cell",
        "plain_cells": "true",
    }
    return _count_cells(extracts, categories)


def profile_column_types(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count each column's non-missing cells by type and infer the column's type.

    ``strict_type`` matches all of those cells, and ``likely_type`` matches most of them.
    """
    categories = {
        "missing_cells": cells.is_missing("text"),
        "integer_cells": cells.is_integer("text"),
        "number_cells": cells.is_number("text"),
        "date_cells": f"{cells.parse_date('text')} IS NOT NULL",
        "text_cells": "true",
    }
    type_exprs = (
        f"{_inferred_type_expr(100)} AS strict_type",
        f"{_inferred_type_expr(LIKELY_TYPE_MIN_PERCENT)} AS likely_type",
    )
    return (
        _count_cells(extracts, categories)
        .drop("missing_cells")
        .selectExpr("*", *type_exprs)
    )


def _inferred_type_expr(min_percent: int) -> str:
    threshold = (
        f"{min_percent} * (integer_cells + number_cells + date_cells + text_cells)"
    )
    return f"""CASE WHEN {threshold} = 0 THEN 'empty'
                    WHEN 100 * integer_cells >= {threshold} THEN 'integer'
                    WHEN 100 * (integer_cells + number_cells) >= {threshold} THEN 'number'
                    WHEN 100 * date_cells >= {threshold} THEN 'date'
                    ELSE 'text' END"""


def _count_cells(
    extracts: Mapping[str, DataFrame], categories: Mapping[str, str]
) -> DataFrame:
    """Count each column's cells by the first category whose SQL predicate matches.

    Predicates can reference the raw value as ``cell`` and the trimmed value as ``text``.
    """
    columns, indexed_cells = [], []
    for name, df in extracts.items():
        exploded = df.selectExpr("posexplode(array(*)) AS (place, cell)")
        indexed_cells.append(
            exploded.selectExpr(f"place + {len(columns)} AS place", "cell")
        )
        columns += [(name, column) for column in df.columns]

    when_clauses = " ".join(
        f"WHEN {predicate} THEN {i}" for i, predicate in enumerate(categories.values())
    )
    counts = (
        union_all(indexed_cells)
        .selectExpr("*", f"{cells.strip('cell')} AS text")
        .selectExpr("place", f"CASE {when_clauses} END AS kind")
        .groupBy("place")
        .agg(
            *(
                F.expr(f"count_if(kind = {i}) AS {category}")
                for i, category in enumerate(categories)
            )
        )
    )
    column_lookup = create_small_dataframe(
        counts.sparkSession,
        [(position, *column) for position, column in enumerate(columns)],
        "place int, table_name string, column_name string",
    )
    return column_lookup.join(counts, "place", "left").drop("place").fillna(0)


def find_unparseable_cells(
    extract: DataFrame, table: Table, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the non-missing date and numeric cells that fail to parse and would load as null."""
    column_types = {
        column.name: column.dataType
        for column in table.schema
        if column.dataType in PARSERS and column.name in extract.columns
    }
    checks = []
    for name, data_type in column_types.items():
        is_unparseable = f"{name} IS NOT NULL AND {PARSERS[data_type](name)} IS NULL"
        reason = "bad_date" if data_type == DATE else "bad_number"
        checks.append(f"{is_unparseable}, '{name}', _given.{name}, '{reason}'")
    unpivot_expr = f"stack({len(checks)}, {', '.join(checks)})"
    with_raw_values = extract.withColumn("_given", F.struct(*column_types))
    return (
        normalize_text(with_raw_values, [table.key, *column_types], rules)
        .selectExpr(
            table.key, f"{unpivot_expr} AS (is_lost, column_name, raw_value, reason)"
        )
        .filter("is_lost")
        .selectExpr(
            "column_name",
            f"{build_cast_expr(table.key, table)} AS row_id",
            "raw_value",
            "reason",
        )
    )


def audit_order_rules(
    extract: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each payment method and status pair before and after cleaning, with order totals."""
    corrections = get_table_corrections(ORDERS, rules)
    payment_expr = corrections["payment_method"]
    status_expr = corrections["order_status"]
    return (
        normalize_text(extract, [*corrections, "order_amount"], rules)
        .groupBy(*corrections)
        .agg(
            F.expr("count(*) AS order_count"),
            total(F.expr(build_cast_expr("order_amount", ORDERS))).alias(
                "total_amount"
            ),
        )
        .selectExpr(
            "payment_method AS payment_before",
            "order_status AS status_before",
            f"{payment_expr} AS payment_after",
            f"{status_expr} AS status_after",
            f"NOT (payment_method <=> {payment_expr} AND order_status <=> {status_expr}) AS changed",
            "order_count",
            "total_amount",
        )
    )
