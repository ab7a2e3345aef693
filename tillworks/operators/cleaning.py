"""Clean raw extracts and parse their string columns into typed columns.

Cleaning consists of a few projections that Spark fuses with the scan. It never shuffles, drops or
duplicates rows, and works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillworks.functions import cells
from tillworks.functions.sql_text import quoted
from tillworks.schema import (
    CUSTOMERS,
    DATE,
    MONEY,
    ORDERS,
    QUANTITY,
    RATING,
    REVIEWS,
    Table,
)

# Payment methods and order statuses used by rules and reports, spelled as in the source data.
COD = "COD"
SHIPPED = "Shipped"
PENDING = "Pending"
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
RETURNED = "Returned"
UNKNOWN = "Unknown"

PARSERS = {
    DATE: cells.parse_date,
    MONEY: cells.parse_money,
    QUANTITY: cells.parse_quantity,
    RATING: cells.parse_rating,
}

# Missing ratings must stay null: filling them with 0 would bias averages downward.
_ZERO_IF_MISSING = (MONEY, QUANTITY)


@dataclass(frozen=True)
class CleaningRules:
    """Shop-specific cleaning configuration.

    ``markers`` overrides the missing-value markers per column, for example to keep the country
    code ``NA``. ``shipped_implies_cod`` marks every shipped order as cash on delivery.
    """

    markers: Mapping[str, Sequence[str]] = field(default_factory=dict)
    shipped_implies_cod: bool = True


DEFAULT_RULES = CleaningRules()


def clean_extract(
    extract: DataFrame, table: Table, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean a raw extract and conform it to the table's schema.

    Values are trimmed, missing values become null, and IDs, dates and numbers are parsed. A missing
    amount or quantity becomes 0 and a malformed one null, so the two can be distinguished.
    Table-specific corrections are applied next. Schema columns absent from the extract stay null
    and their corrections are skipped. Extra columns pass through unchanged, after the others.
    """
    present_columns = [column for column in table.columns if column in extract.columns]
    if not present_columns:
        raise ValueError(f"{extract.columns} are not the columns of {table.name}")
    cast_exprs = {
        column.name: (
            build_cast_expr(column.name, table)
            if column.name in present_columns
            else f"cast(NULL AS {column.dataType.simpleString()})"
        )
        for column in table.schema
    }
    corrections = {
        column: rule
        for column, rule in get_table_corrections(table, rules).items()
        if column in present_columns
    }
    cleaned = with_sql_columns(
        with_sql_columns(normalize_text(extract, present_columns, rules), cast_exprs),
        corrections,
    )
    extra_columns = [
        column for column in extract.columns if column not in table.columns
    ]
    return cleaned.selectExpr(*table.columns, *map(quoted, extra_columns))


def normalize_text(
    extract: DataFrame, columns: Sequence[str], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Trim the given columns and replace missing-value markers with null."""
    markers = {name: rules.markers.get(name, cells.MISSING_MARKERS) for name in columns}
    trimmed = with_sql_columns(extract, {name: cells.strip(name) for name in columns})
    nullify_exprs = {
        name: cells.null_if_missing(name, markers[name]) for name in columns
    }
    return with_sql_columns(trimmed, nullify_exprs)


def build_cast_expr(column: str, table: Table) -> str:
    """Build the SQL expression that casts a ``normalize_text`` output column to its schema type."""
    data_type = table.schema[column].dataType
    if column in table.id_columns:
        return cells.parse_id(column)
    if data_type in _ZERO_IF_MISSING:
        return f"if({column} IS NULL, 0, {PARSERS[data_type](column)})"
    return PARSERS[data_type](column) if data_type in PARSERS else column


def get_table_corrections(
    table: Table, rules: CleaningRules = DEFAULT_RULES
) -> dict[str, str]:
    """Return the table's SQL corrections by column. Each is evaluated on the uncorrected row."""
    if table == CUSTOMERS:
        return {
            "name": f"coalesce(name, {cells.mailbox('lower(email)')})",
            "email": "lower(email)",
            "gender": f"nullif(gender, '{UNKNOWN}')",
        }
    if table == ORDERS:
        status = f"coalesce(order_status, if(payment_method = '{COD}', '{SHIPPED}', '{PENDING}'))"
        payment = f"coalesce(payment_method, '{UNKNOWN}')"
        if rules.shipped_implies_cod:
            payment = f"if({status} = '{SHIPPED}', '{COD}', {payment})"
        return {"payment_method": payment, "order_status": status}
    if table == REVIEWS:
        return {"review_text": "coalesce(review_text, '')"}
    return {}


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL expression strings."""
    columns = {name: quoted(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in columns.items())
    )
