"""Profile the columns of loaded tables in a single pass per table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from tillworks.functions.sketches import distinct_sketch
from tillworks.functions.sql_text import literal, quoted
from tillworks.operators.grouping import union_all
from tillworks.schema import TEXT


def catalog(spark: SparkSession, table_names: Iterable[str]) -> DataFrame:
    """Return each column's catalog metadata, row and null counts, and maximum string length."""

    def build_aggregates(position: int, column: StructField) -> str:
        name = quoted(column.name)
        default = column.metadata.get("CURRENT_DEFAULT")
        max_length = f"max(length({name}))" if column.dataType == TEXT else "NULL"
        return f"""
            {position}L AS ordinal_position,
            {literal(column.dataType.simpleString())} AS data_type,
            {column.nullable} AS is_nullable,
            string({literal(default) if default else "NULL"}) AS column_default,
            count(*) AS row_count,
            count_if({name} IS NULL) AS null_count,
            bigint({max_length}) AS max_length"""

    return _aggregate_per_column(
        {name: spark.table(name) for name in table_names}, build_aggregates
    )


def estimate_distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""

    def build_aggregates(position: int, column: StructField) -> str:
        name = quoted(column.name)
        return f"""
            count({name}) AS value_count,
            least(count({name}), hll_sketch_estimate({distinct_sketch(name)})) AS approx_distinct"""

    return _aggregate_per_column(tables, build_aggregates)


def _aggregate_per_column(
    tables: Mapping[str, DataFrame], build_aggregates: Callable[[int, StructField], str]
) -> DataFrame:
    """Return one row per column with the aggregates from ``build_aggregates(position, field)``."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_structs = ", ".join(
            f"""({literal(name)} AS table_name, {literal(column.name)} AS column_name,
                 {build_aggregates(position, column)})"""
            for position, column in enumerate(df.schema, 1)
        )
        return df.selectExpr(f"inline(array({column_structs}))")

    return union_all(profile_table(name, df) for name, df in tables.items())
