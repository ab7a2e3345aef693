"""Aggregation and deduplication helpers.

Each input partition is reduced map-side before the shuffle, so even a hot key with a billion rows
shuffles only one row per partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def count_occurrences(df: DataFrame, count_column: str) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``count_column``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_column))


def nulls_last_sort_key(columns: Sequence[str], *leading_keys: Column) -> Column:
    """Build a struct that sorts by ``leading_keys``, then by each column with nulls last."""
    fields = list(leading_keys)
    for column in columns:
        fields += [F.isnull(column).alias(f"_no_{column}"), F.col(column)]
    return F.struct(*fields)


def unpack_struct(struct_column: str, fields: Iterable[str]) -> list[str]:
    """Return select expressions that extract the given struct fields as top-level columns."""
    return [f"{struct_column}.{field}" for field in fields]


def min_row_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return each key with the ``order_by`` columns of its first row (ascending, nulls last).

    Spark plans this as a window group limit, which keeps only one row per key before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*map(F.asc_nulls_last, order_by))
    )
    return (
        df.withColumn("_place", row_number).filter("_place = 1").select(key, *order_by)
    )


def max_row_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return each key with the ``order_by`` columns of its maximum row (nulls sort lowest).

    Also supports streaming DataFrames, where the state for each key is its maximum row so far.
    """
    max_rows = df.groupBy(key).agg(F.max(F.struct(*order_by)).alias("chosen"))
    return max_rows.select(key, *unpack_struct("chosen", order_by))
