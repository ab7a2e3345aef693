"""Time-series window operators.

Each operator works on one row per key and day, or per month. Window size is therefore bounded by
the date range, regardless of how many rows a key originally had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_first_date_gap(
    df: DataFrame, keys: list[str], date_column: str
) -> DataFrame:
    """Return each key's ``first_date`` and ``wait``, the days until its second distinct date, if any.

    Rows with a null key or date are ignored.
    """
    date_window = Window.partitionBy(*keys).orderBy(date_column)
    return (
        df.select(*keys, date_column)
        .dropna()
        .distinct()
        .select(
            *keys,
            F.col(date_column).alias("first_date"),
            F.datediff(F.lead(date_column).over(date_window), date_column).alias(
                "wait"
            ),
            F.row_number().over(date_window).alias("_place"),
        )
        .filter("_place = 1")
        .drop("_place")
    )


def with_previous_month(
    monthly_df: DataFrame, column: str, output_column: str
) -> DataFrame:
    """Add the previous calendar month's value of ``column``, or null if that month has no row.

    ``monthly_df`` must have one row per ``month``. The window is partitioned by year, so each
    December is replicated into the next year's partition to supply January's previous value.
    """
    partition_years = F.expr("sequence(year(month), year(add_months(month, 1)))")
    previous_month_window = (
        Window.partitionBy("_year")
        .orderBy(F.expr("year(month) * 12 + month(month)"))
        .rangeBetween(-1, -1)
    )
    return (
        monthly_df.withColumn("_year", F.explode(partition_years))
        .withColumn(output_column, F.max(column).over(previous_month_window))
        .filter("_year = year(month)")
        .drop("_year")
    )
