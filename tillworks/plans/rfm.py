"""Recency, frequency and monetary (RFM) scoring. A score of 1 is the worst on each measure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import days_since
from tillworks.functions.money import total
from tillworks.operators.grouping import count_occurrences
from tillworks.operators.ordering import Measure, with_ntiles
from tillworks.operators.skew import skew_join

DEFAULT_TILES = 5

# Null recency (no dated orders) ranks as least recent; null monetary (no amounts) ranks highest.
SCORE_MEASURES = {
    "r_score": Measure("-recency", nulls="first"),
    "f_score": Measure("frequency"),
    "m_score": Measure("monetary", nulls="last"),
}


def compute_measures(orders: DataFrame, as_of: date) -> DataFrame:
    """Return days since the latest order, order row count and total amount per customer id."""
    return orders.groupBy("customer_id").agg(
        days_since(F.max("order_date"), as_of).alias("recency"),
        F.expr("count(*) AS frequency"),
        total("order_amount").alias("monetary"),
    )


def compute_scores(
    customers: DataFrame, orders: DataFrame, as_of: date, tiles: int = DEFAULT_TILES
) -> DataFrame:
    """Score every customer row that has orders by splitting each measure into equal-sized ntiles.

    Ties are broken by id and name, so equal values can fall into different tiles.
    """
    buyers = skew_join(
        customers.select("customer_id", "name"),
        compute_measures(orders, as_of),
        "customer_id",
    )
    return with_ntiles(
        buyers, SCORE_MEASURES, ["customer_id", "isnull(name)", "name"], tiles
    )


def summarize_segments(scores: DataFrame) -> DataFrame:
    """Summarize the size and monetary value of each score combination from ``compute_scores``."""
    return scores.groupBy(*SCORE_MEASURES).agg(
        F.expr("count(*) AS customer_count"),
        total("monetary").alias("total_monetary"),
        F.expr("avg(recency) AS avg_recency"),
        F.expr("avg(frequency) AS avg_frequency"),
    )


def compute_approx_scores(
    customers: DataFrame, orders: DataFrame, as_of: date, tiles: int = DEFAULT_TILES
) -> DataFrame:
    """Score each distinct known buyer against cut points from a quantile sketch, avoiding a sort.

    Equal values get equal scores, so tiles differ in size. A null measure gets a null score. The
    cut points have a rank error of at most 0.01% of the customers.
    """
    buyers = _filter_known_customers(compute_measures(orders, as_of), customers)
    # Subtract an epsilon so that a quantile at an exact integer rank isn't rounded up to the next.
    quantiles = [tile / tiles - 1e-12 for tile in range(1, tiles)]
    measure_exprs = {
        name: F.expr(f"double({measure.value})")
        for name, measure in SCORE_MEASURES.items()
    }
    sketches = (
        F.percentile_approx(value, quantiles).alias(name)
        for name, value in measure_exprs.items()
    )
    cut_points = buyers.agg(F.struct(*sketches))

    def compute_score(name: str, value: Column) -> Column:
        tile_index = F.array_size(
            F.filter(f"cuts.{name}", lambda cut_point: cut_point < value)
        )
        return F.when(value.isNotNull(), 1 + tile_index).cast("bigint")

    return (
        buyers.withColumn("cuts", cut_points.scalar())
        .withColumns(
            {name: compute_score(name, value) for name, value in measure_exprs.items()}
        )
        .drop("cuts")
    )


def compute_score_migration(
    customers: DataFrame,
    orders: DataFrame,
    start_date: date,
    end_date: date,
    tiles: int = DEFAULT_TILES,
) -> DataFrame:
    """Count known customers per measure and score transition between two dates.

    Customers are scored as of each date, using orders up to and including it. Those whose first
    order falls between the two dates have a null ``score_before``.
    """
    aggregates = {
        "recency": "max(unix_date(order_date))",
        "frequency": "sum(1)",
        "monetary": "sum(zeroifnull(order_amount))",
    }
    snapshot_exprs = {
        f"{measure}_{suffix}": f"{aggregate} FILTER (WHERE order_date <= DATE'{as_of}')"
        for measure, aggregate in aggregates.items()
        for suffix, as_of in (("before", start_date), ("after", end_date))
    }
    buyers = (
        orders.filter(F.col("order_date") <= end_date)
        .groupBy("customer_id")
        .agg(
            *(
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in snapshot_exprs.items()
            )
        )
    )
    score_measures = {f"{name}_score": Measure(name) for name in snapshot_exprs}
    scores = with_ntiles(
        _filter_known_customers(buyers, customers),
        score_measures,
        ["customer_id"],
        tiles,
    )
    stack_args = ", ".join(
        f"'{name}', {name}_before_score, {name}_after_score" for name in aggregates
    )
    return count_occurrences(
        scores.selectExpr(
            f"stack(3, {stack_args}) AS (measure, score_before, score_after)"
        ),
        "customer_count",
    )


def _filter_known_customers(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    return buyers.join(customers.select("customer_id").distinct(), "customer_id")
