"""Statistics on order headers: amounts, payment methods and statuses."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import (
    CENTS_TYPE,
    sqrt_to_cents,
    rounded_ratio,
    safe_divide,
    round_to_cents,
    total,
)
from tillworks.operators.cleaning import COD, PENDING, UNKNOWN
from tillworks.operators.grouping import count_occurrences
from tillworks.operators.ordering import build_sorted_histogram, value_at
from tillworks.plans.activity import count_monthly_buyers
from tillworks.plans.sales import order_month
from tillworks.schema import MONEY


def summarize_amounts(orders: DataFrame) -> DataFrame:
    """Return one row of order amount statistics. The median and mode are exact and unrounded.

    Ties for the mode resolve to the smallest amount. The mode is null if nulls are more frequent
    than any single amount.
    """
    histogram = build_sorted_histogram(
        orders.dropna(subset="order_amount"), "order_amount"
    )
    count = histogram.grand_total
    median_low, median_high = (
        value_at("order_amount", str(position // 2)) for position in (count - 1, count)
    )
    amount_stats = histogram.rows.agg(
        F.struct(
            F.expr("max(order_amount) AS largest"),
            F.expr("min(order_amount) AS smallest"),
            total(F.expr("order_amount * count")).alias("total"),
            ((median_low + median_high) / 2).cast("double").alias("median"),
            F.expr("min_by(order_amount, struct(-count, order_amount)) AS mode"),
            F.expr("max(count) AS mode_count"),
        )
    )
    stddev, cv_percent = _compute_dispersion(histogram.rows, count)
    counts = orders.selectExpr(
        "count(order_id) AS total_orders",
        "count(DISTINCT customer_id) AS unique_customers",
        f"count(*) - {count} AS null_amounts",
    )
    return counts.withColumn("amounts", amount_stats.scalar()).select(
        round_to_cents("amounts.largest").alias("max_order"),
        round_to_cents("amounts.smallest").alias("min_order"),
        rounded_ratio("amounts.total", F.lit(count)).alias("avg_order"),
        F.expr("amounts.median AS median_order"),
        F.lit(stddev).cast(CENTS_TYPE).alias("std_order"),
        round_to_cents("amounts.total").alias("total_order_value"),
        "total_orders",
        "unique_customers",
        F.lit(cv_percent).cast(CENTS_TYPE).alias("cv_percent"),
        F.expr(
            "if(amounts.mode_count >= null_amounts, amounts.mode, NULL) AS mode_order"
        ),
    )


def _compute_dispersion(
    histogram: DataFrame, count: int
) -> tuple[Decimal | None, Decimal | None]:
    """Return the sample standard deviation and coefficient of variation (%), exactly rounded.

    Amounts are summed as integer ten-thousandths. For the sum of squares, each is split into high
    and low nine-digit parts, whose products can be summed without decimal overflow.
    """
    if count < 2:
        return None, None
    scale_factor, base = 10**MONEY.scale, 10**9
    terms = "units", "high * high", "high * low", "low * low"
    sums = (
        histogram.selectExpr("count", f"bigint(order_amount * {scale_factor}) AS units")
        .selectExpr("*", f"units div {base} AS high", f"units % {base} AS low")
        .selectExpr(*(f"sum(cast({term} AS decimal(19,0)) * count)" for term in terms))
    )
    sum_units, sum_high_sq, sum_cross, sum_low_sq = map(int, sums.first())
    sum_squares = sum_high_sq * base**2 + 2 * sum_cross * base + sum_low_sq
    variance = Fraction(
        count * sum_squares - sum_units**2, count * (count - 1) * scale_factor**2
    )
    if not sum_units:
        return sqrt_to_cents(variance), None
    cv_squared = variance * Fraction(100 * count * scale_factor, sum_units) ** 2
    return sqrt_to_cents(variance), sqrt_to_cents(cv_squared).copy_sign(sum_units)


def compute_payment_probability(orders: DataFrame, method: str = COD) -> DataFrame:
    """Return the share of order rows paid by ``method`` (exact match), or null for empty input."""
    return orders.agg(_share_of_rows("payment_method", method).alias("probability"))


def compute_payment_status_probabilities(orders: DataFrame) -> DataFrame:
    """Return the joint and both conditional probabilities per payment method and order status."""
    pair_counts = count_occurrences(
        orders.select("payment_method", "order_status"), "order_count"
    )

    def probability_given(column: str) -> Column:
        return safe_divide(
            "order_count", F.sum("order_count").over(Window.partitionBy(column))
        )

    return pair_counts.withColumns(
        {
            "joint_probability": safe_divide(
                "order_count", pair_counts.agg(F.sum("order_count")).scalar()
            ),
            "status_given_payment": probability_given("payment_method"),
            "payment_given_status": probability_given("order_status"),
        }
    )


def compute_operating_kpis(orders: DataFrame) -> DataFrame:
    """Return monthly orders, buyers, first-time buyers, amounts, and payment and status shares."""
    monthly_stats = (
        orders.dropna(subset="order_date")
        .groupBy(order_month())
        .agg(
            F.expr("count(*) AS order_count"),
            total("order_amount").alias("total_amount"),
            rounded_ratio(F.sum("order_amount"), F.count("order_amount")).alias(
                "avg_amount"
            ),
            _share_of_rows("payment_method", COD).alias("cod_share"),
            _share_of_rows("payment_method", UNKNOWN).alias("unknown_payment_share"),
            _share_of_rows("order_status", PENDING).alias("pending_share"),
        )
    )
    month_column, order_count_column, *metric_columns = monthly_stats.columns
    return monthly_stats.join(
        count_monthly_buyers(orders), month_column, "left"
    ).selectExpr(
        month_column,
        order_count_column,
        "zeroifnull(active_customers) AS buyer_count",
        "zeroifnull(new_customers) AS new_buyer_count",
        *metric_columns,
    )


def _share_of_rows(column: str, value: str) -> Column:
    return F.try_divide(F.count_if(F.col(column) == value), F.count("*"))
