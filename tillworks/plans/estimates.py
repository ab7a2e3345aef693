"""Approximate aggregations using sketches. Each task shuffles a fixed-size summary instead of its rows."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.sketches import distinct_sketch
from tillworks.plans.sales import aggregate_category_sales, order_month
from tillworks.schema import MONEY

# At this size, a KLL sketch has a normalized rank error below 0.02% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16384

# A frequent-items sketch with this many counters has a count error below 0.03% of the rows.
_MAX_TRACKED_PRODUCTS = 10_000


def estimate_amount_quantiles(
    orders: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order amount quantiles per payment method. Rows with a null method cover all orders.

    The sketches store integer ten-thousandths rather than doubles, so each quantile is an actual amount.
    """
    scale_factor = 10**MONEY.scale
    scaled_amount = F.expr(f"bigint(order_amount * {scale_factor})")
    method_sketches = (
        orders.dropna(subset="order_amount")
        .groupBy("payment_method")
        .agg(
            F.kll_sketch_agg_bigint(scaled_amount, _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            )
        )
    )
    rollup_sketches = (
        method_sketches.rollup("payment_method")
        .agg(F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .filter("payment_method IS NOT NULL OR grouping(payment_method) = 1")
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([p / 100 for p in percents])
    )
    quantiles_by_percent = F.map_from_arrays(
        F.lit(list(percents)).cast("array<bigint>"), quantiles
    )
    return rollup_sketches.select(
        "*", F.explode(quantiles_by_percent).alias("percent", "units")
    ).select(
        "payment_method",
        "percent",
        F.kll_sketch_get_n_bigint("sketch").alias("value_count"),
        (F.col("units").cast("decimal(19,0)") / scale_factor)
        .cast(MONEY)
        .alias("amount"),
    )


def estimate_unique_buyers(
    order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate distinct buyers per category and month. Rows with a null month hold all-time counts.

    The all-time counts come from merging the monthly sketches, which avoids a second scan.
    """
    valid_orders = orders.dropna(subset=["order_date", "customer_id"])
    return (
        aggregate_category_sales(
            order_items, products, valid_orders, order_month(), "customer_id"
        )
        .groupBy("category", "month")
        .agg(F.expr(distinct_sketch("customer_id")).alias("buyers"))
        .groupingSets([("category", "month"), ("category",)], "category", "month")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"))
    )


def estimate_best_sellers(
    order_items: DataFrame, min_share: float = 1 / 200
) -> DataFrame:
    """Return products on at least ``min_share`` of all order lines, with estimated line counts.

    The threshold is set 10% below that share so that sketch error can't cause false negatives.
    """
    share_threshold = 0.9 * min_share
    top_k = ceil(2 / share_threshold)
    max_items_tracked = max(_MAX_TRACKED_PRODUCTS, 20 * top_k)
    return (
        order_items.selectExpr(
            f"approx_top_k(product_id, {top_k}, {max_items_tracked})"
            " FILTER (WHERE product_id IS NOT NULL) AS leaders",
            "count(product_id) AS total_lines",
        )
        .selectExpr("inline(leaders) AS (product_id, approx_lines)", "total_lines")
        .filter(F.col("approx_lines") >= F.col("total_lines") * share_threshold)
    )
