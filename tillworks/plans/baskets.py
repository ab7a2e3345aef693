"""Market basket analysis. A basket is the set of products in one order and can be any size."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.cooccurrence import count_pairs
from tillworks.operators.itemsets import find_frequent_itemsets
from tillworks.operators.skew import skew_join


def find_product_associations(
    order_items: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift."""
    counts = count_pairs(_get_basket_items(order_items), min_baskets)
    pairs = counts.pairs
    for side in "ab":
        item_counts = counts.items.toDF(f"item_{side}", f"baskets_{side}")
        pairs = skew_join(pairs, item_counts, f"item_{side}", left_keys=counts.pairs)
    return pairs.selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "count AS basket_count",
        "count / baskets_a AS confidence_a_to_b",
        "count / baskets_b AS confidence_b_to_a",
        f"double(count) * {counts.basket_count} / (double(baskets_a) * baskets_b) AS lift",
    )


def find_product_bundles(
    order_items: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 5,
) -> DataFrame:
    """Return all frequent itemsets of two or more products with support of at least ``min_support``.

    ``min_baskets`` sets an absolute minimum basket count, which matters for small datasets.
    """
    basket_items = _get_basket_items(order_items)
    (total_baskets,) = basket_items.agg(F.count_distinct("basket")).first()
    return find_frequent_itemsets(
        basket_items, max(min_baskets, ceil(total_baskets * min_support))
    ).selectExpr(
        "items AS product_ids",
        "bigint(size(items)) AS set_size",
        "count AS basket_count",
        f"try_divide(count, {total_baskets}) AS support",
    )


def _get_basket_items(order_items: DataFrame) -> DataFrame:
    return order_items.selectExpr("order_id AS basket", "product_id AS item").dropna()
