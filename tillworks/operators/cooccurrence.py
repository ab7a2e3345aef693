"""Compute exact item co-occurrence counts without enumerating every pair in very large baskets.

Items in fewer than ``min_count`` baskets can't form a frequent pair, so they are pruned first.
Small baskets have a bounded size; identical ones are grouped, and their pair counts are partially
aggregated before the shuffle. Large baskets go through a prefix filter (Chaudhuri, Ganti and
Kaushik, ICDE 2006): each item skips the ``min_count - 1`` largest baskets that contain it. A pair
that shares ``min_count`` baskets is still generated from the smallest of them, and the skipped
baskets are then counted by lookup for those candidate pairs only. As a result, a basket containing
the whole catalogue generates no pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.grouping import count_occurrences
from tillworks.operators.skew import skew_join
from tillworks.session import run_concurrently
from tillworks.sources.scratch import Materializer, materialize, temporary_steps

# Maximum number of items held in one row. Affects performance only, not results.
BLOCK_SIZE = 512


@dataclass(frozen=True)
class Cooccurrence:
    """``pairs`` has ``item_a < item_b`` and ``count``; ``items`` has ``item`` and ``count``."""

    pairs: DataFrame
    items: DataFrame
    basket_count: int


def count_pairs(
    rows: DataFrame,
    min_count: int,
    block_size: int = BLOCK_SIZE,
    *,
    prepared: bool = False,
) -> Cooccurrence:
    """Count item pairs that occur in at least ``min_count`` baskets, given ``(basket, item)`` rows.

    Duplicate rows and rows containing nulls are ignored. Set ``prepared`` if the input is already
    materialized, deduplicated and free of nulls.
    """
    with temporary_steps(rows.sparkSession) as checkpoint:
        basket_items = rows if prepared else checkpoint(rows.dropna().distinct())
        item_counts, (basket_count, max_basket_size) = run_concurrently(
            rows.sparkSession,
            [
                partial(materialize, basket_items.groupBy("item").count()),
                _count_basket_sizes(basket_items)
                .selectExpr("count(*)", "zeroifnull(max(size))")
                .first,
            ],
        )
        frequent_item_rows = skew_join(
            basket_items,
            item_counts.filter(f"count >= {min_count}"),
            "item",
            "left_semi",
        )
        if max_basket_size <= block_size:
            pairs = _summed(_count_pairs_within_baskets(frequent_item_rows))
        else:
            pairs = _count_pairs_with_large_baskets(
                checkpoint(frequent_item_rows), min_count, block_size, checkpoint
            )
        return Cooccurrence(
            materialize(pairs.filter(f"count >= {min_count}")),
            item_counts,
            basket_count,
        )


def _count_basket_sizes(rows: DataFrame) -> DataFrame:
    return count_occurrences(rows.select("basket"), "size")


def _count_pairs_with_large_baskets(
    rows: DataFrame, min_count: int, block_size: int, checkpoint: Materializer
) -> DataFrame:
    """Return exact counts for a superset of the pairs that reach ``min_count``."""
    large_basket_sizes = checkpoint(
        _count_basket_sizes(rows).filter(f"size > {block_size}")
    )
    small_basket_rows = skew_join(rows, large_basket_sizes, "basket", "left_anti")
    large_basket_rows = checkpoint(skew_join(rows, large_basket_sizes, "basket"))
    skipped_baskets = checkpoint(
        _get_largest_baskets_per_item(large_basket_rows, min_count - 1)
    )
    prefix_rows = skew_join(large_basket_rows, skipped_baskets, "item", "left").filter(
        "sat_out IS NULL OR NOT array_contains(sat_out, basket)"
    )
    candidate_pairs = _count_pairs_within_baskets(small_basket_rows).unionByName(
        _count_pairs_by_block(prefix_rows, block_size)
    )
    return _add_skipped_basket_counts(
        checkpoint(_summed(candidate_pairs)), skipped_baskets, large_basket_rows
    )


def _summed(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("count").alias("count"))


def _count_pairs_within_baskets(rows: DataFrame) -> DataFrame:
    baskets = rows.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return (
        count_occurrences(baskets.select("items").filter("size(items) > 1"), "count")
        .select("*", F.posexplode("items").alias("place", "item_a"))
        .selectExpr(
            "item_a", "explode(slice(items, place + 2, size(items))) AS item_b", "count"
        )
    )


def _get_largest_baskets_per_item(
    large_basket_rows: DataFrame, count: int
) -> DataFrame:
    item_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    return (
        large_basket_rows.withColumn("place", F.row_number().over(item_window))
        .filter(F.col("place") <= count)
        .groupBy("item")
        .agg(F.collect_list("basket").alias("sat_out"))
    )


def _count_pairs_by_block(prefix_rows: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs from filtered large baskets by block, spreading block pairs across tasks."""
    blocks = (
        prefix_rows.withColumn("block_count", F.ceil(F.col("size") / block_size))
        .withColumn("block", F.pmod(F.xxhash64("item"), "block_count"))
        .groupBy("basket", "block_count", "block")
        .agg(F.collect_list("item").alias("items"))
    )
    high_expr = "explode(sequence(block, block_count - 1))"
    low_expr = "explode(sequence(0L, block))"
    left = blocks.selectExpr(
        "basket", "block AS low", f"{high_expr} AS high", "items AS items_a"
    )
    right = blocks.selectExpr(
        "basket", f"{low_expr} AS low", "block AS high", "items AS items_b"
    )
    return (
        left.join(right, ["basket", "low", "high"])
        .repartition("basket", "low", "high")
        .withColumn("a", F.explode("items_a"))
        .withColumn("b", F.explode("items_b"))
        .filter("low < high OR a < b")
        .selectExpr("least(a, b) AS item_a", "greatest(a, b) AS item_b", "1L AS count")
    )


def _add_skipped_basket_counts(
    candidate_pairs: DataFrame, skipped_baskets: DataFrame, large_basket_rows: DataFrame
) -> DataFrame:
    """Add to each pair's count the baskets that contain both items but were skipped for either."""
    pairs_with_skipped = candidate_pairs
    for side in "ab":
        skipped_for_side = skipped_baskets.toDF(f"item_{side}", f"sat_out_{side}")
        pairs_with_skipped = skew_join(
            pairs_with_skipped,
            skipped_for_side,
            f"item_{side}",
            left_keys=candidate_pairs,
        )
    # To avoid double counting, a basket skipped for both items is looked up only from item_a's side.
    lookups = pairs_with_skipped.selectExpr(
        "item_a",
        "item_b",
        """inline(concat(
            transform(sat_out_a, basket -> named_struct('basket', basket, 'item', item_b)),
            transform(
                array_except(sat_out_b, sat_out_a),
                basket -> named_struct('basket', basket, 'item', item_a))))""",
    )
    matches = lookups.join(large_basket_rows, ["basket", "item"], "left_semi")
    return _summed(
        candidate_pairs.unionByName(
            matches.selectExpr("item_a", "item_b", "1L AS count")
        )
    )
