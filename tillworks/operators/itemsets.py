"""Mine frequent itemsets level by level, adding one item per iteration.

Each row holds a frequent prefix and a basket suffix (``rest``): the later items that form a
frequent itemset with that prefix. A candidate is therefore generated only if both sibling itemsets
it combines are frequent. MLlib's ``FPGrowth`` is avoided because each task keeps an FP-tree on the
heap, as deep as the longest basket. Here every step is an aggregation or join that can spill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.grouping import count_occurrences, union_all
from tillworks.operators.skew import skew_join
from tillworks.sources.scratch import materialize, temporary_steps


def find_frequent_itemsets(rows: DataFrame, min_count: int) -> DataFrame:
    """Find itemsets of two or more items that occur in at least ``min_count`` baskets.

    Takes ``(basket, item)`` rows and returns ``items`` (sorted) and ``count``. Duplicate rows and
    rows containing nulls are ignored. At most ``rows.count() / min_count`` items are frequent,
    which bounds array sizes regardless of the largest basket.
    """
    rows = rows.dropna()
    with temporary_steps(rows.sparkSession) as checkpoint:
        frequent_items = checkpoint(
            rows.groupBy("item").count().filter(F.col("count") >= min_count)
        )
        baskets = (
            skew_join(rows, frequent_items, "item", "left_semi")
            .groupBy("basket")
            .agg(F.sort_array(F.collect_set("item")).alias("rest"))
            .filter("size(rest) > 1")
            .selectExpr("slice(rest, 1, 0) AS prefix", "rest")
        )
        projected_baskets, itemsets_by_level = (
            checkpoint(count_occurrences(baskets, "baskets")),
            [],
        )
        while True:
            extended = _extend_prefixes(projected_baskets)
            frequent_extensions = materialize(
                _extensions(extended).filter(F.col("count") >= min_count)
            )
            itemsets_by_level.append(
                frequent_extensions.selectExpr(
                    "array_append(prefix, item) AS items", "count"
                )
            )
            # Apriori property: an n-itemset is frequent only if all n subsets of size n - 1 are.
            if frequent_extensions.count() < len(itemsets_by_level) + 2:
                return union_all(itemsets_by_level)
            projected_baskets = checkpoint(
                _prune_infrequent_items(extended, frequent_extensions)
            )


def _extend_prefixes(rows: DataFrame) -> DataFrame:
    """Extend the prefix with each suffix item but the last, keeping later items as the suffix."""
    return (
        rows.select("*", F.posexplode("rest").alias("place", "item"))
        .filter("place + 1 < size(rest)")
        .selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(rest, place + 2, size(rest)) AS rest",
            "baskets",
        )
    )


def _extensions(rows: DataFrame) -> DataFrame:
    exploded = rows.select("prefix", F.explode("rest").alias("item"), "baskets")
    return exploded.groupBy("prefix", "item").agg(F.sum("baskets").alias("count"))


def _prune_infrequent_items(
    rows: DataFrame, frequent_extensions: DataFrame
) -> DataFrame:
    """Filter each suffix to its prefix's frequent extensions, then sum counts of identical rows."""
    siblings = frequent_extensions.groupBy("prefix").agg(
        F.collect_list("item").alias("siblings")
    )
    joined = skew_join(
        rows.selectExpr("xxhash64(prefix) AS digest", "*"),
        siblings.selectExpr(
            "xxhash64(prefix) AS digest", "prefix AS parent", "siblings"
        ),
        "digest",
    )
    return (
        joined.filter("prefix = parent")
        .withColumn("rest", F.array_intersect("rest", "siblings"))
        .filter("size(rest) > 1")
        .groupBy("prefix", "rest")
        .agg(F.sum("baskets").alias("baskets"))
    )
