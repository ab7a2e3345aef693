"""Recommend products that a customer hasn't purchased yet.

A product's score for a customer is its share of all purchases plus the lift from association rules
("buyers of a also bought b") that match the customer's purchases. Rules are mined from exact
co-occurrence counts over orders of any size.

The top-N results are exact for this score. A product with no matching rule can only qualify on
popularity, so the popularity ranking is scanned only deep enough to find N unpurchased products.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.cooccurrence import count_pairs
from tillworks.operators.grouping import count_occurrences, union_all
from tillworks.operators.ordering import rank_all
from tillworks.operators.sizing import estimate_partition_count
from tillworks.operators.skew import skew_join
from tillworks.plans.sales import get_purchases
from tillworks.sources.scratch import Materializer, materialize, temporary_steps

# Rule thresholds: minimum support, and minimum confidence above the popularity baseline.
_MIN_SUPPORT = 3
_MIN_LIFT = 0.005

# Store lifts as fixed-point integers so that their sums don't depend on row order.
_LIFT_SCALE = 1_000_000

# Smooth confidence with this many pseudo co-occurrences per product, distributed by popularity.
_PRIOR_COOCCURRENCES = 50

# The summed lift from a customer's n products is divided by n to this power, approximating a mean.
_DAMPING = 0.75

# For most customers, this many top products include enough unpurchased ones to fill the top N.
_SHORTLIST_SIZE = 32

# Chunk size for long purchase histories and popularity rank ranges. Does not affect results.
_PIECE = 10_000


@dataclass(frozen=True)
class PurchaseHistory:
    """Purchase data precomputed once and shared across recommendation runs.

    ``customers`` has each customer's count of distinct products purchased (``owned``) and how many
    of those are on the popularity shortlist (``owned_popular``). ``holdings`` repeats that row for
    each purchased product, identified by its popularity ``rank``.
    """

    sold: DataFrame
    popularity: DataFrame
    customers: DataFrame
    holdings: DataFrame


def offers(
    order_items: DataFrame,
    orders: DataFrame,
    cutoff: date,
    places: int = 5,
    *,
    use_rules: bool = True,
) -> DataFrame:
    """Return the top ``places`` recommendations for each customer with a purchase by the cutoff.

    With ``use_rules=False``, products are ranked by popularity alone, which serves as the baseline.
    """
    purchases = get_purchases(order_items, orders.filter(F.col("order_date") <= cutoff))
    with temporary_steps(orders.sparkSession) as checkpoint:
        history = build_purchase_history(
            checkpoint(purchases.drop("order_date")), checkpoint
        )
        return best_offers(history, places, use_rules=use_rules)


def build_purchase_history(
    purchases: DataFrame, checkpoint: Materializer
) -> PurchaseHistory:
    """Build a purchase history from the materialized output of ``get_purchases``.

    The result is readable only while ``checkpoint`` retains its intermediate data.
    """
    customer_products = checkpoint(
        purchases.select("customer_id", "product_id").distinct()
    )
    popularity = checkpoint(_compute_popularity(customer_products))
    ranked_purchases = checkpoint(
        skew_join(customer_products, popularity, "product_id").select(
            "customer_id", "rank"
        )
    )
    customers = checkpoint(
        ranked_purchases.groupBy("customer_id").agg(
            F.expr("count(*) AS owned"),
            F.expr(f"count_if(rank <= {_SHORTLIST_SIZE}) AS owned_popular"),
        )
    )
    holdings = checkpoint(skew_join(ranked_purchases, customers, "customer_id"))
    return PurchaseHistory(purchases, popularity, customers, holdings)


def best_offers(
    history: PurchaseHistory, places: int = 5, *, use_rules: bool = True
) -> DataFrame:
    """Return the same recommendations as ``offers`` from a precomputed purchase history."""
    with temporary_steps(history.sold.sparkSession) as checkpoint:
        rules = (
            _build_association_rules(history.sold, history.popularity, checkpoint)
            if use_rules
            else None
        )
        candidates = checkpoint(_select_candidates(history, rules, places))
        recommendations = _top_n_per_group(
            skew_join(candidates, history.popularity, "rank"), places
        )
        return materialize(
            recommendations.selectExpr(
                "customer_id", "bigint(place) AS place", "product_id"
            )
        )


def _select_candidates(
    history: PurchaseHistory, rules: DataFrame | None, places: int
) -> DataFrame:
    """Return ``rank`` and ``lift`` for unpurchased products that could be in a customer's top N.

    Keeps the best products with a matching rule and the most popular of the rest. Pruning runs in
    the task that sums the lifts, so the many discarded candidates are shuffled only once. For
    customers with long histories, candidates are bucketed by rank and pruned within each bucket.
    """
    popular_candidates = _get_popular_candidates(history.customers, places)
    holdings = history.holdings
    if rules is None:
        holdings = holdings.filter(f"rank <= {_search_depth_expr(places)}")
    zero_score_columns = "0 AS lift", "0D AS share"
    candidate_sources = [
        popular_candidates.selectExpr("*", *zero_score_columns, "false AS bought"),
        holdings.selectExpr(
            "customer_id", "owned", "rank", *zero_score_columns, "true AS bought"
        ),
    ]
    size_estimates = [
        history.customers.selectExpr(f"{_search_depth_expr(places)} + owned AS size")
    ]
    if rules is not None:
        rule_columns = (
            "customer_id",
            "owned",
            "partner AS rank",
            "lift",
            "share",
            "false AS bought",
        )
        candidate_sources.append(
            skew_join(holdings, rules, "rank").selectExpr(*rule_columns)
        )
        size_estimates.append(
            rules.join(history.popularity, "rank").selectExpr("buyers AS size")
        )
    (estimated_rows,) = (
        union_all(size_estimates).selectExpr("zeroifnull(sum(size))").first()
    )
    candidates = (
        union_all(candidate_sources)
        .withColumn("piece", F.expr(f"rank % (owned div {_PIECE} + 1)"))
        .repartition(
            estimate_partition_count(popular_candidates.sparkSession, estimated_rows),
            "customer_id",
            "piece",
        )
        .groupBy("customer_id", "piece", "owned", "rank")
        .agg(
            *map(
                F.expr,
                ["sum(lift) AS lift", "max(share) AS share", "any(bought) AS bought"],
            )
        )
        .filter("NOT bought")
        .withColumn("lift", F.expr(f"lift / {_LIFT_SCALE} / pow(owned, {_DAMPING})"))
    )
    matches_rule = F.col("share") > 0
    return _top_n_per_group(candidates, places, "piece", matches_rule).select(
        "customer_id", "rank", "lift"
    )


def _top_n_per_group(
    candidates: DataFrame, places: int, *partition_columns: Column | str
) -> DataFrame:
    sort_keys = F.desc(F.expr("share + lift")), "rank"
    row_number = F.row_number().over(
        Window.partitionBy("customer_id", *partition_columns).orderBy(*sort_keys)
    )
    return candidates.withColumn("place", row_number).filter(F.col("place") <= places)


def _compute_popularity(customer_products: DataFrame) -> DataFrame:
    """Return each product's ``buyers``, purchase ``share`` and ``rank`` (also its surrogate key)."""
    products = (
        customer_products.groupBy("product_id")
        .count()
        .selectExpr("*", "(-count, product_id) AS order")
    )
    ranking = rank_all(products, "order", summing="count")
    share_expr = f"count / {ranking.grand_total} AS share"
    return ranking.rows.selectExpr("product_id", "rank", "count AS buyers", share_expr)


def _build_association_rules(
    purchases: DataFrame, popularity: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Mine association rules with antecedent ``rank`` and consequent ``partner``.

    ``share`` is the consequent's purchase share, and ``lift`` is the smoothed confidence minus that
    share. A product's lifts sum to less than 1, so it has fewer than ``1 / _MIN_LIFT`` rules.
    """
    ranked_purchases = skew_join(
        purchases.select("order_id", "product_id"), popularity, "product_id"
    )
    baskets = checkpoint(
        ranked_purchases.selectExpr("order_id AS basket", "rank AS item").distinct()
    )
    frequent_pairs = count_pairs(baskets, _MIN_SUPPORT, prepared=True).pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (rank, partner)",
        "count AS together",
    )
    cooccurrence_totals = (
        skew_join(
            baskets, count_occurrences(baskets.select("basket"), "size"), "basket"
        )
        .groupBy(F.col("item").alias("rank"))
        .agg(F.expr("sum(size - 1) AS companions"))
    )
    pairs_with_totals = skew_join(frequent_pairs, cooccurrence_totals, "rank")
    consequent_shares = popularity.selectExpr("rank AS partner", "share")
    lift_expr = (
        f"(together - companions * share) / (companions + {_PRIOR_COOCCURRENCES})"
    )
    return checkpoint(
        skew_join(
            pairs_with_totals, consequent_shares, "partner", left_keys=frequent_pairs
        )
        .filter(f"{lift_expr} >= {_MIN_LIFT}")
        .selectExpr(
            "rank", "partner", f"int({lift_expr} * {_LIFT_SCALE}) AS lift", "share"
        )
    )


def _search_depth_expr(places: int) -> str:
    return f"{places} + if(owned_popular + {places} <= {_SHORTLIST_SIZE}, owned_popular, owned)"


def _get_popular_candidates(customers: DataFrame, places: int) -> DataFrame:
    """Return enough top popularity ranks per customer to include ``places`` unpurchased products."""
    ranks_expr = f"sequence(start, least(start + {_PIECE - 1}, depth))"
    return (
        customers.selectExpr(
            "customer_id", "owned", f"{_search_depth_expr(places)} AS depth"
        )
        .selectExpr("*", f"explode(sequence(1L, depth, {_PIECE}L)) AS start")
        .repartition("customer_id", "start")
        .selectExpr("customer_id", "owned", f"explode({ranks_expr}) AS rank")
    )
