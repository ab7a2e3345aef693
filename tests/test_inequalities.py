"""Test exact inequality-join counts, including inputs with too many pairs to materialize."""

import random
from collections import Counter
from decimal import Decimal
from itertools import product

from tests.helpers import assert_same_rows
from tillworks.operators.inequalities import count_ascending_pairs
from tillworks.plans import products
from tillworks.session import create_small_dataframe


def test_count_ascending_pairs_handles_boundary_values_ties_and_nulls(spark):
    rng = random.Random(0)
    boundaries = [
        sign * (1 << bits) for sign in (-1, 0, 1) for bits in (1, 16, 32, 48, 62)
    ]
    values = [boundary + offset for boundary in boundaries for offset in (-1, 0, 1)] + [
        -(1 << 63),
        None,
    ]
    lower, upper = (
        [
            (rng.choice([*"abc", None]), rng.choice(values), rng.randint(1, 9))
            for _ in range(300)
        ]
        for _ in range(2)
    )
    expected = Counter()
    for left, right in product(lower, upper):
        if None not in left + right and left[0] == right[0] and left[1] < right[1]:
            expected[left[0]] += left[2] * right[2]
    dfs = (
        create_small_dataframe(spark, rows, "key string, value long, weight long")
        for rows in (lower, upper)
    )
    assert_same_rows(count_ascending_pairs(*dfs, "key"), expected.items())


def test_margins_scale_to_many_prices_and_costs_per_product(at_scale):
    count = 200_000
    amount_expr = "cast(id * 0.01 AS decimal(18,4))"
    base_df = at_scale.range(count).selectExpr("id", "'p' AS product_id")
    order_items_df = base_df.selectExpr(
        "product_id", "2 AS quantity", f"{amount_expr} AS unit_price"
    )
    margins_df = products.margins(
        order_items_df, base_df.selectExpr("product_id", f"{amount_expr} AS cost")
    )
    pair_count = count * (count - 1) // 2
    revenue = Decimal(2 * count * pair_count) / 100
    assert_same_rows(
        margins_df, [("p", 2 * count**2, revenue, revenue, 0, 0, pair_count)]
    )
