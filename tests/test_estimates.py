"""Test that estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from math import floor

import pytest

from tests.helpers import assert_same_rows, run_reference_sql, query_duckdb
from tillworks.plans import estimates, jobs
from tillworks.quality.jobs import approx_column_profile
from tillworks.schema import ORDERS
from tillworks.session import create_small_dataframe


@pytest.fixture(params=["sample", "small_shop", "empty_shop"])
def folder(request, samples):
    if request.param == "sample":
        return str(samples / "sf0.1")
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    query = """SELECT payment_method, list(order_amount ORDER BY order_amount) FROM shop_orders
                WHERE order_amount IS NOT NULL
                GROUP BY ROLLUP (payment_method) HAVING count(*) > 0"""
    amounts = dict(query_duckdb(folder, query).values)
    quantiles = jobs.approx_order_amount_quantiles(spark, folder).collect()
    assert len(quantiles) == 5 * len(amounts)
    for method, percentile, count, amount in quantiles:
        sorted_amounts = amounts[method]
        assert count == len(sorted_amounts)
        min_rank = bisect_left(sorted_amounts, amount) + 1
        max_rank = bisect_right(sorted_amounts, amount)
        tolerance = count / 1000 + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def test_quantiles_preserve_decimal_precision(spark):
    max_amount = Decimal("99999999999999.9999")
    orders = create_small_dataframe(
        spark, [("1", None, "c", max_amount, "COD", "")], ORDERS.schema.toDDL()
    )
    assert {
        row.amount for row in estimates.estimate_amount_quantiles(orders).collect()
    } == {max_amount}


def test_unique_buyer_estimates_are_within_tolerance(spark, folder):
    query = """
        SELECT category, date_trunc('month', order_date)::DATE AS month, count(DISTINCT customer_id)
        FROM shop_order_items
        JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
        WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY category, ROLLUP (month)"""
    exact = {
        (category, month): n
        for category, month, n in query_duckdb(folder, query).values
    }
    estimated = {
        row[:2]: row[2] for row in jobs.approx_unique_buyers(spark, folder).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


def test_best_seller_estimates_are_within_tolerance(spark, folder):
    query = "SELECT product_id, count(*) FROM shop_order_items GROUP BY ALL"
    exact = dict(query_duckdb(folder, query).dropna().values)
    line_count = sum(exact.values())
    reported = jobs.approx_best_sellers(spark, folder).collect()
    for product, estimate, total_lines in reported:
        assert total_lines == line_count and exact[product] >= line_count / 250
        assert abs(estimate - exact[product]) <= line_count / 1000
    heavy_hitters = {
        product for product, count in exact.items() if count >= line_count / 200
    }
    assert heavy_hitters <= {row.product_id for row in reported}


def test_column_profile_estimates_are_within_tolerance(spark, folder):
    profile = approx_column_profile(spark, folder).collect()
    assert len(profile) == 31
    for table, column, non_null_count, estimate in profile:
        exact = query_duckdb(
            folder, f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        assert non_null_count == exact.iat[0, 0] >= estimate
        assert estimate == pytest.approx(exact.iat[0, 1], rel=0.03)


def test_approximate_rfm_scores_follow_percentile_rank(spark, folder):
    scored = jobs.approx_customer_rfm(spark, folder).collect()
    expected = run_reference_sql(folder, "customer_rfm")[
        ["customer_id", "recency", "frequency", "monetary"]
    ]
    assert_same_rows([row[:4] for row in scored], expected.drop_duplicates())

    for metric, sign in (("recency", -1), ("frequency", 1), ("monetary", 1)):
        pairs = [(row[metric], row[f"{metric[0]}_score"]) for row in scored]
        assert all((value is None) == (score is None) for value, score in pairs)
        non_null_pairs = sorted(
            (sign * value, score) for value, score in pairs if value is not None
        )
        values = [value for value, _ in non_null_pairs]
        scores = [score for _, score in non_null_pairs]
        assert scores == sorted(scores) and len(set(non_null_pairs)) == len(set(values))
        for value, score in non_null_pairs:
            pct_rank = bisect_left(values, value) / len(values)
            assert (
                floor(5 * (pct_rank - 0.001))
                <= score - 1
                <= floor(5 * (pct_rank + 0.001))
            )
