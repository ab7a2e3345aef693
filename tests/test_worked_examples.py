"""Test reports against hand-calculated results for a synthetic six-order dataset."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.helpers import assert_same_rows
from tests.shops import write_shop
from tillworks.models import backtests
from tillworks.plans import fulfilment, orders, products
from tillworks.schema import ORDER_CHANGES
from tillworks.session import create_small_dataframe
from tillworks.sources.data_folder import DataFolder


def day(month, day_of_month=1):
    return date(2024, month, day_of_month)


SHOP = {
    "shop_customers": [
        (customer_id, name, None, signup_date, None, None, None, None, None)
        for customer_id, name, signup_date in [
            ("a", "Ann", day(1, 10)),
            ("b", "Bo", day(1, 20)),
            ("c", "Cy", day(3, 5)),
            ("d", "Di", day(3, 9)),
        ]
    ],
    "shop_products": [
        ("p", "Pen", "Office", 2, 1),
        ("q", "Cup", "Home", 5, 3),
        ("r", "Rug", "Home", 50, 20),
    ],
    "shop_orders": [
        ("1", day(1, 15), "a", 10, "COD", "Shipped"),
        ("2", day(1, 25), "a", 20, "UPI", "Delivered"),
        ("3", day(2, 4), "a", 10, "UPI", "Returned"),
        ("4", day(11, 1), "a", 40, "COD", "Shipped"),
        ("5", day(2, 10), "b", 30, "UPI", "Cancelled"),
        ("6", day(3, 1), "c", 30, "COD", "Shipped"),
    ],
    "shop_order_items": [
        ("i", "1", "p", 5, 2),
        ("j", "2", "q", 4, 5),
        ("k", "3", "p", 4, Decimal("2.5")),
        ("l", "4", "q", 6, 5),
        ("m", "4", "p", 5, 2),
        ("n", "5", "q", 6, 5),
        ("o", "6", "x", 1, 30),
    ],
    "shop_reviews": [
        ("v", "2", "b", 5.0, "", day(1, 20)),
        ("w", "1", "a", 4.0, "", day(1, 20)),
    ],
}

CUP = ("q", "Cup", "Home", 2, 16, 80, Decimal("26.67"))
PEN = ("p", "Pen", "Office", 1, 14, 30, 10)

EXPECTED_RESULTS = {
    "customer_lifetime_value": [("a", 80), ("b", 30), ("c", 30)],
    "repeat_purchase_rate": [(Decimal("33.33"),)],
    "purchase_gap_days": [("a", 97)],
    "churned_customer_count": [(2,)],
    "monthly_revenue": [(day(1), 30), (day(2), 40), (day(3), 30), (day(11), 40)],
    "order_value_by_category": [("Home", Decimal("26.67")), ("Office", 10)],
    "order_amount_summary": [
        (
            40,
            10,
            Decimal("23.33"),
            25,
            Decimal("12.11"),
            140,
            6,
            3,
            Decimal("51.90"),
            10,
        )
    ],
    "cod_probability": [(0.5,)],
    "customer_rfm": [
        ("a", "Ann", 60, 4, 80, 3, 3, 3),
        ("b", "Bo", 325, 1, 30, 1, 1, 1),
        ("c", "Cy", 305, 1, 30, 2, 2, 2),
    ],
    "customer_spend_rank": [("a", 80, 1), ("b", 30, 2), ("c", 30, 2)],
    "pareto_top_customers": [("a", 80, 1, 4 / 7, 4 / 7)],
    "top_products": [CUP, PEN],
    "worst_products": [PEN, CUP],
    "cohort_retention_grid": [
        (day(1), day(1), 1, 1, 50),
        (day(1), day(2), 2, 2, 100),
        (day(1), day(11), 11, 1, 50),
        (day(3), day(3), 1, 1, 50),
    ],
    "cohort_first_month": [(day(1), 1, 50), (day(3), 1, 50)],
    "product_abc_classes": [
        ("q", 80, 8 / 14, "A", True),
        ("p", 30, 3 / 14, "A", True),
        ("x", 30, 3 / 14, "A", False),
        ("r", 0, 0, "C", True),
    ],
    "cross_table_contradictions": [
        ("order_before_signup", "6", "c", 4),
        ("review_before_order", "v", "2", 5),
        ("review_by_other_customer", "v", "2", None),
    ],
    "product_returns": [
        ("p", 14, 0, 4, 30, 0, 10, 20, 4 / 14),
        ("q", 16, 6, 0, 80, 30, 0, 50, 0),
        ("x", 1, 0, 0, 30, 0, 0, 30, 0),
    ],
    "revenue_change_drivers": [
        (day(1), 30, 0, 0, 30, 0, 0),
        (day(2), 10, 8, 2, 0, 0, 0),
        (day(3), -10, 0, 0, 30, -40, 0),
        (day(11), 40, 0, 0, 40, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("worked"), SHOP)


def test_tied_products_get_same_abc_class(spark, folder):
    shop = DataFolder(spark, folder)
    classified = products.assign_abc_classes(
        shop.products, shop.order_items, shop.orders, 50, 60
    )
    assert_same_rows(classified.select("product_id", "abc_class"), zip("qpxr", "ABBC"))


@pytest.mark.parametrize(
    "amounts, deviation, variation",
    [
        (["10", "10.015", "10.03"], "0.02", "0.15"),
        (["-99.985", "-100", "-100.015"], "0.02", "-0.02"),
        (
            ["99999999999999.97", "99999999999999.985", "99999999999999.9999"],
            "0.01",
            "0",
        ),
        (["-99999999999999", "0", "99999999999999"], "99999999999999", None),
        (["5"], None, None),
    ],
)
def test_stddev_and_cv_are_rounded_from_exact_values(
    spark, amounts, deviation, variation
):
    rows = [(None, None, Decimal(amount)) for amount in amounts]
    df = create_small_dataframe(
        spark, rows, "order_id string, customer_id string, order_amount dec(18,4)"
    )
    stats = orders.summarize_amounts(df).select("std_order", "cv_percent")
    assert_same_rows(
        stats, [[value and Decimal(value) for value in (deviation, variation)]]
    )


def test_stage_duration_is_measured_from_insert_to_first_transition(spark):
    events = [(order_id, "insert", 0, "Pending") for order_id in "wxyz"]
    events += [("w", "update", hour, "Shipped") for hour in (-1, 2, 3)]
    events += [("x", "update", 4, "Shipped"), ("y", "update", 12, "Shipped")]
    changes = []
    for change_id, (order_id, change_type, hour, status) in enumerate(events):
        timestamp = datetime(2025, 1, 2, tzinfo=UTC) + timedelta(hours=hour)
        changes.append(
            (
                change_id,
                order_id,
                change_type,
                timestamp,
                timestamp,
                None,
                None,
                None,
                None,
                status,
            )
        )
    unreached_stages = [
        (None, stage, 4, 0, None, None, None) for stage in fulfilment.STAGES[1:]
    ]
    durations = fulfilment.compute_stage_durations(
        create_small_dataframe(spark, changes, ORDER_CHANGES.toDDL())
    )
    assert_same_rows(
        durations, [(None, "Shipped", 4, 3, 6, 4, 10.4), *unreached_stages]
    )


def test_backtest_metrics(spark):
    predictions = [(0.9, 1), (0.4, 1), (0.2, 0), (0.1, 0)]
    df = create_small_dataframe(spark, predictions, "guess double, truth int")
    expected_scores = [("accuracy", 0.75), ("brier_skill", 1 - 0.105 / 0.25)]
    assert_same_rows(
        backtests.evaluate_probabilities(df, "guess", "truth"), expected_scores
    )
    expected_errors = [("total_ratio", 0.8), ("relative_error", 0.5)]
    assert_same_rows(backtests.evaluate_amounts(df, "guess", "truth"), expected_errors)
