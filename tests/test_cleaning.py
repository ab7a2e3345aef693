"""Test extract cleaning. All personal details and dirty cells are synthetic."""

from datetime import date
from decimal import Decimal

from tests.helpers import assert_same_rows, get_physical_plan, normalize_rows
from tillworks.operators.cleaning import CleaningRules, clean_extract
from tillworks.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, REVIEWS, TABLES
from tillworks.session import create_small_dataframe
from tillworks.sources.data_folder import DataFolder


def extract(spark, columns, *rows):
    return create_small_dataframe(
        spark, rows, ", ".join(f"`{column}` string" for column in columns)
    )


def test_missing_customer_names_are_derived_from_lowercased_emails(spark):
    columns = ["customer_id", "name", "email", "gender"]
    raw = extract(
        spark,
        columns,
        (" 1 ", " Ann  Lee ", "ANN@Example.com", "Female"),
        ("2.0", "", "Bob.K@example.org", "Unknown"),
        ("007", "nan", " null ", "unknown"),
    )
    assert normalize_rows(clean_extract(raw, CUSTOMERS).select(*columns)) == [
        ("1", "Ann  Lee", "ann@example.com", "Female"),
        ("2", "bob.k", "bob.k@example.org", None),
        ("007", None, None, "unknown"),
    ]


def test_order_status_is_imputed_before_payment_method(spark):
    columns = ["payment_method", "order_status"]
    cases = {
        ("COD", ""): ("COD", "Shipped"),
        ("cod", ""): ("cod", "Pending"),
        (None, None): ("Unknown", "Pending"),
        ("Card", "Shipped"): ("COD", "Shipped"),
        ("Card", "shipped"): ("Card", "shipped"),
        ("N/A", "Delivered"): ("Unknown", "Delivered"),
    }
    cleaned = clean_extract(extract(spark, columns, *cases), ORDERS)
    assert normalize_rows(cleaned.select(*columns)) == list(cases.values())


def test_missing_numbers_default_to_zero_but_malformed_numbers_and_ratings_are_null(
    spark,
):
    columns = ["quantity", "unit_price"]
    order_items = clean_extract(
        extract(spark, columns, ("", "$5"), ("x", "nan")), ORDER_ITEMS
    )
    assert normalize_rows(order_items.select(*columns)) == [
        (0, None),
        (None, Decimal(0)),
    ]

    reviews = clean_extract(
        extract(spark, ["rating", "review_text"], ("N/A", None)), REVIEWS
    )
    assert normalize_rows(reviews.select("rating", "review_text")) == [(None, "")]


def test_custom_rules_override_defaults(spark):
    rules = CleaningRules(markers={"country": ["can't say"]}, shipped_implies_cod=False)
    customers = clean_extract(
        extract(spark, ["country"], ("NA",), ("can't say",)), CUSTOMERS, rules
    )
    assert normalize_rows(customers.select("country")) == [("NA",), (None,)]

    raw_orders = extract(spark, ["payment_method", "order_status"], ("Card", "Shipped"))
    assert clean_extract(raw_orders, ORDERS, rules).first().payment_method == "Card"


def test_skips_rules_for_missing_columns_and_preserves_extra_columns(spark):
    raw = extract(
        spark, ["a.note", "order_date", "order_id"], (" hi ", "5/3/2025", "1.0")
    )
    cleaned = clean_extract(raw, ORDERS)
    assert cleaned.columns == [*ORDERS.columns, "a.note"]
    assert normalize_rows(cleaned) == [
        ("1", date(2025, 3, 5), None, None, None, None, " hi ")
    ]


def test_cleaning_produces_declared_schema_without_shuffles_or_python_udfs(
    spark, small_shop
):
    for name, table in TABLES.items():
        cleaned = clean_extract(DataFolder(spark, small_shop).extract(name), table)
        assert cleaned.schema.simpleString() == table.schema.simpleString()
        assert "Exchange" not in get_physical_plan(cleaned)
        assert "Python" not in get_physical_plan(cleaned)


def test_cleaning_reviews_is_idempotent(spark, small_shop):
    cleaned = clean_extract(DataFolder(spark, small_shop).extract("reviews"), REVIEWS)
    string_df = cleaned.selectExpr(
        *(f"string({column}) AS {column}" for column in cleaned.columns)
    )
    assert_same_rows(clean_extract(string_df, REVIEWS), cleaned)
