"""Test dashboard views, precomputed tables and query-time filters."""

import re
from collections import Counter
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest

from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    counting_rows,
    get_physical_plan,
    query_duckdb,
    normalize_rows,
    run_with_interruptions,
)
from tests.shops import write_shop
from tillworks.dashboard import drops, jobs, rollup, tables, views
from tillworks.operators import sizing
from tillworks.sources.data_folder import DataFolder
from tillworks.sources.scratch import materialize

ORDER_COUNT = 6000
LINE_COUNT = 2 * ORDER_COUNT


def make_customer(customer_id, name, country):
    """Return a synthetic customer row."""
    return (
        customer_id,
        name,
        None,
        None,
        None,
        country and f"{country} North",
        country,
        None,
        None,
    )


def write_uniform_shop(folder, order_id=str, buyer=str):
    """Write a shop where every order has one line item in each of two categories.

    `order_id` and `buyer` map an order's index to its order ID and customer ID.
    """
    indices = range(ORDER_COUNT)
    datasets = {
        "shop_customers": [make_customer(str(n), None, "Aria") for n in indices],
        "shop_products": [(name, name, name, None, None) for name in ("Toys", "Books")],
        "shop_orders": [
            (
                order_id(n),
                date(2024, 1 + n % 2, 5),
                buyer(n),
                Decimal(n),
                "COD",
                "Shipped",
            )
            for n in indices
        ],
        "shop_order_items": [
            (f"{n}{product}", str(n), product, 2, Decimal(n))
            for n in indices
            for product in ("Toys", "Books")
        ],
    }
    return write_shop(folder, datasets)


@pytest.fixture
def contradictory_shop(tmp_path):
    """Write a shop with null, empty and orphaned IDs, plus exact and conflicting duplicates."""
    may, june = date(2024, 5, 9), date(2024, 6, 9)
    customers = [
        ("a", "Z", "Aria"),
        ("a", "Z", "Aria"),
        ("b", None, "Aria"),
        ("b", "Y", "Borea"),
    ]
    customers += [("c", "X", None), ("", "W", ""), (None, "V", "Corvia")]
    products = [
        ("p", "Toys"),
        ("p", "Toys"),
        ("q", "Books"),
        ("q", None),
        ("", ""),
        (None, "Art"),
    ]
    orders = [
        ("1", may, "a"),
        ("1", may, "a"),
        ("2", may, "b"),
        ("3", june, "a"),
        ("3", may, "c"),
    ]
    orders += [("4", None, None), ("5", None, "a"), ("5", may, None), ("6", may, "c")]
    orders += [
        ("6", may, "unknown"),
        ("", june, ""),
        (None, may, "a"),
        ("no lines", may, "b"),
    ]
    items = [
        (key, product)
        for key in [*"123569", "", None]
        for product in ("p", "q", "", None)
    ]
    items += [("4", None), ("4", "unknown"), ("1", "p")]
    datasets = {
        "shop_customers": [make_customer(*customer) for customer in customers],
        "shop_products": [
            (key, None, category, None, None) for key, category in products
        ],
        "shop_orders": [
            (*order, Decimal(-n), f"method {n}", "Pending")
            for n, order in enumerate(orders)
        ],
        "shop_order_items": [
            (None, *item, n % 3 or None, Decimal("1.5")) for n, item in enumerate(items)
        ],
    }
    return write_shop(tmp_path, datasets)


def test_views_are_queryable_by_name_and_replaced_on_republish(
    spark, small_shop, empty_shop
):
    session = spark.newSession()
    for folder in (empty_shop, small_shop):
        jobs.publish_dashboard_views(session, folder)
    for name in views.VIEWS:
        assert_same_rows(
            session.sql(f"SELECT * FROM {name}"), run_reference_sql(small_shop, name)
        )

    views.drop_views(session)
    assert not any(map(session.catalog.tableExists, views.VIEWS))


def test_database_views_are_visible_to_other_sessions(spark, small_shop):
    spark.sql("CREATE DATABASE IF NOT EXISTS reporting")
    jobs.publish_dashboard_views(
        spark, small_shop, database="reporting", as_of=date(2025, 1, 10)
    )
    scores = spark.newSession().sql(
        "SELECT customer_id, recency - 10 FROM reporting.customer_rfm"
    )
    assert_same_rows(
        scores,
        run_reference_sql(small_shop, "customer_rfm")[["customer_id", "recency"]],
    )

    views.drop_views(spark, "reporting")
    assert not spark.catalog.tableExists("reporting.customer_rfm")


def test_history_merge_returns_same_result_after_interruptions_and_reruns(
    spark, small_shop, warehouse
):
    job = jobs.merge_extracts_into_history
    expected = run_reference_sql(small_shop, job.__name__)
    run = partial(job, spark.newSession(), small_shop, target=warehouse.root)
    assert_same_rows(run_with_interruptions(run, every=7), expected)
    assert_same_rows(run(), expected)


def test_cascade_drop_removes_data_and_dependent_views_but_preserves_input(
    spark, small_shop
):
    shop = DataFolder(spark, small_shop)
    database = drops.create_sandbox_database(shop, date(2024, 12, 31))
    drop_targets = [
        spark.table(f"{database}.{name}") for name in ("products", "top_products")
    ]
    files = [
        Path(urlsplit(file).path) for df in drop_targets for file in df.inputFiles()
    ]
    outcomes = [
        drops.drop(spark, database, "products", cascade=c) for c in (False, True, True)
    ]
    assert outcomes == ["refused", "dropped", "absent"]
    assert len(files) >= 2 and not any(map(Path.exists, files))
    assert (
        not spark.table(f"{database}.customer_rfm").isEmpty()
        and not shop.products.isEmpty()
    )
    assert jobs.drop_tables_and_views(spark, small_shop, database=database).isEmpty()


def test_fact_table_is_partitioned_by_month_and_overwritten_on_rerun(
    spark, small_shop, warehouse
):
    for _ in range(2):
        jobs.sales_fact_table(spark, small_shop, target=warehouse.root)
    facts = warehouse.read("sales_facts")
    expected = run_reference_sql(small_shop, "sales_fact_table")
    assert_same_rows(facts, expected)
    months = {month or "__HIVE_DEFAULT_PARTITION__" for month in expected.order_month}
    partition_dirs = {Path(file).parent.name for file in facts.inputFiles()}
    assert partition_dirs == {f"order_month={month}" for month in months}


def test_filtered_dashboard_matches_reference_on_prefiltered_data(
    at_scale, awkward_shop, tmp_path
):
    filter_ctes = """
        WITH customers AS (FROM shop_customers WHERE country IN ('Aria', 'Borea')),
             products AS (FROM shop_products WHERE category = 'Toys'),
             order_items AS (FROM shop_order_items SEMI JOIN products USING (product_id)),
             orders AS (
                 FROM shop_orders SEMI JOIN customers USING (customer_id)
                 SEMI JOIN order_items USING (order_id)
                 WHERE payment_method IN ('COD', 'UPI') AND year(order_date) = 2024)"""
    filtered_datasets = {
        f"shop_{name}": list(
            query_duckdb(awkward_shop, f"{filter_ctes} FROM {name}").itertuples(
                index=False
            )
        )
        for name in ("customers", "products", "order_items", "orders")
    }
    actual = jobs.dashboard_direct_queries(
        at_scale,
        awkward_shop,
        start=date(2024, 1, 1),
        end=date(2024, 12, 31),
        countries=["Aria", "Borea"],
        categories=["Toys"],
        payment_methods=["COD", "UPI"],
    )
    expected = run_reference_sql(
        write_shop(tmp_path, filtered_datasets), "dashboard_direct_queries"
    )
    expected = expected[
        (expected.panel != "retention") | expected.item.str.startswith("2024")
    ]
    assert expected.panel.nunique() == 4
    assert_same_rows(actual, expected)


def test_filters_are_pushed_down_and_unused_columns_are_pruned(spark, small_shop):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    trend = jobs.dashboard_direct_queries(
        session,
        small_shop,
        start=date(2024, 1, 1),
        payment_methods=["COD"],
        panels=["sales_trend"],
    )
    plan = get_physical_plan(trend)
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in plan
    assert "EqualTo(payment_method,COD)" in plan
    assert "order_amount" not in plan and "product_id" not in plan


def test_cube_scales_id_sort_partitions_with_row_count(
    spark, awkward_shop, monkeypatch
):
    monkeypatch.setattr(sizing, "_ROWS_PER_TASK", 100, raising=False)
    cube = rollup.build_sales_cube(DataFolder(spark, awkward_shop))
    expected = run_reference_sql(awkward_shop, "dashboard_sales_rollup")
    partition_counts = dict(
        re.findall(r"hashpartitioning\((\w+_id)#\d+, (\d+)\)", get_physical_plan(cube))
    )
    assert set(partition_counts) == {"order_id", "customer_id"}
    assert min(map(int, partition_counts.values())) >= expected.order_count.max() / 100
    assert_same_rows(cube, expected)


def test_cube_shuffles_sales_only_to_count_buyers(at_scale, tmp_path):
    folder = write_uniform_shop(tmp_path)
    with counting_rows(at_scale) as row_counts:
        cube = jobs.dashboard_sales_rollup(at_scale, folder)
    assert_same_rows(cube, run_reference_sql(folder, "dashboard_sales_rollup"))
    # The joins shuffle line items twice (with products and orders), orders twice (with
    # customers and line items) and customers once.
    join_shuffle_rows = 2 * LINE_COUNT + 3 * ORDER_COUNT
    assert (
        join_shuffle_rows
        <= row_counts["shuffled"]
        < join_shuffle_rows + 1.5 * LINE_COUNT
    )


def test_cube_deduplicates_cells_of_hot_customer_id(at_scale, tmp_path):
    folder = write_uniform_shop(tmp_path, buyer=lambda n: str(n if n % 3 else 0))
    with mock.patch.object(rollup, "_marks", wraps=rollup._marks) as marks_spy:
        cube = jobs.dashboard_sales_rollup(at_scale, folder)
    assert_same_rows(cube, run_reference_sql(folder, "dashboard_sales_rollup"))
    cells = {call.args[1]: call.args[0] for call in marks_spy.call_args_list}
    assert cells["customer_id"].filter("customer_id = '0'").count() == 4


def test_cube_spreads_hot_order_id_across_partitions(at_scale, tmp_path):
    folder = write_uniform_shop(tmp_path, order_id=lambda n: str(n if n % 3 else 0))
    shop = DataFolder(at_scale, folder)
    sales = rollup._aggregate_order_revenue(
        shop, materialize(rollup._join_customer_countries(shop))
    )
    order_partitions = normalize_rows(
        sales.selectExpr("order_id", "spark_partition_id()")
    )
    rows_per_partition = Counter(
        partition_id for key, partition_id in order_partitions if key == "0"
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2
    assert_same_rows(
        rollup.build_sales_cube(shop),
        run_reference_sql(folder, "dashboard_sales_rollup"),
    )


def test_cube_matches_plain_join_for_missing_and_duplicate_ids(
    at_scale, contradictory_shop
):
    cube = jobs.dashboard_sales_rollup(at_scale, contradictory_shop)
    assert_same_rows(
        cube, run_reference_sql(contradictory_shop, "dashboard_sales_rollup")
    )


def test_fact_table_shuffles_orders_twice_and_writes_one_file_per_month(
    at_scale, tmp_path
):
    folder = write_uniform_shop(tmp_path)
    with counting_rows(at_scale) as row_counts:
        facts = jobs.sales_fact_table(at_scale, folder)
    assert_same_rows(facts, run_reference_sql(folder, "sales_fact_table"))
    assert len(facts.inputFiles()) == 2
    # Line items are shuffled three times (product join, order join, repartition by month),
    # orders twice (customer join, line item join) and customers once.
    min_shuffle_rows = 3 * LINE_COUNT + 3 * ORDER_COUNT
    assert (
        min_shuffle_rows <= row_counts["shuffled"] < min_shuffle_rows + ORDER_COUNT / 2
    )


def test_fact_table_computes_revenue_after_final_shuffle_and_sort(at_scale, small_shop):
    plan = get_physical_plan(tables.sales_facts(DataFolder(at_scale, small_shop)))
    after_sort, _, before_sort = plan.partition("Sort [order_month")
    assert "Exchange hashpartitioning(order_month" in before_sort
    assert "line_revenue" in after_sort and "line_revenue" not in before_sort


def test_fact_table_deduplicates_hot_order_id_before_any_shuffle(at_scale, tmp_path):
    folder = write_uniform_shop(tmp_path, order_id=lambda n: str(0 if n % 10 else n))
    with counting_rows(at_scale) as row_counts:
        facts = jobs.sales_fact_table(at_scale, folder)
    assert_same_rows(facts, run_reference_sql(folder, "sales_fact_table"))
    assert row_counts["shuffled"] < 3 * LINE_COUNT + 1.5 * ORDER_COUNT


def test_fact_table_keeps_all_line_items_and_joins_first_parent_row(
    at_scale, contradictory_shop
):
    facts = jobs.sales_fact_table(at_scale, contradictory_shop)
    assert_same_rows(facts, run_reference_sql(contradictory_shop, "sales_fact_table"))
