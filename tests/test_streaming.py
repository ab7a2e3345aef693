"""Test that streaming results match batch results regardless of batching, order or restarts."""

from datetime import date, timedelta
from functools import partial
from unittest import mock

import pytest

from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
    query_duckdb,
    normalize_rows,
    run_with_interruptions,
)
from tests.shops import append_dataset_file
from tillworks.schema import ORDERS
from tillworks.sources.arrivals import stream_file_paths
from tillworks.sources.data_folder import DataFolder
from tillworks.streaming import jobs, orders, revenue, reviews

STREAMING_JOB_SOURCES = {
    jobs.stream_load_orders: ["raw_orders"],
    jobs.stream_order_state: ["order_changes"],
    jobs.stream_hourly_order_intake: ["order_changes"],
    jobs.stream_monthly_revenue: ["shop_order_items"],
    jobs.stream_customer_activity: ["shop_orders"],
    jobs.stream_order_reviews: ["shop_orders", "shop_reviews"],
}


@pytest.mark.parametrize("job", STREAMING_JOB_SOURCES)
def test_stream_matches_batch_with_out_of_order_input_and_interrupted_writes(
    job, spark, small_datasets, small_shop, tmp_path, warehouse
):
    input_dir = tmp_path / "arriving"
    if "shop_orders" not in STREAMING_JOB_SOURCES[job]:
        append_dataset_file(input_dir, "shop_orders", small_datasets["shop_orders"])
    for name in STREAMING_JOB_SOURCES[job]:
        (input_dir / f"{name}.parquet").mkdir(parents=True)
    run_job = partial(job, spark, str(input_dir), target=warehouse.root)
    assert run_job().isEmpty()

    for batch_index in range(3):
        for name in STREAMING_JOB_SOURCES[job]:
            append_dataset_file(input_dir, name, small_datasets[name][batch_index::3])
        if batch_index == 1:
            run_with_interruptions(run_job)
        else:
            run_job()
    expected = run_reference_sql(small_shop, job.__name__)
    assert len(expected)
    assert_same_rows(run_job(), expected)


def test_csv_stream_reports_metrics_for_each_batch(spark, tmp_path, warehouse):
    input_dir = tmp_path / "arriving"
    input_dir.mkdir()
    for row_count in (1, 2):
        lines = [",".join(ORDERS.columns), *["7.0,5/3/2025,1,,COD,"] * row_count]
        (input_dir / f"{row_count}.csv").write_text("\n".join(lines))
    path_stream = stream_file_paths(spark, str(input_dir), files_per_batch=1)
    reports = []
    query = (
        orders.build_csv_load_pipeline(path_stream, warehouse, on_batch=reports.append)
        .writer()
        .start()
    )
    query.processAllAvailable()
    query.stop()
    assert sorted((report.rows_read, report.rows_written) for report in reports) == [
        (1, 1),
        (2, 2),
    ]
    assert all(folder.endswith(str(query.id)) for folder in warehouse.folders("orders"))
    expected_row = "7", date(2025, 3, 5), "1", 0, "COD", "Shipped"
    assert normalize_rows(warehouse.read("orders")) == [expected_row] * 3


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path, warehouse):
    input_dir = tmp_path / "raw_orders.csv"
    input_dir.mkdir()
    run_job = partial(
        jobs.stream_load_orders, spark, str(tmp_path), target=warehouse.root
    )
    assert run_job().isEmpty()
    (input_dir / "a.csv").write_text("order_id,customer_id\n1,10\n")
    (input_dir / "b c.csv").write_text("note,customer_id,order_id\nhello,20,2\n")
    (input_dir / "empty.csv").touch()
    loaded = run_with_interruptions(run_job).select("order_id", "customer_id")
    assert_same_rows(loaded, [("1", "10"), ("2", "20")])


def test_batch_revenue_join_does_not_shuffle_orders(at_scale, small_shop):
    shop = DataFolder(at_scale, small_shop)
    plan = get_physical_plan(
        revenue.compute_batch_revenue(
            shop.order_items, revenue.build_order_month_lookup(shop.orders)
        )
    )
    assert (
        "Bucketed: true" in plan
        and plan.count("Exchange hashpartitioning(order_id") == 1
    )


def test_range_join_skips_distant_dates_for_hot_key(at_scale):
    """Joining every order to every review would require 40 billion comparisons."""
    events = at_scale.range(400_000).selectExpr(
        "'1' AS order_id",
        *(
            f"string(id) AS {name}"
            for name in ("customer_id", "order_status", "review_id")
        ),
        "5d AS rating",
        "if(id % 2 = 0, DATE'2024-01-01', NULL) AS order_date",
        "if(id % 2 = 1, DATE'2024-06-01', NULL) AS review_date",
    )
    assert reviews.pairs_among(events, events, 30).count() == 0


def test_batch_prunes_files_outside_join_window(spark, tmp_path, warehouse):
    days = [date(year, 1, 1) for year in range(2020, 2025)]
    append_dataset_file(
        tmp_path, "shop_orders", [("1", day, "c", 1, "COD", "Shipped") for day in days]
    )
    append_dataset_file(tmp_path, "shop_reviews", [])
    run_job = partial(
        jobs.stream_order_reviews, spark, str(tmp_path), target=warehouse.root
    )
    run_job()
    append_dataset_file(tmp_path, "shop_reviews", [("r", "1", "c", 5.0, "", days[2])])
    with mock.patch.object(
        reviews, "pairs_among", wraps=reviews.pairs_among
    ) as join_spy:
        assert run_job().count() == 1
    assert len(join_spy.call_args.args[0].inputFiles()) == 1


def test_late_inserts_are_quarantined_exactly_once(spark, small_shop, warehouse):
    jobs.stream_hourly_order_intake(spark, small_shop, target=warehouse.root)
    expected_sql = """SELECT DISTINCT change_id FROM order_changes
              WHERE change_type = 'insert'
                AND epoch_us(logged_at) > epoch_us(changed_at) + 86400e6"""
    late_inserts = warehouse.read(orders.LATE_INSERTS_TABLE)
    assert_same_rows(
        late_inserts.select("change_id"), query_duckdb(small_shop, expected_sql)
    )


@pytest.mark.parametrize("first", ["shop_orders", "shop_reviews"])
def test_join_window_is_exactly_thirty_days_across_batches(
    spark, tmp_path, warehouse, first
):
    days = [date(2020, 1, 1) + timedelta(100 * i) for i in range(7)]
    datasets = {
        "shop_orders": [(str(day), day, "c", 1, "COD", "Shipped") for day in days],
        "shop_reviews": [
            ("r", str(day), "c", 5.0, "", day + timedelta(delay_days))
            for day in days
            for delay_days in (30, 31)
        ],
    }
    for name in datasets:
        append_dataset_file(tmp_path, name, [])
    for name in sorted(datasets, key=lambda name: name != first):
        append_dataset_file(tmp_path, name, datasets[name])
        pairs = jobs.stream_order_reviews(spark, str(tmp_path), target=warehouse.root)
    assert_same_rows(
        pairs.select("order_date", "days_to_review"), [(day, 30) for day in days]
    )
