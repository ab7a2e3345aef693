"""Test that table maintenance jobs are idempotent and recover from interruptions."""

import random
from datetime import UTC, date, datetime
from functools import partial
from unittest import mock

import pytest

from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    counting_rows,
    query_duckdb,
    normalize_rows,
    run_with_interruptions,
)
from tests.shops import write_shop
from tillworks.maintenance import history, jobs, merges, monthly_totals, repairs
from tillworks.schema import (
    DATE,
    MONEY,
    ORDER_CHANGES,
    ORDERS,
    TABLES,
    Table,
    build_string_schema,
)
from tillworks.session import create_small_dataframe
from tillworks.sources.data_folder import DataFolder
from tillworks.sources.warehouse import SchemaMismatch, Warehouse

MEMOS = Table("memos", build_string_schema(["memo_id", "text"]))


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.repair_customer_names, "customers"),
        (jobs.retype_order_date, "orders"),
        (jobs.deduplicate_order_items, "order_items"),
        (jobs.upsert_customers, "customers"),
        (jobs.merge_order_changes, "orders"),
    ],
)
def test_jobs_are_restartable_and_idempotent(spark, small_shop, warehouse, job, table):
    run = partial(job, spark, small_shop, target=warehouse.root)
    expected = run_reference_sql(small_shop, job.__name__)
    assert_same_rows(run_with_interruptions(run), expected)
    run()
    assert_same_rows(warehouse.read(table), expected[TABLES[table].columns])


def test_name_repair_records_repaired_and_unrepairable_rows(
    spark, awkward_shop, warehouse
):
    jobs.repair_customer_names(spark, awkward_shop, target=warehouse.root)
    for table, null_check in (
        (repairs.NAMES_TO_REPAIR_TABLE, "NOT NULL"),
        (repairs.MISSING_NAMES_TABLE, "NULL"),
    ):
        expected_sql = (
            f"FROM shop_customers WHERE name IS NULL AND email IS {null_check}"
        )
        assert_same_rows(
            warehouse.read(table), query_duckdb(awkward_shop, expected_sql)
        )


def test_type_conversion_counts_only_unparseable_values(spark, warehouse):
    raw_dates = [(" 5/3/2025 ",), ("31/2/2025",), ("soon",), ("N/A",), (None,)]
    warehouse.replace("events", create_small_dataframe(spark, raw_dates, "day string"))
    assert repairs.convert_column_type(warehouse, "events", "day", DATE) == 2
    assert_same_rows(warehouse.read("events"), [(date(2025, 3, 5),), *[(None,)] * 4])
    with pytest.raises(SchemaMismatch):
        repairs.convert_column_type(warehouse, "events", "day", MONEY)


def test_deduplicated_and_dropped_rows_reconcile_with_input(
    spark, small_shop, small_datasets, warehouse
):
    run = partial(
        jobs.deduplicate_order_items, spark, small_shop, target=warehouse.root
    )
    run_with_interruptions(run)
    run()
    audit_rows = warehouse.read(
        repairs.get_dropped_rows_table_name("order_items")
    ).collect()
    dropped_rows = [row for *row, count in audit_rows for _ in range(count)]
    deduplicated_rows = warehouse.read("order_items").collect()
    assert_same_rows(
        deduplicated_rows + dropped_rows, small_datasets["shop_order_items"]
    )


def test_cdc_merge_handles_out_of_order_and_overlapping_batches(
    spark, small_shop, small_datasets, warehouse
):
    DataFolder(spark, small_shop).working_copy(warehouse.root, "orders")
    changes = small_datasets["order_changes"]
    newest_first = sorted(changes, key=lambda change: change[3], reverse=True)
    batches = [
        newest_first[:70],
        random.Random(0).sample(changes, 50),
        [],
        newest_first[70:],
    ]
    for batch in batches:
        merges.apply_changes(
            warehouse, create_small_dataframe(spark, batch, ORDER_CHANGES.toDDL())
        )
    assert_same_rows(
        warehouse.read("orders"), run_reference_sql(small_shop, "merge_order_changes")
    )


def test_refresh_writes_only_changed_months(spark, tmp_path, warehouse):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    timestamp = datetime(2025, 1, 1, tzinfo=UTC)
    order_fields = ("c", 5, "COD", "Shipped")
    data_dir = write_shop(
        tmp_path / "shop",
        {
            "shop_orders": [
                ("1", january, *order_fields),
                ("2", february, *order_fields),
            ],
            "order_changes": [
                (1, "2", "update", timestamp, timestamp, march, *order_fields)
            ],
        },
    )
    run = partial(jobs.refresh_monthly_totals, spark, data_dir, target=warehouse.root)
    change_flags_df = run_with_interruptions(run).select("month", "changed")
    assert_same_rows(
        change_flags_df, [(january, False), (february, True), (march, True)]
    )

    summary = monthly_totals.get_or_create_summary(warehouse)
    _, revision_dir = warehouse.folders(summary.name)
    assert_same_rows(
        spark.read.parquet(revision_dir).select("month"), [(february,), (march,)]
    )
    assert_same_rows(summary.read(), [(january, 1, 5), (march, 1, 5)])

    assert run().filter("changed").isEmpty()
    assert warehouse.folders(summary.name)[-1] == revision_dir


def test_change_rewrites_and_reaggregates_only_affected_partitions(spark, warehouse):
    order_dates = [date(2024, month, 1) for month in (1, 2, 3, 4)]
    order_fields = ("c", 5, "COD", "Shipped")
    orders = [
        (str(i), order_date, *order_fields)
        for i, order_date in enumerate([None, *order_dates])
    ]
    warehouse.replace(
        "orders", create_small_dataframe(spark, orders, ORDERS.schema.toDDL())
    )
    summary = monthly_totals.get_or_create_summary(warehouse)
    original_files = set(warehouse.read("orders").inputFiles())

    def get_partitions(files):
        return {file.split("order_month=")[1].split("/")[0] for file in files}

    timestamp = datetime(2025, 1, 1, tzinfo=UTC)
    changes = [(1, "2", "update", timestamp, timestamp, order_dates[2], *order_fields)]
    merged_df = merges.apply_changes(
        warehouse, create_small_dataframe(spark, changes, ORDER_CHANGES.toDDL())
    )
    assert get_partitions(original_files & set(merged_df.inputFiles())) == {
        "undated",
        "2024-01-01",
        "2024-04-01",
    }
    assert len(warehouse.superseded("orders")) == 1

    with mock.patch.object(
        monthly_totals, "totals", wraps=monthly_totals.totals
    ) as totals_spy:
        monthly_totals.refresh_summary(warehouse)
    assert get_partitions(totals_spy.call_args.args[0].inputFiles()) == {"2024-03-01"}
    assert_same_rows(summary.read(), monthly_totals.totals(merged_df))

    warehouse.append(
        "orders", create_small_dataframe(spark, orders[:2], ORDERS.schema.toDDL())
    )
    monthly_totals.refresh_summary(warehouse)
    assert_same_rows(summary.read(), monthly_totals.totals(warehouse.read("orders")))


def test_cdc_merge_preserves_source_partition_column(spark, small_shop, tmp_path):
    shop = DataFolder(spark, small_shop)
    shop.orders.write.parquet(
        str(tmp_path / "shop_orders.parquet"), partitionBy="order_status"
    )
    merged_df = merges.apply_changes(
        DataFolder(spark, tmp_path).working_copy(None, "orders"), shop.order_changes()
    )
    assert_same_rows(merged_df, run_reference_sql(small_shop, "merge_order_changes"))


def test_version_history_is_independent_of_batching(
    spark, small_shop, small_datasets, warehouse
):
    changes = sorted(
        small_datasets["order_changes"], key=lambda change: change[3], reverse=True
    )
    history.start(warehouse, DataFolder(spark, small_shop).orders)
    for batch in changes[:70], random.Random(0).sample(changes, 50), changes[70:]:
        batch_df = create_small_dataframe(spark, batch, ORDER_CHANGES.toDDL())
        versions_df = run_with_interruptions(
            partial(history.record, warehouse, batch_df)
        )
    assert_same_rows(
        versions_df, run_reference_sql(small_shop, "order_version_history")
    )
    initial_df, latest_df = (
        history.as_of(versions_df, datetime(y, 1, 1, tzinfo=UTC)) for y in (2024, 2026)
    )
    assert_same_rows(initial_df, small_datasets["shop_orders"])
    assert_same_rows(latest_df, run_reference_sql(small_shop, "merge_order_changes"))


def test_merge_derives_label_and_counts_without_extra_scans(at_scale, tmp_path):
    def create_memos_df(start, end):
        return at_scale.range(start, end).selectExpr(
            "string(id) AS memo_id", "'a' AS text"
        )

    warehouse = Warehouse(at_scale, str(tmp_path))
    warehouse.replace(MEMOS.name, create_memos_df(0, 5000))
    with counting_rows(at_scale) as row_metrics:
        merge_counts = normalize_rows(
            merges.merge_batch(warehouse, MEMOS, create_memos_df(4600, 5600))
        )
    assert merge_counts == [(5600, 400, 1000, 0)]
    # Allow three scans each of the target (sample, count, merge) and the batch (stage, keys, rows).
    assert 5000 + 1000 <= row_metrics["read"] <= 3 * 5000 + 3 * 1000
