"""Test extract loading. All personal data and corrupted values in these tests are synthetic."""

import random
from functools import partial

import pytest

from tests.helpers import assert_same_rows, run_with_interruptions
from tillworks.loading import constraints, order_files
from tillworks.schema import ORDERS, TABLES
from tillworks.session import create_small_dataframe
from tillworks.sources import catalog
from tillworks.sources.csv_extracts import export_extract
from tillworks.sources.data_folder import DataFolder


def write_csv(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


ORDER_HEADER = ",".join(ORDERS.columns)
VALID_ORDER_LINE = "2,5/3/2025,7,10.00,UPI,Delivered"


def test_csv_export_round_trips_arbitrary_text(spark, warehouse):
    rng = random.Random(0)
    tokens = [*'a,"\\\n\r \t#\0\ufeff\u2028\U0001f600', "\r\n", '""', "NA", "null"]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randrange(5))) or None for _ in "abc")
        for _ in range(5000)
    ]
    rows += [(None, None, None), ("a", "b", "c"), ("long\n" * 500_000, "007", "12.0")]
    df = create_small_dataframe(
        spark, rows, "a string, b string, c string"
    ).repartition(4)
    export_extract(warehouse, "export", df.limit(1))
    assert_same_rows(export_extract(warehouse, "export", df), rows)


def test_child_tables_are_not_loaded_when_parent_table_fails(
    spark, small_shop, warehouse
):
    source = DataFolder(spark, small_shop)
    extracts = {name: source.extract(name) for name in TABLES if name != "orders"}
    with pytest.raises(KeyError, match="orders"):
        constraints.validate_and_load(extracts.__getitem__, warehouse)
    assert list(filter(warehouse.exists, TABLES)) == ["customers", "products"]


def test_parses_valid_lines_and_quarantines_malformed_lines_with_raw_text(
    spark, warehouse
):
    lines = [
        ("f", 1, "note,order_id"),
        ("f", 2, "x,7"),
        ("f", 3, 'x,"7'),
        ("g", 2, "8"),
    ]
    lines_df = create_small_dataframe(
        spark, lines, "file_name string, line_no bigint, line string"
    )
    order_files.write_parsed_orders(lines_df, warehouse)
    expected_order = "7", None, None, 0, "Unknown", "Pending"
    assert_same_rows(warehouse.read(order_files.PARSED_ORDERS_TABLE), [expected_order])
    assert_same_rows(
        warehouse.read(order_files.MALFORMED_LINES_TABLE),
        [("f", 3, "bad_quotes", 'x,"7'), ("g", 2, "bad_header", "8")],
    )


def test_rejects_and_quarantines_entire_malformed_order_file(spark, warehouse, caplog):
    valid_lines = [
        ("a", 1, "order_amount,order_id"),
        ("a", 2, "1.5,7"),
        ("a", 3, "free"),
        ("a", 4, ""),
    ]
    rejected_lines = [
        ("b", 1, "order_id"),
        ("b", 2, "8"),
        ("b", 3, "9,10\r"),
        ("c", 1, '"order_id'),
    ]
    lines_df = create_small_dataframe(
        spark,
        valid_lines + rejected_lines,
        "file_name string, line_no bigint, line string",
    )
    load = partial(order_files.load_sound_files, lines_df, warehouse)
    run_with_interruptions(load)
    assert_same_rows(
        load(),
        [
            ("a", "loaded", 2, 0, 2, None, 1.5, None),
            ("b", "failed", 2, 1, 0, 3, 0, "extra fields in line 3"),
            ("c", "failed", 0, 0, 0, 1, 0, "bad header in line 1"),
        ],
    )
    assert "loading b failed" in caplog.text
    assert_same_rows(
        warehouse.read(order_files.FAILED_FILE_LINES_TABLE), rejected_lines
    )
    orders_df = warehouse.read(order_files.PARSED_ORDERS_TABLE)
    assert_same_rows(
        orders_df.select("order_id", "order_amount"), [("7", 1.5), (None, None)]
    )
