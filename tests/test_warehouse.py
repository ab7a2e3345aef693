"""Test that warehouse writes are atomic and safe to retry."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest

from tests.helpers import assert_same_rows
from tillworks.session import create_small_dataframe
from tillworks.sources import scratch
from tillworks.sources.revisions import REMOVED_COLUMN, MergeOnReadTable
from tillworks.sources.warehouse import TableNotFoundError, SchemaMismatch, Warehouse


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    failing_df = spark.range(100, numPartitions=4).filter(
        "assert_true(id < 99) IS NULL"
    )
    with pytest.raises(TableNotFoundError):
        warehouse.read("numbers")
    warehouse.replace("numbers", spark.range(2))
    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(Exception, match="is not true"):
            write("numbers", failing_df, label="retried")
        assert_same_rows(warehouse.read("numbers"), [(0,), (1,)])

    warehouse.append("numbers", spark.range(2, 3), label="retried")
    assert_same_rows(warehouse.read("numbers"), [(0,), (1,), (2,)])


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    snapshot = warehouse.replace("numbers", spark.range(2))
    old_folders = warehouse.folders("numbers")
    warehouse.replace("numbers", snapshot.selectExpr("string(id + 1) AS text"))
    assert_same_rows(warehouse.read("numbers"), [("1",), ("2",)])
    assert_same_rows(snapshot, [(0,), (1,)])
    assert warehouse.superseded("numbers") == old_folders


def test_table_can_be_dropped_and_recreated(spark, warehouse):
    warehouse.drop("numbers")
    warehouse.replace("numbers", spark.range(2))
    old_folders = warehouse.folders("numbers")
    warehouse.drop("numbers")
    assert (
        not warehouse.exists("numbers")
        and warehouse.superseded("numbers") == old_folders
    )
    warehouse.append("numbers", spark.range(1).selectExpr("'one' AS word"))
    assert_same_rows(warehouse.read("numbers"), [("one",)])


def test_labelled_append_is_idempotent(spark, warehouse):
    for label in ("monday", "tuesday", "monday"):
        warehouse.append("numbers", spark.range(1), label=label)
    assert warehouse.read("numbers").count() == 2


def test_rejects_schema_mismatch_unsafe_name_and_csv_append(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(SchemaMismatch):
        warehouse.append("numbers", spark.range(1).selectExpr("string(id) AS id"))
    with pytest.raises(ValueError):
        warehouse.replace("../outside", spark.range(1))

    warehouse.replace("numbers", spark.range(1), file_format="csv")
    with pytest.raises(ValueError, match="only be replaced"):
        warehouse.append("numbers", spark.range(1))


def test_root_path_can_contain_spaces(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "shop data")
    warehouse.append("numbers", spark.range(1))
    warehouse.append("numbers", spark.range(1))
    assert warehouse.read("numbers").count() == 2


def test_revisions_upsert_and_delete_keys_before_and_after_compaction(spark, warehouse):
    table = MergeOnReadTable(warehouse, "stock", "key", max_revisions=3)
    expected = {}
    revisions = [
        {"a": 1, "b": 2, None: 3, "z": None},
        {"a": 4, "c": 5},
        {"b": None, None: 6},
    ]
    revisions += [{"a": None}, {"b": 7}]
    for revision in revisions:
        rows = [(key, value, value is None) for key, value in revision.items()]
        table.revise(
            create_small_dataframe(
                spark, rows, f"key string, value int, {REMOVED_COLUMN} boolean"
            )
        )
        expected = {key: value for key, value in (expected | revision).items() if value}
        assert_same_rows(table.read(), expected.items())
    assert len(warehouse.folders("stock")) == 2


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    for file in scratch.materialize(spark.range(3)).inputFiles():
        assert Path(urlsplit(file).path).is_relative_to(shared_dir)


def test_temporary_steps_deletes_only_its_own_files(spark):
    with scratch.temporary_steps(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        result = scratch.materialize(temp_df)
        temp_files = temp_df.inputFiles()
    assert temp_files and not any(
        Path(urlsplit(file).path).exists() for file in temp_files
    )
    assert result.count() == 3


def test_cluster_requires_shared_folder_setting():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.new_scratch_path(mock_spark, "step")
