"""Read a shop's data from a folder with the following layout.

=============================  ==========================================================
``shop_<table>.parquet``       the five loaded tables
``raw_<table>.csv``            the latest extracts
``raw_<table>.parquet``        the same extracts archived as Parquet, with string columns
``order_changes.parquet``      the order system's change log
``order_file_lines.parquet``   raw order files, one row per line
=============================  ==========================================================

Each dataset is a file or a folder of files, and only those that a job reads need to exist. A
warehouse root also works as a data folder, in which case the loaded tables come from the warehouse.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.operators.sizing import repartition_small_input
from tillworks.schema import (
    FILE_LINES,
    ORDER_CHANGES,
    TABLES,
    ShopTables,
    build_string_schema,
)
from tillworks.sources import files
from tillworks.sources.arrivals import read_file_stream
from tillworks.sources.csv_extracts import read_extract, write_extract
from tillworks.sources.scratch import new_scratch_path
from tillworks.sources.warehouse import Warehouse

LOADED_PREFIX = "shop_"
EXTRACT_PREFIX = "raw_"


class DataFolder(ShopTables):
    """Read-only access to the loaded tables and raw inputs in a data folder.

    ``splittable`` lists the extracts that have no multiline fields; see ``read_extract``.
    """

    def __init__(
        self, spark: SparkSession, path: str, splittable: Collection[str] = ()
    ):
        super().__init__(spark, self._loaded)
        self.path = str(path).rstrip("/")
        self._splittable = splittable

    def loaded_tables(self) -> dict[str, DataFrame]:
        """Return the five loaded tables, keyed by dataset name."""
        return {LOADED_PREFIX + name: self.table(name) for name in TABLES}

    def extract(self, name: str) -> DataFrame:
        """Read a table's raw extract from CSV, falling back to the Parquet archive."""
        if csv_path := self.delivered_csv(name):
            return read_extract(
                self.spark, csv_path, splittable=name in self._splittable
            )
        return repartition_small_input(
            self._parquet(
                EXTRACT_PREFIX + name, build_string_schema(TABLES[name].columns)
            )
        )

    def extracts(self) -> dict[str, DataFrame]:
        """Return the five extracts, keyed by dataset name."""
        return {EXTRACT_PREFIX + name: self.extract(name) for name in TABLES}

    def extract_files(self, name: str) -> str:
        """Return the path of a table's CSV extract, exporting the archive to scratch if needed."""
        if csv_path := self.delivered_csv(name):
            return csv_path
        scratch_path = new_scratch_path(self.spark, EXTRACT_PREFIX + name)
        archive = self.spark.read.parquet(self._location(EXTRACT_PREFIX + name))
        write_extract(repartition_small_input(archive), scratch_path)
        return scratch_path

    def delivered_csv(self, name: str) -> str | None:
        location = self._location(EXTRACT_PREFIX + name, "csv")
        return location if files.exists(self.spark, location) else None

    def order_changes(self) -> DataFrame:
        return self._parquet("order_changes", ORDER_CHANGES)

    def order_file_lines(self) -> DataFrame:
        return self._parquet("order_file_lines", FILE_LINES)

    def table_stream(self, name: str) -> DataFrame:
        return read_file_stream(
            self.spark, self._location(LOADED_PREFIX + name), TABLES[name].schema
        )

    def extract_stream(self, name: str) -> DataFrame:
        """Stream rows from an archived extract as its files arrive."""
        schema = build_string_schema(TABLES[name].columns)
        return read_file_stream(
            self.spark, self._location(EXTRACT_PREFIX + name), schema
        )

    def change_stream(self) -> DataFrame:
        return read_file_stream(
            self.spark, self._location("order_changes"), ORDER_CHANGES
        )

    def working_copy(self, root: str | None, *table_names: str) -> Warehouse:
        """Return the warehouse at ``root``, seeding missing ``table_names`` from this folder."""
        warehouse = Warehouse(self.spark, root)
        for name in table_names:
            location = self._location(LOADED_PREFIX + name)
            if warehouse.exists(name):
                continue
            if files.exists(self.spark, location):
                warehouse.adopt(
                    name, files.qualify_path(self.spark, location), TABLES[name].schema
                )
            else:
                warehouse.replace(name, self.table(name))
        return warehouse

    def _loaded(self, name: str) -> DataFrame:
        if files.exists(self.spark, self._location(LOADED_PREFIX + name)):
            return self._parquet(LOADED_PREFIX + name, TABLES[name].schema)
        return Warehouse(self.spark, self.path).read(name)

    def _location(self, dataset: str, extension: str = "parquet") -> str:
        return f"{self.path}/{dataset}.{extension}"

    def _parquet(self, dataset: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._location(dataset))
