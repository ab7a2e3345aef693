"""Manage databases and tables in the Spark catalog, shared with other sessions and tools."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql_text import literal, quoted
from tillworks.sources.scratch import new_scratch_path
from tillworks.sources.warehouse import Warehouse


def get_or_create_database(spark: SparkSession, name: str | None) -> str:
    """Create the database if it doesn't exist and return its name.

    If ``name`` is None, create a uniquely named database in the shared scratch folder.
    """
    if name is None:
        name = f"trial_{uuid.uuid4().hex}"
        location = new_scratch_path(spark, "database")
        spark.sql(f"CREATE DATABASE {name} LOCATION {literal(location)}")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}")
    return name


def qualify_table_name(database: str | None, name: str) -> str:
    return quoted(name) if database is None else f"{quoted(database)}.{quoted(name)}"


def register_external_table(warehouse: Warehouse, name: str, database: str) -> None:
    """Register a warehouse table that has just been replaced as an external table.

    The table location contains only that version's files and is updated atomically. The external
    table stays pinned to that version until it is registered again.
    """
    spark = warehouse.spark
    table = qualify_table_name(database, name)
    (folder,) = warehouse.parts(name)
    schema_ddl = warehouse.read(name).schema.toDDL()
    location_clause = f"LOCATION {literal(folder)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet {location_clause}"
    )
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(
            f"{table} is a view or holds files of its own, so it is left as it is"
        )
    spark.sql(f"ALTER TABLE {table} SET {location_clause}")


def read_table_location(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Recursively read all files under the table's location, as a path-based tool would."""
    details = spark.sql(
        f"DESCRIBE TABLE EXTENDED {qualify_table_name(database, name)}"
    ).collect()
    location = {row.col_name: row.data_type for row in details}["Location"]
    return spark.read.parquet(location, recursiveFileLookup=True)
