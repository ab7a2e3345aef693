"""Drop tables and views from a catalog database, respecting view dependencies.

Standard Spark DROP semantics apply: dropping a managed table deletes its files, while dropping an
external table, such as one backed by a warehouse path, leaves them in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.dashboard.views import VIEWS
from tillworks.operators.grouping import union_all
from tillworks.schema import TABLES, ShopTables
from tillworks.session import run_concurrently, create_small_dataframe
from tillworks.sources.catalog import qualify_table_name, get_or_create_database

OBJECTS = (*TABLES, *VIEWS)


def create_sandbox_database(shop: ShopTables, as_of: date) -> str:
    """Create a database with copies of the five tables and five views, and return its name."""
    spark = shop.spark
    database = get_or_create_database(shop.spark, None)

    def copy_table(name: str) -> None:
        shop.table(name).write.saveAsTable(
            qualify_table_name(database, name), "parquet"
        )

    def publish_view(name: str) -> None:
        sandbox_tables = ShopTables(
            spark, lambda table: spark.table(qualify_table_name(database, table))
        )
        result_table = _get_result_table_name(database, name)
        VIEWS[name].compute(sandbox_tables, as_of).write.saveAsTable(
            result_table, "parquet"
        )
        spark.sql(
            f"CREATE VIEW {qualify_table_name(database, name)} AS SELECT * FROM {result_table}"
        )

    run_concurrently(spark, (partial(copy_table, name) for name in TABLES))
    run_concurrently(spark, (partial(publish_view, name) for name in VIEWS))
    return database


def drop(
    spark: SparkSession, database: str, name: str, *, cascade: bool = False
) -> str:
    """Drop a table or view in ``OBJECTS`` and return ``dropped``, ``absent`` or ``refused``.

    A table with dependent views requires ``cascade``. The views are dropped first so that an
    interruption leaves no dangling views. Rows in other tables are kept, even if they reference it.
    """
    if name not in OBJECTS:
        raise ValueError(f"{name!r} is not one of {', '.join(OBJECTS)}")
    existing_objects = _list_existing_objects(spark, database)
    if name not in existing_objects:
        return "absent"
    dependent_views = [
        view
        for view in existing_objects
        if view in VIEWS and name in VIEWS[view].tables
    ]
    if dependent_views and not cascade:
        return "refused"
    for object_name in *dependent_views, name:
        if object_name in VIEWS:
            spark.sql(f"DROP VIEW {qualify_table_name(database, object_name)}")
            spark.sql(
                f"DROP TABLE IF EXISTS {_get_result_table_name(database, object_name)}"
            )
        else:
            spark.sql(f"DROP TABLE {qualify_table_name(database, object_name)}")
    return "dropped"


def drop_sequentially(
    spark: SparkSession, database: str, drop_specs: Sequence[str]
) -> DataFrame:
    """Run drops given as ``NAME`` or ``NAME:cascade``, reporting every object's state after each."""
    report = []
    for step, spec in enumerate(drop_specs, 1):
        name = spec.removesuffix(":cascade")
        outcome = drop(spark, database, name, cascade=name != spec)
        counts = _count_rows(spark, database)
        report += [
            (step, obj, outcome, obj in counts, counts.get(obj)) for obj in OBJECTS
        ]
    schema = "step_no bigint, object_name string, outcome string, present boolean, row_count bigint"
    return create_small_dataframe(spark, report, schema)


def _get_result_table_name(database: str, view: str) -> str:
    return qualify_table_name(database, f"{view}_result")


def _list_existing_objects(spark: SparkSession, database: str) -> list[str]:
    return [
        name
        for name in OBJECTS
        if spark.catalog.tableExists(qualify_table_name(database, name))
    ]


def _count_rows(spark: SparkSession, database: str) -> dict[str, int]:
    counts = [
        spark.table(qualify_table_name(database, name)).selectExpr(
            f"'{name}' AS name", "count(*) AS rows"
        )
        for name in _list_existing_objects(spark, database)
    ]
    return dict(union_all(counts).collect()) if counts else {}
