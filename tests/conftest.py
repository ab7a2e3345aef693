from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.shops import EdgeCaseShop, write_shop
from tillworks.session import build_session
from tillworks.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def at_scale(spark) -> SparkSession:
    """Session that mimics large-table plans by disabling auto-broadcast and partition coalescing.

    Its time zone has a fractional-hour UTC offset, since no result may depend on the time zone.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Folder containing the sf0.001, sf0.01 and sf0.1 sample shop datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample shops")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    """Edge-case shop data, large enough for sampling to detect its hot keys."""
    datasets = EdgeCaseShop(seed=1, orders=4000).datasets()
    return write_shop(tmp_path_factory.mktemp("awkward"), datasets, files=3)


@pytest.fixture(scope="session")
def small_datasets() -> dict[str, list[tuple]]:
    return EdgeCaseShop(seed=2, orders=400).datasets()


@pytest.fixture(scope="session")
def small_shop(tmp_path_factory, small_datasets) -> str:
    return write_shop(tmp_path_factory.mktemp("small"), small_datasets)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
