"""Test helpers for comparing results, running DuckDB reference queries and injecting failures."""

from __future__ import annotations

import tomllib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillworks import plain_sql

_INTERRUPT_MESSAGE = "stopped for the test"
_RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)


def query_duckdb(data_dir: str | Path, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL over the datasets in ``data_dir``. The result holds plain Python values."""
    with duckdb.connect() as connection:
        for dataset in Path(data_dir).glob("*.parquet"):
            files = dataset / "*.parquet" if dataset.is_dir() else dataset
            connection.execute(f"CREATE VIEW {dataset.stem} AS FROM '{files}'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return pd.DataFrame(result.fetchall(), columns=column_names, dtype=object)


def run_reference_sql(data_dir: str | Path, job_name: str) -> pd.DataFrame:
    return query_duckdb(data_dir, plain_sql.load_statement(job_name))


def normalize_rows(
    result: DataFrame | pd.DataFrame | Iterable[Sequence],
) -> list[tuple]:
    """Return rows in order, with doubles rounded to 11 significant digits and timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = zip(*result.toArrow().to_pydict().values())
    elif isinstance(result, pd.DataFrame):
        result = result.itertuples(index=False)
    return [tuple(map(_to_hashable, row)) for row in result]


def _to_hashable(value):
    if isinstance(value, float):
        return "NaN" if value != value else float(f"{value:.11g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows and duplicate counts, ignoring order."""
    actual_counts = Counter(normalize_rows(actual))
    expected_counts = Counter(normalize_rows(expected))
    extra = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not extra and not missing, f"surplus {extra}, lacking {missing}"


def assert_result_schema(result: DataFrame, job_name: str) -> None:
    """Assert that column names and types match the job's entry in ``result_columns.toml``."""
    assert (
        result.schema.simpleString()
        == StructType.fromDDL(_RESULT_COLUMNS[job_name]).simpleString()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read`` and ``shuffled`` by the block's Spark jobs. Populated on exit."""
    sc = spark.sparkContext
    tag = uuid4().hex
    row_counts = Counter()
    sc.addJobTag(tag)
    try:
        yield row_counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Stage info may be missing: when Spark evicts old stages, skipped ones go first.
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            row_counts.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


@contextmanager
def _interrupt_after_writes(writes: int) -> Iterator[None]:
    write_counter = count()
    original_save = DataFrameWriter.save

    def save_or_raise(*args, **kwargs):
        if next(write_counter) >= writes:
            raise RuntimeError(_INTERRUPT_MESSAGE)
        return original_save(*args, **kwargs)

    with mock.patch.object(DataFrameWriter, "save", save_or_raise):
        yield


def run_with_interruptions(job: Callable[[], DataFrame], every: int = 1) -> DataFrame:
    """Retry the job with injected write failures until it completes.

    The first attempt fails on its first table write, and each retry allows ``every`` more writes.
    """
    for writes in count(step=every):
        try:
            with _interrupt_after_writes(writes):
                return job()
        except Exception as error:
            if _INTERRUPT_MESSAGE not in str(error):
                raise
