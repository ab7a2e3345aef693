"""Intermediate results, persisted to the cluster's shared folder to survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import is_local, get_shuffle_partitions
from tillworks.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_folder_lock = threading.Lock()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, which can be deleted once the application ends.

    A checkpoint directory must be configured unless the session is local, because tasks only share
    a temporary folder in local mode.
    """
    sc = spark.sparkContext
    with _folder_lock:
        shared_folder = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if not shared_folder:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
            shared_folder = sc.getCheckpointDir()
    return f"{shared_folder.rstrip('/')}/tillworks-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch folder."""
    return f"{get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, truncating its lineage.

    Parquet is used instead of ``checkpoint()`` so that downstream steps can prune columns and
    joins are planned from the actual data size rather than an estimate.
    """
    return _read_materialized(frame, new_scratch_path(frame.sparkSession, "step"))


def materialize_bucketed(frame: DataFrame, key: str) -> DataFrame:
    """Materialize the DataFrame bucketed by ``key``, so joins on it shuffle only the other side.

    Spark only supports bucketing for named tables, so one is created and then dropped from the
    catalog. The returned DataFrame remains readable.
    """
    spark = frame.sparkSession
    table_name = f"tillworks_buckets_{uuid.uuid4().hex}"
    num_buckets = get_shuffle_partitions(spark)
    writer = (
        frame.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "buckets"))
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose results are only valid inside the ``with`` block.

    Results are written under one new folder, which is deleted on exit.
    """
    folder = new_scratch_path(spark, "steps")
    try:
        yield lambda frame: _read_materialized(frame, f"{folder}/{uuid.uuid4().hex}")
    finally:
        file_system, path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def _read_materialized(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
