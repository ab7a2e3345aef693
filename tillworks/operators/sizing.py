"""Broadcast and partitioning heuristics based on Spark's size estimates. None affects results."""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Input size that justifies a separate task when every field has to be parsed.
_BYTES_PER_TASK = 1 << 20
_BYTES_PER_SPLIT = 128 << 20

# A task that runs several aggregations and sorts needs about 400 bytes per row.
_ROWS_PER_TASK = 500_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins, as shown by ``explain("cost")``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"\s*(-?\d+)([kmgtp]?)b?\s*", threshold.lower()
    ).groups()
    return estimate_size_bytes(df) <= int(number) * 1024 ** "bkmgtp".index(unit or "b")


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Return a shuffle partition count that scales with ``rows`` to keep task size bounded.

    Spark sizes a shuffle by its compressed bytes, but narrow rows take many times that in memory.
    The result is a multiple of the core count, so no core is idle during the last wave of tasks.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(ceil(rows / _ROWS_PER_TASK / num_cores), 1)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    A file smaller than one split is often a single row group, which only one task can read. Larger
    inputs are already read in multiple splits and are returned unchanged.
    """
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // _BYTES_PER_TASK, num_cores)
    if (
        size_bytes < _BYTES_PER_SPLIT
        and num_partitions > 1
        and num_partitions > len(df.inputFiles())
    ):
        return df.repartition(num_partitions)
    return df
