"""Streaming sources for files that arrive in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.sources import files

# Cap the micro-batch size, so little work is lost if a query stops partway through a large backlog.
FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    *,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from a folder's files as they arrive. ``location`` may also be a single file."""
    if files.is_file(spark, location):
        # Spark only streams from folders and glob patterns, so convert the file path to a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    return spark.readStream.load(
        location, file_format, schema, maxFilesPerTrigger=files_per_batch
    )


def stream_file_paths(
    spark: SparkSession, location: str, *, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream only the ``path`` of each new file, so that it can be parsed using its own header."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    file_stream = read_file_stream(
        spark,
        location,
        schema,
        file_format="binaryFile",
        files_per_batch=files_per_batch,
    )
    return file_stream.select("path")
