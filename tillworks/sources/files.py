"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified path, valid from any working directory."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"([\[\]{}*?])", r"\\\1", folder)
    file_system, path = resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_line(spark: SparkSession, location: str) -> str | None:
    """Return the file's first line, or None if the file is empty."""
    file_system, path = resolve_hadoop_path(spark, location)
    io = spark._jvm.java.io
    reader = io.BufferedReader(io.InputStreamReader(file_system.open(path), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()
