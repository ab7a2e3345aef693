"""Versioned, file-based tables with atomic commits, so an interrupted job can be safely rerun.

Spark's overwrite mode deletes a table before writing the new data. Here, each write goes to a new
numbered folder and is committed only once Spark creates its ``_SUCCESS`` marker::

    orders/00000001-replace/
    orders/00000002-append-june/
    orders/00000003-replace/         no marker: uncommitted, ignored by readers

A table consists of its latest committed ``replace`` plus any later committed ``append`` folders.
Readers therefore never see a partial write, and a job can read a table while writing its next
version. A ``replace`` may retain partitions from the previous version. This module never deletes
data; ``superseded`` lists what a retention policy may remove. Each table must have only one writer
at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.schema import ShopTables
from tillworks.session import run_concurrently
from tillworks.sources import files
from tillworks.sources.scratch import new_scratch_path

_NAME_PATTERN = r"[A-Za-z0-9][\w.-]*"
_FOLDER_PATTERN = re.compile(
    rf"(?P<number>\d+)-(?P<kind>replace|append|drop)(?:-(?P<label>{_NAME_PATTERN}))?"
)
_LAYOUT_FILE = "_layout.json"
_SUCCESS_MARKER = "_SUCCESS"


class TableNotFoundError(LookupError):
    """Raised when a table has no committed write."""


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's columns or types don't match the target table's schema."""


@dataclass(frozen=True)
class _Write:
    folder: str
    number: int
    kind: str
    label: str | None


@dataclass(frozen=True)
class _Layout:
    """Metadata for reading a write folder, stored in it as JSON to avoid schema inference."""

    schema: dict
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    adopted: Sequence[str] = ()

    @property
    def is_flat(self) -> bool:
        """Whether the files contain every table column, i.e. any partition column is auxiliary."""
        return not any(
            column["name"] in self.partition_by for column in self.schema["fields"]
        )


class Warehouse:
    """A collection of tables under ``root``, which must be accessible to all executors.

    If ``root`` is omitted, a new, empty warehouse in the cluster's shared folder is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def shop(self) -> ShopTables:
        return ShopTables(self.spark, self.read)

    def exists(self, name: str) -> bool:
        return bool(self.folders(name))

    def version(self, name: str) -> int:
        """Return the table version, which increases with every committed write."""
        return max((write.number for write in self._finished(name)), default=0)

    def folders(self, name: str) -> list[str]:
        """Return the write folders in the table's current snapshot, oldest first."""
        commits = self._finished(name)
        base_version = max(
            (write.number for write in commits if write.kind != "append"), default=0
        )
        return [
            w.folder for w in commits if w.number >= base_version and w.kind != "drop"
        ]

    def superseded(self, name: str) -> list[str]:
        """Return folders of old versions and aborted writes that new readers no longer need."""
        paths = self.parts(name)
        version = self.version(name)
        active = {
            *self.folders(name),
            *paths,
            *(path.rpartition("/")[0] for path in paths),
        }
        return [
            w.folder
            for w in self._all(name)
            if w.number < version and w.folder not in active
        ]

    def parts(self, name: str) -> list[str]:
        """Return the table's data paths: referenced paths, partitions and unpartitioned folders."""
        paths = []
        for folder in self.folders(name):
            layout = self._layout_of(folder)
            written_paths = (
                files.glob_paths(self.spark, folder, "*=*")
                if layout.partition_by
                else [folder]
            )
            paths += [*layout.adopted, *written_paths]
        return paths

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later writes don't affect the returned DataFrame."""
        folders = self.folders(name)
        if not folders:
            raise TableNotFoundError(f"there is no table {name} in {self.root}")
        return self._load(folders)

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        label: str | None = None,
        notes: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        gathered: bool = False,
        keeping: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Replace the table with ``df`` plus the data paths in ``keeping``; return the new rows.

        A labelled write is idempotent while it is part of the table: retries return its rows.
        ``notes`` are auxiliary columns, written and returned but excluded from the table schema.
        Set ``gathered`` to skip the shuffle if ``df`` is already clustered by ``partition_by``.
        """
        schema = StructType(
            [column for column in df.schema if column.name not in notes]
        )
        layout = _Layout(
            schema.jsonValue(), file_format, options or {}, partition_by, keeping
        )
        return self._write(name, "replace", label, df, layout, gathered)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Replace several tables concurrently. Each write commits independently."""
        writes = (partial(self.replace, name, df) for name, df in tables.items())
        return run_concurrently(self.spark, writes)

    def append(
        self,
        name: str,
        df: DataFrame,
        *,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append ``df`` to a Parquet table, idempotently per label.

        Partition columns are auxiliary and excluded from the table schema.
        """
        data_df = df.drop(*partition_by)
        if folders := self.folders(name):
            _validate_schema(data_df, self._layout_of(folders[0]), name)
        layout = _Layout(data_df.schema.jsonValue(), partition_by=partition_by)
        return self._write(name, "append", label, df, layout)

    def adopt(self, name: str, location: str, schema: StructType) -> None:
        """Register existing Parquet files as a table. They are never copied or modified."""
        folder = self._start(
            name, "replace", None, _Layout(schema.jsonValue(), adopted=[location])
        )
        files.create_text_file(self.spark, f"{folder}/{_SUCCESS_MARKER}", "")

    def drop(self, name: str) -> None:
        """Drop the table if it exists. Its folders are then listed by ``superseded``."""
        if self.exists(name):
            folder = self._start(name, "drop", None, _Layout({}))
            files.create_text_file(self.spark, f"{folder}/{_SUCCESS_MARKER}", "")

    def _write(
        self,
        name: str,
        kind: str,
        label: str | None,
        df: DataFrame,
        layout: _Layout,
        gathered: bool = False,
    ) -> DataFrame:
        result_layout = replace(layout, schema=df.schema.jsonValue(), adopted=())
        for commit in _parse_write_folders(self.folders(name)) if label else ():
            if commit.label == label:
                return self._load([commit.folder], result_layout)
        folder = self._start(name, kind, label, layout)
        if layout.partition_by:
            # Rebalance to avoid small files while splitting partitions too large for one task.
            df = df if gathered else df.hint("rebalance", *layout.partition_by)
            writer = df.write.partitionBy(*layout.partition_by)
        else:
            writer = df.write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(folder, layout.file_format, "append", **layout.options)
        return self._load([folder], result_layout)

    def _start(self, name: str, kind: str, label: str | None, layout: _Layout) -> str:
        next_version = max((write.number for write in self._all(name)), default=0) + 1
        suffix = "" if label is None else f"-{_validate_name(label)}"
        folder = f"{self._table_folder(name)}/{next_version:08d}-{kind}{suffix}"
        files.create_text_file(
            self.spark, f"{folder}/{_LAYOUT_FILE}", json.dumps(asdict(layout))
        )
        return folder

    def _load(self, folders: Sequence[str], layout: _Layout | None = None) -> DataFrame:
        layout = layout or self._layout_of(folders[0])
        schema = StructType.fromJson(layout.schema)
        has_aux_partitions = bool(layout.partition_by) and layout.is_flat
        reader = self.spark.read.options(
            **layout.options, recursiveFileLookup=has_aux_partitions
        )
        df = reader.load([*layout.adopted, *folders], layout.file_format, schema)
        return df if layout.is_flat else df.select(*schema.fieldNames())

    def _layout_of(self, folder: str) -> _Layout:
        return _Layout(
            **json.loads(files.read_text(self.spark, f"{folder}/{_LAYOUT_FILE}"))
        )

    def _table_folder(self, name: str) -> str:
        return f"{self.root}/{_validate_name(name)}"

    def _all(self, name: str) -> list[_Write]:
        return _parse_write_folders(
            files.glob_paths(self.spark, self._table_folder(name), "*")
        )

    def _finished(self, name: str) -> list[_Write]:
        markers = files.glob_paths(
            self.spark, self._table_folder(name), f"*/{_SUCCESS_MARKER}"
        )
        return _parse_write_folders(
            [marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers]
        )


def _validate_name(name: str) -> str:
    if not re.fullmatch(_NAME_PATTERN, name):
        raise ValueError(f"{name!r} must consist of letters, digits, '_', '.' and '-'")
    return name


def _parse_write_folders(folders: Sequence[str]) -> list[_Write]:
    return [
        _Write(folder, int(match["number"]), match["kind"], match["label"])
        for folder in folders
        if (match := _FOLDER_PATTERN.fullmatch(folder.rpartition("/")[2]))
    ]


def _validate_schema(df: DataFrame, layout: _Layout, name: str) -> None:
    if not layout.is_flat or layout.file_format != "parquet":
        raise ValueError(
            f"{name} is not a plain Parquet table, so it can only be replaced"
        )
    expected = {
        c.name: c.dataType.simpleString() for c in StructType.fromJson(layout.schema)
    }
    if dict(df.dtypes) != expected:
        raise SchemaMismatch(
            f"{name} has the columns {expected}, the rows have {df.dtypes}"
        )
