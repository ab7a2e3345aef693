"""Apply NumPy functions to DataFrame rows in blocks of bounded size.

Spark's Arrow batches are too large for code that needs tens of bytes of working memory per byte of
text, so they are split into blocks first. Rows are never split, so peak memory depends on the
longest text.

Both the JVM and the Python worker hold entire batches off-heap, so this module sets a small limit
on bytes per batch if the session has none configured. This does not affect results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.arrays import find_run_bounds

BLOCK_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * BLOCK_BYTES

Columns = Mapping[str, np.ndarray | pa.Array | list]


def sanitize_text(column: str | Column) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is reused inside lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def pack_row(
    df: DataFrame, columns: Sequence[str] | None = None, **temp_columns: Column
) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid collisions, and add ``temp_columns``."""
    input_columns = (
        F.col("`" + name.replace("`", "``") + "`") for name in columns or df.columns
    )
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return df.select(F.struct(*input_columns).alias("row"), *aliased)


def unpack_row(df: DataFrame, /, **results: Column) -> DataFrame:
    """Select the fields of ``row`` and add ``results``, replacing any field with the same name."""
    input_columns = {
        name: F.col("row")[name] for name in df.schema["row"].dataType.names
    }
    aliased = {
        name.lower(): column.alias(name)
        for name, column in [*input_columns.items(), *results.items()]
    }
    return df.select(*aliased.values())


def add_computed_columns(
    df: DataFrame,
    input_column: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns ``func`` computes for each row. Only ``input_column`` is sent to Python."""
    _set_default_batch_limit(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in in_blocks(batches, block_bytes):
            yield pa.record_batch(dict(func(block)), arrow_schema).to_struct_array()

    results = {name: F.col("results")[name] for name in spark_schema.names}
    return unpack_row(pack_row(df, results=process_batches(input_column)), **results)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block. It may return any number of rows."""
    return _map_in_arrow(
        df, lambda batches: in_blocks(batches, block_bytes), func, schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like ``map_blocks``, but each block holds complete, contiguous groups by a bigint ``key``.

    ``applyInArrow`` would incur one call per group, and most groups here have two or three rows.
    The caller must bound the group size.
    """

    def align_blocks_to_groups(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for block in in_blocks(batches, block_bytes):
            last_group_start = find_run_bounds(block[key].to_numpy())[-2]
            if last_group_start or (
                buffered and buffered[-1][key][-1] != block[key][0]
            ):
                yield pa.concat_batches([*buffered, block[:last_group_start]])
                buffered = []
            buffered.append(block[last_group_start:])
        if buffered:
            yield pa.concat_batches(buffered)

    return _map_in_arrow(
        df.repartition(key).sortWithinPartitions(key),
        align_blocks_to_groups,
        func,
        schema,
    )


def _map_in_arrow(
    df: DataFrame, split_batches: Callable, func: Callable, schema: str
) -> DataFrame:
    _set_default_batch_limit(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            yield pa.record_batch(dict(func(block)), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def _set_default_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def in_blocks(batches: Iterable, block_bytes: int) -> Iterator:
    """Yield non-empty slices of Arrow arrays or batches, each within ``block_bytes`` or one row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > block_bytes:
            middle = len(batch) // 2
            yield from in_blocks((batch[:middle], batch[middle:]), block_bytes)
        elif len(batch):
            yield batch
