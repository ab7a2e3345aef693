"""Read and write CSV extracts, preserving the exact text of every field."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.csv_fields import BYTE_ORDER_MARK, split_fields
from tillworks.functions.sql_text import quoted
from tillworks.operators.sizing import repartition_small_input
from tillworks.schema import build_string_schema
from tillworks.session import run_concurrently
from tillworks.sources import files
from tillworks.sources.warehouse import Warehouse

# Standard CSV: a header, inner quotes doubled, line breaks allowed inside quotes. By default, Spark
# treats backslash and NUL as escapes, trims values on write and doesn't validate headers.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark fills this column with the raw text of records whose field count differs from the header's.
_CORRUPT_RECORD_COLUMN = "_odd_record"
_STRICT_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "columnPruning": "false",
    "unescapedQuoteHandling": "RAISE_ERROR",
}


class MalformedExtractError(ValueError):
    """Raised when an extract can't be parsed into records."""


def read_extract(
    spark: SparkSession, location: str | list[str], *, splittable: bool = False
) -> DataFrame:
    """Read CSV files, or a folder of them, with an all-string schema.

    The header defines the columns and their order, and short records are padded with nulls. The
    read fails on anything that would drop a record or misalign columns: headers that differ between
    files, records with extra fields, and unclosed quotes.

    A file that may contain multiline fields can't be split and is read by a single task. Supply a
    large extract as multiple files, or set ``splittable`` if no field contains a line break.
    """
    options = CSV_OPTIONS | _STRICT_OPTIONS | {"multiLine": not splittable}
    header, unclosed_quote = run_concurrently(
        spark,
        [
            lambda: spark.read.options(**options).csv(location).columns,
            lambda: not splittable
            and _find_files_with_unclosed_quotes(spark, location).first(),
        ],
    )
    if not header:
        raise MalformedExtractError(f"the extract at {location} has no header")
    if unclosed_quote:
        raise MalformedExtractError(
            f"{unclosed_quote.file} has a quote that is never closed"
        )

    schema = build_string_schema([*header, _CORRUPT_RECORD_COLUMN])
    df = repartition_small_input(
        _validate_records(
            spark.read.options(**options).schema(schema).csv(location), header
        )
    )
    return df.toDF(*(name.removeprefix(BYTE_ORDER_MARK).strip() for name in header))


def _validate_records(df: DataFrame, header: list[str]) -> DataFrame:
    """Add a check that fails on corrupt records at read time, and drop the corrupt record column.

    Records that are only missing trailing fields are allowed.
    """
    field_count = f"array_size({split_fields(_CORRUPT_RECORD_COLUMN)})"
    is_short = f"{quoted(header[-1])} IS NULL AND {field_count} < {len(header)}"
    error_message = f"_metadata.file_name || ' has extra fields or bad quotes in: ' || {_CORRUPT_RECORD_COLUMN}"
    check = f"if({_CORRUPT_RECORD_COLUMN} IS NULL OR ({is_short}), true, raise_error(left({error_message}, 200)))"
    return df.filter(check).drop(_CORRUPT_RECORD_COLUMN)


def _find_files_with_unclosed_quotes(
    spark: SparkSession, location: str | list[str]
) -> DataFrame:
    """Find files whose last unescaped quote opens a field that would consume the rest of the file.

    A quote between two delimiters could also close a field; it is an opening quote if the file's
    quote count is odd. The CSV parser catches unclosed quotes that are followed by other quotes.
    """
    lines = spark.read.text(location).filter(F.col("value").contains('"'))
    without_escaped_quotes = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.replace("value", F.lit('""')).alias("line"),
    ).withColumn("parts", F.split("line", '"'))
    before_quote = F.element_at("parts", -2)
    after_quote = F.element_at("parts", -1)
    quote_flags = F.struct(
        F.right(before_quote, F.lit(1)).isin("", ",").alias("may_open"),
        F.left(after_quote, F.lit(1)).isin("", ",").alias("may_close"),
    )
    return (
        without_escaped_quotes.filter("size(parts) > 1")
        .groupBy("file")
        .agg(
            F.max_by(quote_flags, "place").alias("last"),
            F.expr("sum(size(parts) - 1) AS quotes"),
        )
        .filter("last.may_open AND (NOT last.may_close OR quotes % 2 = 1)")
    )


def group_files_by_header(spark: SparkSession, paths: Iterable[str]) -> list[list[str]]:
    """Group non-empty files by header so they can be read together. The order is deterministic."""
    groups = defaultdict(list)
    for path in sorted(paths):
        groups[files.read_first_line(spark, path)].append(path)
    return [group for header, group in groups.items() if header is not None]


def write_extract(df: DataFrame, folder: str) -> None:
    """Write CSV files, each with a header, to a folder that doesn't exist yet."""
    df.write.options(**CSV_OPTIONS).csv(folder)


def export_extract(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite the CSV export ``name`` and return its contents, read back as strings.

    CSV doesn't distinguish empty strings from nulls, so both are read back as null. All other
    values round-trip unchanged.
    """
    string_df = df.to(build_string_schema(df.columns))
    return warehouse.replace(name, string_df, file_format="csv", options=CSV_OPTIONS)
