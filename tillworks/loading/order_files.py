"""Parse incoming order CSV files, mapping fields to columns using each file's header."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.csv_fields import BYTE_ORDER_MARK, split_fields, unquote
from tillworks.functions.money import sum_or_zero
from tillworks.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_extract
from tillworks.operators.sizing import repartition_small_input
from tillworks.operators.skew import skew_join, exclude_keys
from tillworks.schema import ORDERS
from tillworks.session import cached
from tillworks.sources.scratch import materialize, temporary_steps
from tillworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PARSED_ORDERS_TABLE = "delivered_orders"
MALFORMED_LINES_TABLE = "broken_order_lines"
FAILED_FILE_LINES_TABLE = "failed_order_file_lines"

_LINEAGE_COLUMNS = ("file_name", "line_no")
_MAX_LOGGED_FAILURES = 1000


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into string order columns, recording errors in ``problem``.

    The error is ``bad_header`` if the file has no usable header, otherwise ``bad_quotes`` or
    ``extra_fields``. A field is null if it is empty or missing from the line or the header.
    """
    lines = _strip_carriage_returns(lines)
    return _parse_records(lines, _parse_headers(lines))


def _strip_carriage_returns(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", F.regexp_replace("line", r"\r\z", ""))


def _parse_records(lines: DataFrame, headers_df: DataFrame) -> DataFrame:
    records_df = repartition_small_input(lines.filter("line_no <> 1 AND line <> ''"))
    error_expr = """CASE WHEN width IS NULL THEN 'bad_header'
                      WHEN fields IS NULL THEN 'bad_quotes'
                      WHEN size(fields) > width THEN 'extra_fields' END AS problem"""
    field_exprs = (
        f"if(isnull(problem), get(fields, {c}_at - 1), NULL) AS {c}"
        for c in ORDERS.columns
    )
    unquote_exprs = (
        f"nullif({unquote(column)}, '') AS {column}" for column in ORDERS.columns
    )
    return (
        skew_join(records_df, headers_df, "file_name", "left", left_keys=lines)
        .selectExpr("*", f"{split_fields('line')} AS fields")
        .selectExpr("*", error_expr)
        .selectExpr("*", *field_exprs)
        .selectExpr(*_LINEAGE_COLUMNS, *unquote_exprs, "problem", "line")
    )


def write_parsed_orders(
    lines: DataFrame, warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Write valid records as cleaned orders and quarantine malformed lines in a separate table.

    Returns the rows of both tables with their file name, line number and raw field values.
    """
    raw_fields = F.struct(*ORDERS.columns).alias("as_delivered")
    metadata_columns = [*_LINEAGE_COLUMNS, "as_delivered"]
    with cached(parse_lines(lines)) as parsed_df:
        valid_df = parsed_df.filter("problem IS NULL").select(
            *ORDERS.columns, *_LINEAGE_COLUMNS, raw_fields
        )
        malformed_df = parsed_df.filter("problem IS NOT NULL").select(
            *_LINEAGE_COLUMNS, "problem", "line"
        )
        quarantined_df = warehouse.replace(MALFORMED_LINES_TABLE, malformed_df)
        orders_df = warehouse.replace(
            PARSED_ORDERS_TABLE,
            clean_extract(valid_df, ORDERS, rules),
            notes=metadata_columns,
        )
    raw_orders_df = orders_df.select(*_LINEAGE_COLUMNS, "as_delivered.*")
    return raw_orders_df.unionByName(
        quarantined_df.drop("line"), allowMissingColumns=True
    )


def load_sound_files(
    lines: DataFrame, warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the parsed orders table from the valid files and return a per-file load report.

    A parse error in the header or any record fails the entire file. All of its lines are then
    quarantined so it can be fixed and resubmitted. Short records and invalid field values never
    fail a file.
    """
    stripped_df = _strip_carriage_returns(lines)
    headers_df = _parse_headers(stripped_df)
    with temporary_steps(warehouse.spark) as materialize_temp:
        records_df = materialize_temp(
            _parse_records(stripped_df, headers_df).drop("line")
        )
        outcomes_df = materialize(
            _summarize_file_outcomes(lines, headers_df, records_df)
        )
        failed_files_df = materialize_temp(
            outcomes_df.filter("error IS NOT NULL").select("file_name", "error")
        )
        warehouse.replace(
            FAILED_FILE_LINES_TABLE,
            skew_join(lines, failed_files_df, "file_name", "left_semi"),
        )
        valid_df = exclude_keys(
            records_df.select(*ORDERS.columns, "file_name"),
            failed_files_df,
            "file_name",
        )
        orders_df = warehouse.replace(
            PARSED_ORDERS_TABLE,
            clean_extract(valid_df, ORDERS, rules),
            notes=["file_name"],
        )
        for file_name, error in failed_files_df.take(_MAX_LOGGED_FAILURES):
            log.error("loading %s failed: %s", file_name, error)

    write_stats_df = orders_df.groupBy("file_name").agg(
        F.expr("count(*) AS rows_written"),
        sum_or_zero("order_amount").alias("total_amount"),
    )
    return outcomes_df.join(write_stats_df, "file_name", "left").selectExpr(
        "file_name",
        "if(error IS NULL, 'loaded', 'failed') AS status",
        "rows_read",
        "broken_rows",
        "zeroifnull(rows_written) AS rows_written",
        "first_broken_line",
        "zeroifnull(total_amount) AS total_amount",
        "error",
    )


def _summarize_file_outcomes(
    lines: DataFrame, headers_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    counts_df = records_df.groupBy("file_name").agg(
        F.expr("count(*) AS rows_read"),
        F.expr("count(problem) AS broken_rows"),
        F.expr(
            "min(struct(line_no, problem)) FILTER (WHERE problem IS NOT NULL) AS fault"
        ),
    )
    header_error_expr = "named_struct('line_no', 1L, 'problem', 'bad_header')"
    return (
        lines.select("file_name")
        .distinct()
        .join(counts_df, "file_name", "left")
        .join(headers_df, "file_name", "left")
        .withColumn("fault", F.expr(f"if(width IS NULL, {header_error_expr}, fault)"))
        .selectExpr(
            "file_name",
            "zeroifnull(rows_read) AS rows_read",
            "zeroifnull(broken_rows) AS broken_rows",
            "fault.line_no AS first_broken_line",
            "replace(fault.problem, '_', ' ') || ' in line ' || fault.line_no AS error",
        )
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's field count and the position of each order column (0 if missing).

    The result is materialized so Spark knows it is small and can join without shuffling the lines.
    """
    position_exprs = (
        f"int(array_position(names, '{name}')) AS {name}_at" for name in ORDERS.columns
    )
    return materialize(
        lines.filter("line_no = 1")
        .withColumn("line", F.regexp_replace("line", rf"\A{BYTE_ORDER_MARK}", ""))
        .filter("line <> ''")
        .withColumn(
            "names", F.expr(f"transform({split_fields('line')}, f -> {unquote('f')})")
        )
        .selectExpr("file_name", "array_size(names) AS width", *position_exprs)
    )
