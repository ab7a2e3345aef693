"""Global ranks, running totals, percentiles and ntiles without a single-partition window.

A window without ``partitionBy`` sorts all rows in a single task. These operators range-partition
the data, process the partitions in parallel, and combine one summary row per partition. Range
boundaries come from sampling, so each operator materializes its partitions before reusing them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import groupby
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillworks.functions.money import TOTAL_TYPE
from tillworks.session import get_shuffle_partitions, create_small_dataframe
from tillworks.sources.scratch import materialize

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class Ranking:
    """Ranked rows, with their row count and final running total."""

    rows: DataFrame
    row_count: int
    grand_total: Decimal | int


def rank_all(
    frame: DataFrame,
    by: str,
    *,
    summing: str,
    descending: bool = False,
    spread: Sequence[str] = (),
) -> Ranking:
    """Add ``rank`` and ``running_total``: ``rank()`` and ``sum(summing)`` over ``ORDER BY by``.

    Nulls sort as the largest value of ``by`` and count as 0 in the sum. Tied rows share both results.
    The ``spread`` columns let tied rows span several partitions, so a tie can be any size.
    """
    # Wide decimals are slow to compare, so sort by a double first and use the decimal to break ties.
    is_decimal = isinstance(frame.schema[by].dataType, DecimalType)
    sort_keys = [F.expr(f"double({by})"), by] if is_decimal else [by]
    sort_order = list(
        map(F.desc_nulls_first if descending else F.asc_nulls_last, sort_keys)
    )
    range_window = Window.partitionBy(_RANGE_COLUMN).orderBy(*sort_order)
    local_columns = {
        "rank": F.rank().over(range_window),
        "running_total": F.sum(F.zeroifnull(summing)).over(range_window),
        "_place": F.row_number().over(range_window),
        "_is_last": F.isnull(F.lead(_RANGE_COLUMN).over(range_window)),
    }
    local_ranks = materialize(
        frame.repartitionByRange(*sort_order, *spread)
        .withColumn(_RANGE_COLUMN, F.spark_partition_id())
        # The window's default hash partitioning could put several ranges in one task.
        .repartitionById(get_shuffle_partitions(frame.sparkSession), _RANGE_COLUMN)
        .withColumns(local_columns)
    )
    boundaries = local_ranks.filter("_place = 1 OR _is_last").selectExpr(
        _RANGE_COLUMN, "_place", f"{by} AS value", "rank", "running_total"
    )
    offsets, row_count, grand_total = _compute_range_offsets(
        sorted(boundaries.collect())
    )

    total_type = local_ranks.schema["running_total"].dataType.simpleString()
    offsets_df = create_small_dataframe(
        frame.sparkSession,
        offsets,
        f"{_RANGE_COLUMN} int, _rows_before bigint, _total_before {total_type},"
        f" _first_rank bigint, _last_rank bigint, _last_total {total_type}",
    )
    global_columns = {
        "rank": F.expr("if(rank = 1, _first_rank, _rows_before + rank)"),
        "running_total": F.expr(
            "if(rank = _last_rank, _last_total, _total_before + running_total)"
        ),
    }
    ranked = local_ranks.join(F.broadcast(offsets_df), _RANGE_COLUMN).withColumns(
        global_columns
    )
    return Ranking(
        ranked.select(*frame.columns, *global_columns), row_count, grand_total
    )


def _compute_range_offsets(
    boundaries: Sequence[Row],
) -> tuple[list[tuple], int, Decimal | int]:
    """Return each range's offsets and boundary results, plus the row count and grand total.

    Only the first and last values of a range can tie with rows in other ranges. Such a tie takes
    its rank from the range where it starts and its running total from the range where it ends.
    """
    ranks, totals, ranges = {}, {}, []
    row_count = total = 0
    with localcontext(prec=38):
        for range_id, range_boundaries in groupby(
            boundaries, key=lambda row: row[_RANGE_COLUMN]
        ):
            range_boundaries = list(range_boundaries)
            for boundary in range_boundaries:
                ranks.setdefault(boundary.value, row_count + boundary.rank)
                totals[boundary.value] = total + boundary.running_total
            first, last = range_boundaries[0], range_boundaries[-1]
            ranges.append((range_id, row_count, total, first, last))
            row_count, total = row_count + last["_place"], totals[last.value]
    offsets = [
        (*offset_fields, ranks[first.value], last.rank, totals[last.value])
        for *offset_fields, first, last in ranges
    ]
    return offsets, row_count, total


def build_sorted_histogram(frame: DataFrame, column: str) -> Ranking:
    """Return each distinct value with its ``count`` and the ``running_total`` of counts, nulls last.

    Unlike Spark's ``percentile``, this does not hold the distinct values in one task's memory.
    """
    return rank_all(frame.groupBy(column).count(), column, summing="count")


def value_at(column: str, position: str) -> Column:
    """Return an aggregate expression for the value at a zero-based position in a sorted histogram."""
    return F.expr(f"max({column}) FILTER (WHERE {_covers_position_expr(position)})")


def _covers_position_expr(position: str) -> str:
    return f"({position} >= running_total - count AND {position} < running_total)"


def exact_percentiles(
    frame: DataFrame, column: str, percents: Sequence[int]
) -> DataFrame:
    """Return interpolated percentiles as ``percent``, ``column`` and ``value_count``, ignoring nulls."""
    histogram = build_sorted_histogram(frame.dropna(subset=column), column)
    scaled_position = f"percent * {histogram.grand_total - 1}"
    lower_index = f"({scaled_position}) div 100"
    upper_index = f"({scaled_position} + 99) div 100"
    bounds = (
        histogram.rows.withColumn(
            "percent", F.explode(F.lit(list(percents)).cast("array<bigint>"))
        )
        .filter(
            f"{_covers_position_expr(lower_index)} OR {_covers_position_expr(upper_index)}"
        )
        .groupBy("percent")
        .agg(
            value_at(column, lower_index).alias("below"),
            value_at(column, upper_index).alias("above"),
        )
    )
    return bounds.selectExpr(
        "percent",
        f"double((100 * below + (above - below) * ({scaled_position} % 100)) / 100) AS {column}",
        f"bigint({histogram.grand_total}) AS value_count",
    )


@dataclass(frozen=True)
class Measure:
    """A numeric SQL sort expression (at most four decimal places) and its null ordering."""

    value: str
    nulls: Literal["first", "last", "skipped"] = "skipped"

    def sort_fields(self) -> list[str]:
        null_order = {"first": -1, "last": 1, "skipped": "NULL"}[self.nulls]
        return [
            f"if(({self.value}) IS NULL, {null_order}, 0) AS _side",
            f"double({self.value}) AS _value",
            # Below this magnitude, doubles distinguish values that differ in the fourth decimal place.
            f"if(abs(double({self.value})) < 1e11, NULL, cast({self.value} AS {TOTAL_TYPE})) AS _exact",
        ]


def with_ntiles(
    frame: DataFrame,
    measures: Mapping[str, Measure],
    tiebreakers: Sequence[str],
    num_tiles: int,
) -> DataFrame:
    """Add a global ``ntile(num_tiles)`` column per measure, ascending by measure and ``tiebreakers``.

    Rows skipped by a measure get a null tile. Remaining ties are broken the same way for all measures.

    One range sort over just the sort keys finds the tile boundaries for all measures. Each row is
    then assigned a tile by comparing it with those boundaries, which avoids another shuffle.
    """
    indexed = materialize(frame.withColumn("_row", F.monotonically_increasing_id()))
    tie_fields = [
        f"{expr} AS _tie{index}" for index, expr in enumerate([*tiebreakers, "_row"])
    ]
    sort_keys = {
        name: F.expr(
            f"struct({index} AS _measure, {', '.join(measure.sort_fields() + tie_fields)})"
        )
        for index, (name, measure) in enumerate(measures.items())
    }
    keys_df = indexed.select(F.inline(F.array(*sort_keys.values()))).dropna(
        subset="_side"
    )
    boundaries = _find_tile_boundaries(keys_df, num_tiles)

    key_type = keys_df.schema.simpleString()
    tile_columns = {}
    for index, name in enumerate(measures):
        sort_key = F.col(name)
        measure_boundaries = [row for row in boundaries if row["_measure"] == index]
        tile_expr = F.when(F.isnull(f"{name}._side"), None)
        for tile, upper_bound in enumerate(measure_boundaries, 1):
            tile_expr = tile_expr.when(
                sort_key < F.struct(*map(F.lit, upper_bound)).cast(key_type), tile
            )
        tile_columns[name] = tile_expr.otherwise(len(measure_boundaries) + 1).cast(
            "bigint"
        )
    return indexed.withColumns(sort_keys).withColumns(tile_columns).drop("_row")


def _find_tile_boundaries(keys_df: DataFrame, num_tiles: int) -> list[Row]:
    """Return the starting sort key of every tile after the first, in order, for each measure."""
    sorted_keys = materialize(
        keys_df.repartitionByRange(*keys_df.columns)
        .sortWithinPartitions(*keys_df.columns)
        .withColumns(
            {
                _RANGE_COLUMN: F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    runs = sorted_keys.groupBy("_measure", _RANGE_COLUMN).agg(
        F.expr("min(_place) AS first_place"), F.expr("count(*) AS size")
    )
    boundary_ids = [
        row_id
        for _, measure_runs in groupby(
            sorted(runs.collect()), key=lambda run: run["_measure"]
        )
        for row_id in _iter_tile_start_positions(list(measure_runs), num_tiles)
    ]
    boundaries = sorted_keys.filter(F.col("_place").isin(boundary_ids)).select(
        "_place", F.struct(*keys_df.columns)
    )
    return [key for _, key in sorted(boundaries.collect())]


def _iter_tile_start_positions(runs: Sequence[Row], num_tiles: int) -> Iterator[int]:
    """Yield the row id at each tile boundary, given runs of consecutive ids. Larger tiles come first."""
    tile_size, remainder = divmod(sum(run.size for run in runs), num_tiles)
    positions = [
        tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
    ]
    offset = 0
    for run in runs:
        for position in positions:
            if offset <= position < offset + run.size:
                yield run.first_place + position - offset
        offset += run.size
