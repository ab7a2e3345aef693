"""Build a cube of revenue, order counts and buyer counts by month, category and country.

Distinct counts are not additive, so a plain ``cube`` would shuffle every order line once per
grouping set and distinct count. Instead, each ID is flagged in exactly one of its cells per
subtotal. The flags are additive, so the cube runs on data that is pre-aggregated by cell.

Orders are flagged in the same task that joins them to their lines. Only buyers, and order IDs with
multiple months, countries or buyers, need an extra shuffle to be flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillworks.functions.money import total, sum_or_zero
from tillworks.operators.sizing import estimate_partition_count
from tillworks.operators.skew import counted_join, find_hot_keys
from tillworks.plans.sales import aggregate_category_sales, order_month
from tillworks.schema import ShopTables
from tillworks.sources.scratch import materialize, temporary_steps

DIMENSIONS = ("month", "category", "country")
_SUBTOTAL_FLAGS = ("all_months", "all_categories", "all_countries")
_ORDER_DETAIL_COLUMNS = ("month", "customer_id", "country")

# Every subset of the three dimensions is a prefix of one of these sort orders.
_DIMENSION_ROTATIONS = [
    DIMENSIONS[start:] + DIMENSIONS[:start] for start in range(len(DIMENSIONS))
]
_GROUPING_IDS = range(2 ** len(DIMENSIONS))


def build_sales_cube(shop: ShopTables) -> DataFrame:
    """Build the cube, excluding orphan lines. Unknown products or customers get a null dimension."""
    observation = Observation()
    with temporary_steps(shop.spark) as materialize_temp:
        # Materialize to avoid recomputing this join when the next join samples its inputs.
        orders = materialize_temp(_join_customer_countries(shop))
        sales = materialize(
            _aggregate_order_revenue(shop, orders).observe(
                observation, F.expr("count(*) AS rows")
            )
        )
    num_partitions = estimate_partition_count(shop.spark, observation.get["rows"])
    count_columns = {"order_count": "order_id", "buyer_count": "customer_id"}
    unflagged_cells = {
        "order_id": sales.filter("is_varied")
        .select("order_id", *DIMENSIONS)
        .distinct(),
        "customer_id": _get_buyer_cells(sales, shop.orders),
    }
    cells = sales.groupBy(*DIMENSIONS).agg(
        total("revenue").alias("revenue"), *_build_order_count_aggregates()
    )
    for column, df in unflagged_cells.items():
        cells = cells.unionByName(
            _marks(df, column, num_partitions), allowMissingColumns=True
        )

    def build_distinct_count_sql(column: str) -> str:
        flag_sums = ", ".join(f"sum({column}_{gid})" for gid in _GROUPING_IDS)
        return f"zeroifnull(array({flag_sums})[int(grouping_id())])"

    return cells.cube(*DIMENSIONS).agg(
        *(
            F.expr(f"grouping({dim}) = 1 AS {flag}")
            for dim, flag in zip(DIMENSIONS, _SUBTOTAL_FLAGS)
        ),
        sum_or_zero("revenue").alias("revenue"),
        *(
            F.expr(f"{build_distinct_count_sql(column)} AS {name}")
            for name, column in count_columns.items()
        ),
    )


def _join_customer_countries(shop: ShopTables) -> DataFrame:
    """Join orders to each country of their customer; ``accounts`` counts matching customer rows."""
    orders = shop.orders.select("order_id", order_month(), "customer_id")
    countries = shop.customers.select("customer_id", "country")
    joined = counted_join(
        orders, countries, "customer_id", "left", left_keys=shop.orders
    )
    return joined.withColumnRenamed("matches", "accounts")


def _aggregate_order_revenue(shop: ShopTables, orders: DataFrame) -> DataFrame:
    """Aggregate revenue by order ID, category, month, customer and country.

    Unless ``is_varied`` is set, an ID has one row per category, one of which is flagged ``is_first``.
    Hot keys are always treated as varied so that their rows need not be shuffled to a single task.
    """
    columns = *_ORDER_DETAIL_COLUMNS, "accounts"
    sales = aggregate_category_sales(
        shop.order_items, shop.products, orders, *columns, keep_unlisted=True
    )
    # The join above sampled these same rows, so their hot keys are already cached for the session.
    is_hot = _is_hot_key(
        orders.select("order_id", *columns).dropna(subset="order_id"), "order_id"
    )
    details = F.struct(*_ORDER_DETAIL_COLUMNS)
    window = Window.partitionBy("order_id", F.when(is_hot, details))
    return sales.select(
        "order_id",
        "customer_id",
        *DIMENSIONS,
        F.expr("revenue * accounts AS revenue"),
        (is_hot | (F.min(details).over(window) != F.max(details).over(window))).alias(
            "is_varied"
        ),
        F.col("category").eqNullSafe(F.min("category").over(window)).alias("is_first"),
    )


def _build_order_count_aggregates() -> list[Column]:
    """Build per-cell order count expressions for each grouping set, excluding ``is_varied`` rows."""
    category_bit = _compute_grouping_id(("month", "country"))
    conditions = {
        gid: "is_first" if gid & category_bit else "true" for gid in _GROUPING_IDS
    }
    return [
        F.expr(f"count_if({conditions[gid]} AND NOT is_varied) AS order_id_{gid}")
        for gid in conditions
    ]


def _get_buyer_cells(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each buyer's cube cells. Only hot keys are deduplicated, as that requires a shuffle."""
    cells = sales.select("customer_id", *DIMENSIONS).dropna(subset="customer_id")
    is_hot = _is_hot_key(orders, "customer_id")
    return cells.filter(~is_hot).union(cells.filter(is_hot).distinct())


def _is_hot_key(df: DataFrame, key: str) -> Column:
    return F.col(key).isin(
        [value for value in find_hot_keys(df, key) if value is not None]
    )


def _marks(cells: DataFrame, column: str, tasks: int) -> DataFrame:
    """Count, per cell and grouping set, the IDs whose first occurrence in the group is that cell.

    Duplicate (ID, cell) rows are adjacent in every sort order, so only the first can be flagged.
    Each of the ``tasks`` buffers its rows once per sort order, so only the flags are carried
    forward to the next sort.
    """
    df = cells.repartition(tasks, column)
    for sort_columns in _DIMENSION_ROTATIONS:
        window = Window.partitionBy(column).orderBy(*sort_columns)
        lag_columns = {
            f"{name}_before": F.lag(name).over(window)
            for name in (column, *sort_columns)
        }
        first_flags = {}
        for prefix_length in range(len(sort_columns) + 1):
            grouping_set = sort_columns[:prefix_length]
            change_conditions = (
                f"NOT {name}_before <=> {name}" for name in (column, *grouping_set)
            )
            first_flags[f"first_{_compute_grouping_id(grouping_set)}"] = F.expr(
                " OR ".join(change_conditions)
            )
        df = df.withColumns(lag_columns).withColumns(first_flags)
    return df.groupBy(*DIMENSIONS).agg(
        *(F.expr(f"count_if(first_{gid}) AS {column}_{gid}") for gid in _GROUPING_IDS)
    )


def _compute_grouping_id(kept: tuple[str, ...]) -> int:
    """Return Spark's ``grouping_id`` bitmask, with a bit set for each dimension not in ``kept``."""
    return int(
        "".join("0" if dimension in kept else "1" for dimension in DIMENSIONS), 2
    )
