"""Customer activity over time: active, new, retained, returning and lapsed customers.

Orders without a customer or date are ignored, and the rest are deduplicated by customer and day or
month. Window partitions thus have at most one row per day, even for the guest checkout id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import truncate_to_month
from tillworks.operators.timelines import compute_first_date_gap, with_previous_month
from tillworks.plans.sales import order_month

WINDOW_DAYS = (30, 90)


def count_monthly_buyers(orders: DataFrame) -> DataFrame:
    """Count each month's buyers, split into new, retained from the previous month, and returning."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    return (
        orders.select("customer_id", order_month())
        .dropna()
        .distinct()
        .withColumn("last_active", F.lag("month").over(customer_window))
        .groupBy("month")
        .agg(
            F.expr("count(*) AS active_customers"),
            F.expr("count_if(last_active IS NULL) AS new_customers"),
            F.expr(
                "count_if(last_active = add_months(month, -1)) AS retained_customers"
            ),
            F.expr(
                "count_if(last_active < add_months(month, -1)) AS returning_customers"
            ),
        )
    )


def compute_customer_flow(orders: DataFrame) -> DataFrame:
    """Extend ``count_monthly_buyers`` with the number of the previous month's buyers who lapsed."""
    monthly_counts = with_previous_month(
        count_monthly_buyers(orders), "active_customers", "active_before"
    )
    lapsed_expr = F.expr("zeroifnull(active_before) - retained_customers")
    return monthly_counts.withColumn("lapsed_customers", lapsed_expr).drop(
        "active_before"
    )


def count_rolling_active_customers(
    orders: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Return exact distinct buyer counts for each trading day and each rolling window ending on it.

    Lapsed customers have ordered before, but not within the longest window.

    To avoid exploding orders across every day of a window, each order date adds +1 for its customer,
    then -1 when the window expires or their next order date arrives, whichever is first. The counts
    are running sums of these deltas over a table with one row per day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    days_to_next_order = F.datediff(
        F.lead("order_date").over(customer_window), "order_date"
    )
    active_intervals = (
        orders.select("customer_id", "order_date")
        .dropna()
        .distinct()
        .select(
            "order_date",
            F.least(days_to_next_order, F.lit(max(window_days))).alias("stay"),
            F.lag("order_date").over(customer_window).isNull().alias("is_first"),
        )
        .groupBy("order_date", "stay")
        .agg(F.expr("count(*) AS buyers"), F.expr("count_if(is_first) AS newcomers"))
    )

    window_columns = {f"active_{days}_days": days for days in window_days}
    events = active_intervals.withColumn(
        "leaves_after", F.explode(F.lit([0, *window_days]))
    )
    daily_deltas = events.groupBy(
        F.expr("order_date + least(stay, leaves_after) AS order_date")
    ).agg(
        F.expr("sum(if(leaves_after = 0, buyers, 0)) AS buyers"),
        F.expr("sum(if(leaves_after = 0, newcomers, 0)) AS seen"),
        *(
            F.expr(
                f"sum(buyers * (int(leaves_after = 0) - int(leaves_after = {days}))) AS {name}"
            )
            for name, days in window_columns.items()
        ),
    )
    cumulative_window = Window.orderBy("order_date")
    lapsed_expr = f"seen - active_{max(window_days)}_days AS lapsed_customers"
    return (
        daily_deltas.withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("seen", *window_columns)
            }
        )
        .filter("buyers > 0")
        .selectExpr("order_date", "buyers", *window_columns, lapsed_expr)
    )


def compute_time_to_second_order(
    orders: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Compute how many customers reordered on a later date, and how soon, by month of first order.

    The exact median keeps one counter per distinct number of days, not one per customer.
    """
    return (
        compute_first_date_gap(orders, ["customer_id"], "order_date")
        .groupBy(truncate_to_month("first_date").alias("first_month"))
        .agg(
            F.expr("count(*) AS customer_count"),
            *(
                F.expr(f"count_if(wait <= {days}) AS within_{days}_days")
                for days in window_days
            ),
            F.expr("count(wait) AS ever_returned"),
            F.expr("median(wait) AS median_days"),
        )
    )
