"""Forecast daily revenue per category.

Daily revenue per category is noisy, but all categories share the shop's seasonality. The model
first forecasts shop-wide daily order lines from the recent level, day-of-week seasonality, and the
change over the same weeks in all prior years. It then multiplies that by each category's
recency-weighted median revenue per shop-wide order line, computed over all days. The median
minimises absolute error and is robust to occasional bulk orders, but underestimates totals when
summed over days.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import sum_or_zero
from tillworks.plans.sales import aggregate_category_sales
from tillworks.session import create_small_dataframe
from tillworks.sources.scratch import materialize

_LEVEL_DAYS = 4 * 7
_HALF_LIFE_DAYS = 13 * 7
_YEAR_DAYS = 52 * 7

# The yearly seasonal factor gets half weight when its reference weeks total this many order lines.
_PRIOR_LINES = 5000


def daily_revenue(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    cutoff: date,
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual revenue per category for the ``days`` after the cutoff.

    Only categories with sales on or before the cutoff are included. ``baseline_revenue`` is the
    naive benchmark: the daily mean over the last four weeks.
    """
    if not 0 < days <= _YEAR_DAYS:
        raise ValueError(f"can forecast 1 to {_YEAR_DAYS} days, not {days}")
    orders_in_range = orders.filter(F.col("order_date") <= cutoff + timedelta(days))
    daily_sales = materialize(
        aggregate_category_sales(
            order_items,
            products.dropna(subset="category"),
            orders_in_range,
            "order_date",
        )
        .groupBy("category", F.expr(f"datediff(order_date, DATE'{cutoff}') AS day"))
        .agg(
            sum_or_zero("revenue").alias("revenue"), F.expr("sum(line_count) AS lines")
        )
    )

    past_sales = daily_sales.filter("day <= 0")
    # Safe to collect and broadcast: there is only one row per trading day.
    lines_by_day = dict(past_sales.groupBy("day").sum("lines").collect())
    history = np.zeros(1 - min(lines_by_day, default=0))
    history[[day - 1 for day in lines_by_day]] = list(lines_by_day.values())
    line_forecast = F.posexplode(F.lit(forecast_line_counts(history, days))).alias(
        "place", "shop_lines"
    )
    return (
        _estimate_category_levels(past_sales, lines_by_day)
        .select("*", line_forecast)
        .withColumn("day", F.col("place") + 1)
        .join(daily_sales, ["category", "day"], "left")
        .selectExpr(
            "category",
            f"DATE'{cutoff}' + day AS forecast_date",
            "zeroifnull(revenue) AS actual_revenue",
            "per_line * shop_lines AS forecast_revenue",
            "baseline_revenue",
        )
    )


def _estimate_category_levels(
    past_sales: DataFrame, lines_by_day: dict[int, int]
) -> DataFrame:
    """Return each category's weighted median revenue per shop-wide order line, and its baseline.

    Days without sales in a category have no row. To account for these implicit zeros, the median
    is the value farthest from 0 with over half the total weight at or beyond it, or 0 if none has.
    """
    day_weights = [
        (day, n, n * 2 ** (day / _HALF_LIFE_DAYS))
        for day, n in sorted(lines_by_day.items())
    ]
    calendar = create_small_dataframe(
        past_sales.sparkSession,
        day_weights,
        "day int, shop_lines bigint, weight double",
    )
    total_weight = sum(weight for *_, weight in day_weights)

    category_window = Window.partitionBy("category")
    cum_weight_asc = F.sum("weight").over(category_window.orderBy("per_line"))
    cum_weight_desc = F.sum("weight").over(category_window.orderBy(F.desc("per_line")))
    per_line = F.col("per_line")
    exceeds_half_weight = (
        F.when(per_line < 0, cum_weight_asc).otherwise(cum_weight_desc)
        > total_weight / 2
    )
    return (
        past_sales.join(F.broadcast(calendar), "day")
        .withColumn("per_line", F.expr("double(revenue) / shop_lines"))
        .withColumn("reached", F.when(exceeds_half_weight, per_line).otherwise(0.0))
        .groupBy("category")
        .agg(
            F.expr("max_by(reached, abs(reached)) AS per_line"),
            F.expr(
                f"double(sum(if(day > -{_LEVEL_DAYS}, revenue, 0))) / {_LEVEL_DAYS}"
                " AS baseline_revenue"
            ),
        )
    )


def forecast_line_counts(history: np.ndarray, days: int) -> np.ndarray:
    """Forecast shop-wide order line counts for the next ``days`` from the full daily history.

    The yearly seasonal factor uses only trading days, so closures aren't mistaken for seasonality.
    """
    years = max(-((_LEVEL_DAYS - len(history)) // _YEAR_DAYS), 1)
    history = np.pad(history, (years * _YEAR_DAYS + _LEVEL_DAYS - len(history), 0))
    before = history[:-_LEVEL_DAYS].reshape(years, -1)[:, :_LEVEL_DAYS]
    after = history[_LEVEL_DAYS:].reshape(years, -1)[:, : max(days, _LEVEL_DAYS)]
    has_sales = before.any(axis=1) & after.any(axis=1)
    seasonal_factor = 1.0
    if has_sales.any():
        mean_before, mean_after = (
            period[has_sales].mean(axis=1, where=period[has_sales] > 0)
            for period in (before, after)
        )
        seasonal_weight = before[has_sales].sum() / (
            before[has_sales].sum() + _PRIOR_LINES
        )
        seasonal_factor = np.exp(
            seasonal_weight
            * np.average(
                np.log(mean_after / mean_before), weights=before[has_sales].sum(axis=1)
            )
        )
    weekday_totals = history.reshape(-1, 7).sum(axis=0) + 1
    return (
        history[-_LEVEL_DAYS:].mean()
        * seasonal_factor
        * np.resize(weekday_totals / weekday_totals.mean(), days)
    )
