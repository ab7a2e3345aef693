"""Query dashboard panels with user-selected filters.

Filters are applied to the source tables, and each panel runs a standard report on the result. This
enables predicate pushdown and keeps an unfiltered panel consistent with the corresponding report.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import TOTAL_TYPE
from tillworks.operators.grouping import union_all
from tillworks.operators.skew import skew_join
from tillworks.plans import cohorts, products, revenue, rfm
from tillworks.plans.sales import LINE_COLUMNS
from tillworks.schema import ShopTables
from tillworks.session import run_concurrently
from tillworks.sources.scratch import Materializer, materialize, temporary_steps


@dataclass(frozen=True)
class DashboardFilters:
    """User-selected dashboard filters. Unset dates and empty lists are ignored.

    ``as_of`` is the reference date for recency and does not filter rows.
    """

    as_of: date
    start: date | None = None
    end: date | None = None
    countries: Sequence[str] = ()
    categories: Sequence[str] = ()
    payment_methods: Sequence[str] = ()

    def in_period(self, df: DataFrame, date_column: str) -> DataFrame:
        """Filter to the inclusive date range. Null dates are kept only if neither bound is set."""
        if self.start:
            df = df.filter(F.col(date_column) >= self.start)
        return df.filter(F.col(date_column) <= self.end) if self.end else df

    def narrow(self, shop: ShopTables) -> ShopTables:
        """Filter the shop tables. A category filter keeps orders with at least one matching line."""
        customers = shop.customers
        catalogue = shop.products
        order_items = shop.order_items
        orders = self.in_period(shop.orders, "order_date")
        if self.payment_methods:
            orders = orders.filter(F.col("payment_method").isin(*self.payment_methods))
        base_orders = orders
        if self.countries:
            customers = customers.filter(F.col("country").isin(*self.countries))
            orders = _semi_join(orders, customers, "customer_id", base_orders)
        if self.categories:
            catalogue = catalogue.filter(F.col("category").isin(*self.categories))
            order_items = _semi_join(order_items, catalogue, "product_id", order_items)
            orders = _semi_join(orders, order_items, "order_id", base_orders)
        return ShopTables.of(
            customers=customers,
            products=catalogue,
            orders=orders,
            order_items=order_items,
        )


def _materialize_filtered_shop(
    filtered_shop: ShopTables, all_order_items: DataFrame, materializer: Materializer
) -> ShopTables:
    """Materialize the filtered orders and their matching lines once for reuse across panels."""
    orders = materializer(filtered_shop.orders.drop("payment_method", "order_status"))
    order_items = materializer(
        _semi_join(
            filtered_shop.order_items.select(*LINE_COLUMNS),
            orders,
            "order_id",
            all_order_items,
        )
    )
    return ShopTables.of(
        customers=filtered_shop.customers,
        products=filtered_shop.products,
        orders=orders,
        order_items=order_items,
    )


def _semi_join(
    left: DataFrame, right: DataFrame, join_key: str, left_keys: DataFrame
) -> DataFrame:
    right_keys = right.select(join_key).distinct()
    return skew_join(left, right_keys, join_key, "left_semi", left_keys=left_keys)


def _build_segments_panel(shop: ShopTables, selection: DashboardFilters) -> DataFrame:
    return _unpivot_metrics(
        rfm.summarize_segments(
            rfm.compute_scores(shop.customers, shop.orders, selection.as_of)
        ),
        item="concat('R', r_score, ' F', f_score, ' M', m_score)",
        metrics=["customer_count", "total_monetary"],
    )


def _build_sales_trend_panel(
    shop: ShopTables, selection: DashboardFilters
) -> DataFrame:
    return _unpivot_metrics(
        revenue.compute_revenue_trend(
            revenue.compute_monthly_revenue(shop.orders, shop.order_items)
        ),
        month="month",
        metrics=["total_revenue", "change_pct"],
    )


def _build_top_products_panel(
    shop: ShopTables, selection: DashboardFilters
) -> DataFrame:
    return _unpivot_metrics(
        products.rank_products_by_revenue(shop.order_items, shop.orders, shop.products),
        item="concat_ws(' | ', product_id, product_name, category)",
        metrics=["total_revenue", "total_quantity", "unique_customers"],
    )


def _build_retention_panel(shop: ShopTables, selection: DashboardFilters) -> DataFrame:
    new_customers = selection.in_period(shop.customers, "signup_date")
    return _unpivot_metrics(
        cohorts.compute_retention_grid(new_customers, shop.orders).filter(
            "month_number >= 1"
        ),
        item="date_format(cohort_month, 'yyyy-MM')",
        month="order_month",
        metrics=["active_customers", "retention_rate"],
    )


def _unpivot_metrics(
    report: DataFrame,
    *,
    item: str = "NULL",
    month: str = "NULL",
    metrics: Sequence[str],
) -> DataFrame:
    stack_args = ", ".join(
        f"'{metric}', cast({metric} AS {TOTAL_TYPE})" for metric in metrics
    )
    return report.selectExpr(
        f"string({item}) AS item",
        f"date({month}) AS month",
        f"stack({len(metrics)}, {stack_args}) AS (metric, value)",
    )


PANELS = {
    "segments": _build_segments_panel,
    "sales_trend": _build_sales_trend_panel,
    "top_products": _build_top_products_panel,
    "retention": _build_retention_panel,
}


def query_panels(
    shop: ShopTables, selection: DashboardFilters, panels: Collection[str] = PANELS
) -> DataFrame:
    """Return metrics in long format: ``panel``, ``item``, ``month``, ``metric`` and ``value``.

    ``item`` is a segment, product or signup cohort, or null for metrics over the whole selection.
    Multiple panels share one materialized copy of the filtered data. Single-panel and unfiltered
    queries read the source tables directly.
    """
    filtered_shop = selection.narrow(shop)
    if len(panels) == 1 or selection == DashboardFilters(selection.as_of):
        return _compute_panels(filtered_shop, selection, panels)
    with temporary_steps(shop.spark) as materialize_temp:
        return materialize(
            _compute_panels(
                _materialize_filtered_shop(
                    filtered_shop, shop.order_items, materialize_temp
                ),
                selection,
                panels,
            )
        )


def _compute_panels(
    filtered_shop: ShopTables, selection: DashboardFilters, panels: Collection[str]
) -> DataFrame:
    def compute_panel(panel: str) -> DataFrame:
        return PANELS[panel](filtered_shop, selection).selectExpr(
            f"'{panel}' AS panel", "*"
        )

    return union_all(
        run_concurrently(
            filtered_shop.spark, (partial(compute_panel, panel) for panel in panels)
        )
    )
