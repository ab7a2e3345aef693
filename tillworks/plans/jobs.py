"""Report jobs. Each one reads a data folder and returns its result as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import shift_months
from tillworks.operators.cleaning import COD
from tillworks.operators.grouping import union_all
from tillworks.periods import HALF_YEAR_END, INACTIVE_MONTHS, YEAR_END
from tillworks.plans import (
    activity,
    baskets,
    cohorts,
    customers,
    estimates,
    fulfilment,
    headline,
    identity,
    orders,
    products,
    revenue,
    rfm,
)
from tillworks.schema import CUSTOMERS, ORDERS
from tillworks.session import run_concurrently
from tillworks.sources.data_folder import DataFolder


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return total line revenue per known customer, in descending order."""
    source = DataFolder(spark, folder)
    lifetime_values = customers.compute_lifetime_values(
        source.customers, source.orders, source.order_items
    )
    return lifetime_values.orderBy(F.desc_nulls_first("lifetime_value"), "customer_id")


def lifetime_value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact lifetime value percentiles in steps of five."""
    source = DataFolder(spark, folder)
    lifetime_values = customers.compute_lifetime_values(
        source.customers, source.orders, source.order_items
    )
    return customers.compute_lifetime_value_percentiles(lifetime_values)


def repeat_purchase_rate(
    spark: SparkSession,
    folder: str,
    *,
    order_threshold: int = customers.OCCASIONAL_ORDERS,
) -> DataFrame:
    """Return the percentage of buyers with more than ``order_threshold`` orders."""
    return customers.compute_repeat_rate(
        DataFolder(spark, folder).orders, order_threshold
    )


def purchase_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days between orders for each customer, shortest average first."""
    gaps = customers.compute_purchase_gaps(DataFolder(spark, folder).orders)
    return gaps.orderBy(F.asc_nulls_last("avg_days_between_orders"), "customer_id")


def churned_customer_count(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = YEAR_END,
    months: int = INACTIVE_MONTHS,
) -> DataFrame:
    """Count past buyers with no orders in the last ``months`` months."""
    return customers.count_churned_customers(
        DataFolder(spark, folder).orders, as_of, months
    )


def churn_risk_customers(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = YEAR_END,
    months: int = INACTIVE_MONTHS,
) -> DataFrame:
    """Return a win-back list of customers inactive for ``months`` months, with value and email."""
    source = DataFolder(spark, folder)
    return customers.get_churned_contacts(
        source.customers, source.orders, as_of, months
    )


def customer_spend_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by total spend."""
    return customers.rank_customers_by_spend(DataFolder(spark, folder).orders)


def pareto_top_customers(
    spark: SparkSession, folder: str, *, percent: int = 10
) -> DataFrame:
    """Return the top ``percent`` percent of customers by spend and their share of total revenue."""
    return customers.get_top_spenders(DataFolder(spark, folder).orders, percent)


def spend_by_age_and_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, buyers and spend by ten-year age band and gender."""
    source = DataFolder(spark, folder)
    return customers.compute_spend_by_demographics(source.customers, source.orders)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that match on email, or on name and birth date."""
    return identity.group_linked_accounts(DataFolder(spark, folder).customers)


def customer_rfm(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = YEAR_END,
    tiles: int = rfm.DEFAULT_TILES,
) -> DataFrame:
    """Score each customer from 1 to ``tiles`` on recency, frequency and monetary value (RFM)."""
    source = DataFolder(spark, folder)
    return rfm.compute_scores(source.customers, source.orders, as_of, tiles)


def rfm_segment_summary(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = YEAR_END,
    tiles: int = rfm.DEFAULT_TILES,
) -> DataFrame:
    """Summarize the size and monetary value of each RFM segment."""
    return rfm.summarize_segments(customer_rfm(spark, folder, as_of=as_of, tiles=tiles))


def rfm_migration(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = YEAR_END,
    tiles: int = rfm.DEFAULT_TILES,
) -> DataFrame:
    """Count RFM score transitions over the 12 months up to ``as_of``."""
    source = DataFolder(spark, folder)
    return rfm.compute_score_migration(
        source.customers, source.orders, shift_months(as_of, -12), as_of, tiles
    )


def approx_customer_rfm(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = YEAR_END,
    tiles: int = rfm.DEFAULT_TILES,
) -> DataFrame:
    """Compute RFM scores from approximate quantiles, so equal values get equal scores."""
    source = DataFolder(spark, folder)
    return rfm.compute_approx_scores(source.customers, source.orders, as_of, tiles)


def kpis_with_settings(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = HALF_YEAR_END,
    settings: headline.Settings = headline.ALTERNATIVE_SETTINGS,
    splittable: Sequence[str] = (),
) -> DataFrame:
    """Compute headline KPIs from the raw extracts with both default and custom settings.

    Fields not specified in ``settings`` keep their defaults.
    """
    source = DataFolder(spark, folder, splittable)
    extracts = source.extract(CUSTOMERS.name), source.extract(ORDERS.name)

    def compute_kpi_row(label: str, kpi_settings: headline.Settings) -> DataFrame:
        return headline.compute_kpis(*extracts, as_of, kpi_settings).selectExpr(
            f"'{label}' AS setting", "*"
        )

    tasks = partial(compute_kpi_row, "default", headline.Settings()), partial(
        compute_kpi_row, "custom", settings
    )
    return union_all(run_concurrently(spark, tasks))


def monthly_customer_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, returning and lapsed buyers per month."""
    return activity.compute_customer_flow(DataFolder(spark, folder).orders)


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of 30-day active, 90-day active and lapsed customers."""
    return activity.count_rolling_active_customers(DataFolder(spark, folder).orders)


def time_to_second_order(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize second-order conversion and timing for each month's first-time buyers."""
    return activity.compute_time_to_second_order(DataFolder(spark, folder).orders)


def cohort_first_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each signup cohort that ordered in its signup month."""
    source = DataFolder(spark, folder)
    return cohorts.compute_first_month_retention(source.customers, source.orders)


def cohort_retention_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each signup cohort that ordered in each month."""
    source = DataFolder(spark, folder)
    return cohorts.compute_retention_grid(source.customers, source.orders)


def cohort_cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative revenue by cohort and months since signup, in total and per member."""
    source = DataFolder(spark, folder)
    return cohorts.compute_cumulative_revenue(source.customers, source.orders)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return line revenue by calendar month."""
    source = DataFolder(spark, folder)
    return revenue.compute_monthly_revenue(source.orders, source.order_items).orderBy(
        F.asc_nulls_last("month")
    )


def revenue_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue with its month-over-month change and year-to-date total."""
    source = DataFolder(spark, folder)
    return revenue.compute_revenue_trend(
        revenue.compute_monthly_revenue(source.orders, source.order_items)
    )


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose monthly revenue change into volume, price and started/stopped product effects."""
    source = DataFolder(spark, folder)
    return revenue.compute_change_drivers(source.orders, source.order_items)


def order_value_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average order value per product category, in descending order."""
    source = DataFolder(spark, folder)
    order_values = revenue.compute_order_value_by_category(
        source.orders, source.order_items, source.products
    )
    return order_values.orderBy(
        F.desc_nulls_first("avg_order_value"), F.asc_nulls_last("category")
    )


def order_value_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average order value per country and state."""
    source = DataFolder(spark, folder)
    return revenue.compute_order_value_by_customer_group(
        source.customers, source.orders, source.order_items, "country", "state"
    )


def order_value_by_customer_type(
    spark: SparkSession,
    folder: str,
    *,
    order_threshold: int = customers.OCCASIONAL_ORDERS,
) -> DataFrame:
    """Return the average order value of repeat, occasional and unknown buyers."""
    source = DataFolder(spark, folder)
    return revenue.compute_order_value_by_buyer_type(
        source.orders, source.order_items, order_threshold
    )


def order_amount_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the range, mean, median, mode and dispersion of order amounts."""
    return orders.summarize_amounts(DataFolder(spark, folder).orders)


def cod_probability(
    spark: SparkSession, folder: str, *, method: str = COD
) -> DataFrame:
    """Return the probability that an order is paid by ``method`` (cash on delivery by default)."""
    return orders.compute_payment_probability(
        DataFolder(spark, folder).orders, method
    ).toDF("prob_cod")


def order_fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and lead times of new orders shipped, delivered, cancelled or returned."""
    return fulfilment.compute_stage_durations(DataFolder(spark, folder).order_changes())


def payment_status_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return joint and conditional probabilities of payment method and order status."""
    return orders.compute_payment_status_probabilities(DataFolder(spark, folder).orders)


def monthly_operating_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly operating KPIs: orders, buyers, amounts, and payment and status shares."""
    return orders.compute_operating_kpis(DataFolder(spark, folder).orders)


def top_products(spark: SparkSession, folder: str, *, limit: int = 10) -> DataFrame:
    """Return the products with the highest revenue, with unit and buyer counts."""
    source = DataFolder(spark, folder)
    return products.rank_products_by_revenue(
        source.order_items, source.orders, source.products, limit
    )


def worst_products(spark: SparkSession, folder: str, *, limit: int = 10) -> DataFrame:
    """Return the sold products with the lowest revenue, with unit and buyer counts."""
    source = DataFolder(spark, folder)
    return products.rank_products_by_revenue(
        source.order_items, source.orders, source.products, limit, worst=True
    )


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ABC classes by cumulative revenue: the first 80%, next 15% and last 5%."""
    source = DataFolder(spark, folder)
    return products.assign_abc_classes(
        source.products, source.order_items, source.orders
    )


def product_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize cancellations, returns and net revenue per product."""
    source = DataFolder(spark, folder)
    return products.summarize_returns(source.order_items, source.orders)


def dormant_products(
    spark: SparkSession, folder: str, *, as_of: date = YEAR_END
) -> DataFrame:
    """Return products with no sales in the last three months, including those never sold."""
    source = DataFolder(spark, folder)
    return products.find_dormant_products(
        source.products, source.order_items, source.orders, as_of
    )


def product_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gross margin per product, based on catalogue cost."""
    source = DataFolder(spark, folder)
    return products.margins(source.order_items, source.products)


def category_top_products(
    spark: SparkSession, folder: str, *, limit: int = 3
) -> DataFrame:
    """Return the top products by revenue per category and month."""
    source = DataFolder(spark, folder)
    return products.get_monthly_top_products(
        source.order_items, source.orders, source.products, limit
    )


def product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the ratings of the orders containing each product."""
    source = DataFolder(spark, folder)
    return products.summarize_ratings(source.reviews, source.order_items)


def product_repurchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repurchase rate and average days to repurchase per product."""
    source = DataFolder(spark, folder)
    return products.summarize_repurchases(source.order_items, source.orders)


def products_bought_together(
    spark: SparkSession, folder: str, *, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs frequently bought together, with confidence and lift."""
    return baskets.find_product_associations(
        DataFolder(spark, folder).order_items, min_baskets
    )


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return bundle candidates: frequent itemsets found in at least 0.1% of orders."""
    return baskets.find_product_bundles(DataFolder(spark, folder).order_items)


def approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order amount quantiles, overall and by payment method."""
    return estimates.estimate_amount_quantiles(DataFolder(spark, folder).orders)


def approx_unique_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per category, by month and overall."""
    source = DataFolder(spark, folder)
    return estimates.estimate_unique_buyers(
        source.order_items, source.orders, source.products
    )


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate in a single pass which products appear on at least 0.5% of order lines."""
    return estimates.estimate_best_sellers(DataFolder(spark, folder).order_items)
