"""Headline KPIs computed from raw extracts with configurable business rules."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.cells import MISSING_MARKERS
from tillworks.functions.money import sum_or_zero
from tillworks.operators.cleaning import COD, CleaningRules, clean_extract
from tillworks.periods import INACTIVE_MONTHS
from tillworks.plans import rfm
from tillworks.plans.customers import (
    OCCASIONAL_ORDERS,
    count_churned_customers,
    compute_repeat_rate,
)
from tillworks.plans.orders import compute_payment_probability
from tillworks.schema import CUSTOMERS, ORDERS
from tillworks.sources.scratch import materialize


@dataclass(frozen=True)
class Settings(CleaningRules):
    """Cleaning rules and thresholds used to compute the KPIs."""

    repeat_after_orders: int = OCCASIONAL_ORDERS
    churn_months: int = INACTIVE_MONTHS
    payment_method: str = COD
    tiles: int = rfm.DEFAULT_TILES


# Settings for a mostly prepaid shop that sells to Namibia (NA) and has stricter loyalty thresholds.
ALTERNATIVE_SETTINGS = Settings(
    markers={"country": [marker for marker in MISSING_MARKERS if marker != "NA"]},
    shipped_implies_cod=False,
    repeat_after_orders=5,
    churn_months=2,
    payment_method="UPI",
    tiles=10,
)


def compute_kpis(
    customer_extract: DataFrame,
    order_extract: DataFrame,
    as_of: date,
    settings: Settings,
) -> DataFrame:
    """Return one row of KPIs. Best customers are those with the top score on all RFM measures."""
    cleaned_customers = clean_extract(customer_extract, CUSTOMERS, settings)
    customers = materialize(cleaned_customers.select("customer_id", "name", "country"))
    orders = materialize(
        clean_extract(order_extract, ORDERS, settings).select(*ORDERS.columns)
    )
    scores = rfm.compute_scores(customers, orders, as_of, settings.tiles)
    scalar_kpis = {
        "missing_countries": customers.selectExpr("count_if(country IS NULL)"),
        "pct_repeat_buyers": compute_repeat_rate(orders, settings.repeat_after_orders),
        "churned_customers": count_churned_customers(
            orders, as_of, settings.churn_months
        ),
        "payment_probability": compute_payment_probability(
            orders, settings.payment_method
        ),
    }
    return (
        scores.filter(F.least(*rfm.SCORE_MEASURES) == settings.tiles)
        .agg(
            F.expr("count(*) AS best_customers"),
            sum_or_zero("monetary").alias("best_monetary"),
        )
        .select(*(kpi.scalar().alias(name) for name, kpi in scalar_kpis.items()), "*")
    )
