"""Predict each customer's churn probability and spend in the months after a cutoff.

Both models train on features from one horizon before the cutoff, with labels from the period
between that date and the cutoff. They are generalized linear models, which need few passes.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import shift_months_preserving_month_end
from tillworks.functions.money import sum_or_zero
from tillworks.session import cached
from tillworks.sources.scratch import materialize

_FEATURES = (
    "log1p(days_idle / 30)",
    "log1p(days_known / 30)",
    "ln(past_orders)",
    "log1p(orders_last_quarter)",
    "log1p(orders_last_year)",
    "log1p(days_idle * past_orders / (days_known - days_idle + 30))",
)

# Smoothing prior: at this many orders, a customer's mean order value and the global mean have
# equal weight.
_PRIOR_ORDERS = 50


def churn_probabilities(orders: DataFrame, cutoff: date, months: int = 3) -> DataFrame:
    """Predict the probability of no order within ``months`` for each customer as of the cutoff."""
    train_df, scoring_df = build_feature_snapshots(orders, cutoff, months)
    # Without usable training data, assume orders continue at the customer's historical rate.
    fallback_expr = f"exp(-{_historical_rate_expr(months)})"
    return _fit_predict(
        train_df, scoring_df, "future_orders = 0", "binomial", fallback_expr
    ).selectExpr(
        "customer_id",
        "future_orders = 0 AS churned",
        "round(prediction, 6) AS churn_probability",
    )


def expected_spend(
    orders: DataFrame, cutoff: date, months: int = 6, *, max_growth: float = 100.0
) -> DataFrame:
    """Predict spend over the next ``months`` for each customer as of the cutoff.

    Spend is the expected order count times the smoothed order value. Modeling counts rather than
    amounts keeps a mistyped amount from distorting the fit. A log-linear fit on a few customers can
    extrapolate without bound, so predicted counts are capped at ``max_growth`` times past orders.
    """
    train_df, scoring_df = build_feature_snapshots(orders, cutoff, months)
    global_mean = scoring_df.selectExpr(
        "double(sum(past_spend)) / sum(past_orders)"
    ).scalar()
    order_value_expr = (
        f"(past_spend + {_PRIOR_ORDERS} * shop_mean) / (past_orders + {_PRIOR_ORDERS})"
    )
    expected_orders_expr = f"least(prediction, {max_growth} * past_orders)"
    return (
        _fit_predict(
            train_df,
            scoring_df,
            "future_orders",
            "poisson",
            _historical_rate_expr(months),
        )
        .withColumn("shop_mean", global_mean)
        .selectExpr(
            "customer_id",
            "past_spend",
            "future_spend AS actual_spend",
            f"round({expected_orders_expr} * greatest({order_value_expr}, 0), 4) AS predicted_spend",
        )
    )


def build_feature_snapshots(
    orders: DataFrame, cutoff: date, months: int
) -> tuple[DataFrame, DataFrame]:
    """Build customer features as of ``months`` before the cutoff and as of the cutoff, in one pass.

    Each snapshot has features up to its date, plus ``future_orders`` and ``future_spend`` over the
    following ``months``.
    """
    train_cutoff = shift_months_preserving_month_end(cutoff, -months)
    horizon_end = shift_months_preserving_month_end(cutoff, months)
    periods_expr = f"stack(2, DATE'{train_cutoff}', DATE'{cutoff}', DATE'{cutoff}', DATE'{horizon_end}')"
    snapshots_df = materialize(
        orders.filter("customer_id IS NOT NULL")
        .selectExpr(
            "customer_id",
            "order_date",
            "order_amount",
            f"{periods_expr} AS (as_of, until)",
        )
        .filter("order_date <= until")
        .withColumn("age", F.datediff("as_of", "order_date"))
        .groupBy("customer_id", "as_of")
        .agg(
            F.expr("count_if(age >= 0) AS past_orders"),
            F.expr("count_if(age >= 0 AND age < 90) AS orders_last_quarter"),
            F.expr("count_if(age >= 0 AND age < 365) AS orders_last_year"),
            F.expr("min(if(age >= 0, age, NULL)) AS days_idle"),
            F.expr("max(age) AS days_known"),
            sum_or_zero(F.expr("if(age >= 0, order_amount, NULL)")).alias("past_spend"),
            F.expr("count_if(age < 0) AS future_orders"),
            sum_or_zero(F.expr("if(age < 0, order_amount, NULL)")).alias(
                "future_spend"
            ),
        )
        .filter("past_orders > 0")
    )
    return snapshots_df.filter(F.col("as_of") == train_cutoff), snapshots_df.filter(
        F.col("as_of") == cutoff
    )


def _fit_predict(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_expr: str,
    family: str,
    fallback_expr: str,
) -> DataFrame:
    """Fit a GLM and add ``prediction`` to ``scoring_df``; use the fallback if labels don't vary."""
    features = array_to_vector(F.expr(f"array({', '.join(_FEATURES)})")).alias(
        "features"
    )
    with cached(
        train_df.select(features, F.expr(f"double({label_expr}) AS label"))
    ) as labeled_df:
        (labels_vary,) = labeled_df.selectExpr("min(label) < max(label)").first()
        if not labels_vary:
            return scoring_df.selectExpr("*", f"{fallback_expr} AS prediction")
        model = GeneralizedLinearRegression(family=family, regParam=1e-3, tol=1e-3).fit(
            labeled_df
        )
    return model.transform(scoring_df.select("*", features))


def _historical_rate_expr(months: int) -> str:
    horizon_days = 30 * months
    return f"(past_orders * {horizon_days} / (days_known + {horizon_days}))"
