"""Evaluate predictions against actuals. Each function returns ``metric`` and ``value`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_probabilities(df: DataFrame, predicted: str, actual: str) -> DataFrame:
    """Compute accuracy and the Brier skill score relative to a constant base-rate prediction."""
    label_expr = f"int({actual})"
    return _aggregate_metrics(
        df,
        accuracy=f"avg(int(round({predicted}) = {label_expr}))",
        brier_skill=f"1 - try_divide(avg(pow({predicted} - {label_expr}, 2)), var_pop({label_expr}))",
    )


def evaluate_amounts(df: DataFrame, predicted: str, actual: str) -> DataFrame:
    """Compute the predicted-to-actual total ratio and weighted absolute percentage error (WAPE)."""
    return _aggregate_metrics(
        df,
        total_ratio=f"try_divide(sum({predicted}), sum({actual}))",
        relative_error=f"try_divide(sum(abs({predicted} - {actual})), sum(abs({actual})))",
    )


def evaluate_recommendations(
    recommendations_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Compute the hit rate: the share of customers with a recommended product in ``holdout_df``."""
    join_keys = ["customer_id", "product_id"]
    purchases_df = holdout_df.selectExpr(*join_keys, "1 AS taken").distinct()
    by_customer = recommendations_df.join(purchases_df, join_keys, "left").groupBy(
        "customer_id"
    )
    return _aggregate_metrics(
        by_customer.agg(F.expr("count(taken) > 0 AS hit")), hit_rate="avg(int(hit))"
    )


def label_as_baseline(metrics_df: DataFrame) -> DataFrame:
    """Prefix each metric name with ``baseline_`` for comparison with a model's metrics."""
    return metrics_df.selectExpr("'baseline_' || metric AS metric", "value")


def _aggregate_metrics(df: DataFrame, **aggregates: str) -> DataFrame:
    metric_exprs = (f"round({expr}, 6) AS {name}" for name, expr in aggregates.items())
    return df.selectExpr(*metric_exprs).unpivot([], list(aggregates), "metric", "value")
