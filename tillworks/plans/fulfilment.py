"""Fulfilment funnel and stage durations for new orders, derived from the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import HOUR_MICROS
from tillworks.operators.cleaning import CANCELLED, DELIVERED, RETURNED, SHIPPED
from tillworks.operators.grouping import count_occurrences, min_row_per_key
from tillworks.operators.ordering import build_sorted_histogram, value_at
from tillworks.operators.skew import skew_join
from tillworks.sources.scratch import materialize

STAGES = (SHIPPED, DELIVERED, CANCELLED, RETURNED)


def compute_stage_durations(changes: DataFrame) -> DataFrame:
    """Compute how many orders reached each stage and the hours they took, by payment method.

    An order's first insert determines its start time and payment method. It reaches a stage at the
    first change to that status at or after its start. The median and 90th percentile are exact.
    """
    inserts = changes.filter("change_type = 'insert'")
    first_inserts = materialize(
        min_row_per_key(
            inserts, "order_id", ["changed_at", "change_id", "payment_method"]
        )
        .withColumnRenamed("changed_at", "started_at")
        .drop("change_id")
    )
    stage_changes = changes.filter(F.col("order_status").isin(*STAGES)).filter(
        "change_type <> 'delete'"
    )
    durations = (
        skew_join(
            stage_changes.select("order_id", "order_status", "changed_at"),
            first_inserts,
            "order_id",
        )
        .filter("changed_at >= started_at")
        .groupBy("order_id", "payment_method", F.col("order_status").alias("stage"))
        .agg(F.expr("min(unix_micros(changed_at) - unix_micros(started_at)) AS micros"))
    )
    # Use a struct as the join key so that null payment methods still match.
    group_key = F.struct("payment_method", "stage").alias("group")
    return (
        count_occurrences(first_inserts.select("payment_method"), "order_count")
        .select(
            "payment_method",
            F.explode(F.lit(list(STAGES))).alias("stage"),
            "order_count",
        )
        .select("*", group_key)
        .join(
            _compute_duration_distributions(durations.select(group_key, "micros")),
            "group",
            "left",
        )
        .fillna({"reached_count": 0})
        .drop("group")
    )


def _compute_duration_distributions(durations: DataFrame) -> DataFrame:
    """Compute duration statistics per group using one distributed sort, in which each group is contiguous."""
    keys_df = durations.select(F.struct("group", "micros").alias("key"))
    histogram = build_sorted_histogram(keys_df, "key").rows.select(
        "key.*", "count", "running_total"
    )
    group_ranges = histogram.groupBy("group").agg(
        F.expr("min(running_total - count) AS first_place"),
        F.expr("sum(count) AS size"),
    )
    return (
        histogram.join(materialize(group_ranges), "group")
        .groupBy("group")
        .agg(
            F.expr("sum(count) AS reached_count"),
            F.expr(
                f"double(sum(cast(micros AS decimal(19,0)) * count)) / sum(count) / {HOUR_MICROS}"
            ).alias("avg_hours"),
            _percentile_hours(50).alias("median_hours"),
            _percentile_hours(90).alias("p90_hours"),
        )
    )


def _percentile_hours(percent: int) -> Column:
    scaled_position = f"{percent} * (size - 1)"
    lower_value = value_at("micros", f"first_place + ({scaled_position}) div 100")
    upper_value = value_at("micros", f"first_place + ({scaled_position} + 99) div 100")
    return (
        lower_value
        + (upper_value - lower_value) * F.expr(f"max({scaled_position} % 100) / 100")
    ) / HOUR_MICROS
