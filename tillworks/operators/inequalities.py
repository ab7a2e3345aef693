"""Count the pairs that an inequality join would match, without generating them.

Two numbers are ordered by the most significant digit at which they differ. Each pair is therefore
counted at exactly one digit position, within the group of values sharing the prefix before it. Each
group has at most one row per digit value, regardless of key skew on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DIGIT_BITS = 16


def count_ascending_pairs(lower: DataFrame, upper: DataFrame, key: str) -> DataFrame:
    """Count the row ``pairs`` per join key where ``lower.value < upper.value``.

    Both DataFrames must have the key, a bigint ``value`` and a bigint ``weight`` (the number of
    rows each row represents). Rows containing nulls are ignored.
    """
    combined = lower.selectExpr(key, "value", "weight AS lower", "0L AS upper").union(
        upper.selectExpr(key, "value", "0L", "weight")
    )
    digit_weights = (
        combined.dropna()
        .withColumn("shift", F.explode(F.lit(list(range(0, 64, _DIGIT_BITS)))))
        .groupBy(key, "shift", F.expr("shiftright(value, shift) AS digits"))
        .agg(F.sum("lower").alias("lower"), F.sum("upper").alias("upper"))
    )
    # The most significant digit carries the sign and has no prefix.
    prefix = F.expr(
        f"if(shift + {_DIGIT_BITS} < 64, shiftright(digits, {_DIGIT_BITS}), 0)"
    )
    prefix_window = Window.partitionBy(key, "shift", prefix).orderBy("digits")
    preceding_weight = F.sum("lower").over(prefix_window) - F.col("lower")
    pair_counts = digit_weights.select(
        key, (F.col("upper") * preceding_weight).alias("pairs")
    )
    return pair_counts.groupBy(key).agg(F.sum("pairs").alias("pairs"))
