"""Mergeable sketches for approximate column statistics."""

from __future__ import annotations

# Log2 of the register count. Gives a standard error of 0.6% in at most 32 kB.
_HLL_PRECISION = 15


def distinct_sketch(column: str) -> str:
    """Return a SQL aggregate that builds a HyperLogLog sketch of the column's non-null values.

    Values are hashed first because Spark's sketch supports few types and skips empty strings.
    """
    return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_HLL_PRECISION})"
