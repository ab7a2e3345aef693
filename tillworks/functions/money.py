"""Exact arithmetic on monetary amounts. Sums use decimals, so they don't depend on row order."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from math import floor, isqrt

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,4)"
CENTS_TYPE = "decimal(38,2)"
RATE_TYPE = "decimal(18,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def line_revenue() -> Column:
    """Return an order line's revenue, or null if its price or quantity is null."""
    return F.expr("unit_price * quantity")


def matched_revenue() -> Column:
    """Return an order line's revenue multiplied by ``matches``, its join match count."""
    return F.expr("unit_price * (quantity * matches)")


def total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null values, or null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    return F.zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)


def round_to_cents(amount: Column | str) -> Column:
    """Round half away from zero to two decimal places."""
    return F.round(amount, 2).cast(CENTS_TYPE)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, result_type: str = CENTS_TYPE
) -> Column:
    """Divide and round half away from zero to two decimal places; return null on division by zero.

    High-precision decimal division already rounds to six places, and double rounding would turn
    0.0049999 into 0.01. Truncating the quotient to thousandths first keeps the result exact.
    """
    scaled = _to_column(numerator).cast(TOTAL_TYPE) * 1000
    divisor = _to_column(denominator).cast(TOTAL_TYPE)
    thousandths = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return F.round(thousandths / 1000, 2).cast(result_type)


def percentage(
    numerator: Column | str, denominator: Column | str, result_type: str = RATE_TYPE
) -> Column:
    """Return ``100 * numerator / denominator``, rounded as in ``rounded_ratio``."""
    return rounded_ratio(_to_column(numerator) * 100, denominator, result_type)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def sqrt_to_cents(value: Fraction) -> Decimal:
    """Return the square root rounded half up to two decimal places, with no intermediate error."""
    half_cents = isqrt(floor(value * 200**2))
    return Decimal(f"{(half_cents + 1) // 2}e-2")
