"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(start: Column | str, end: Column | str) -> Column:
    """Return the month of ``end`` relative to ``start``: 1 if the same, 2 if next, 0 if previous."""
    return (
        (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start) + 1
    ).cast("bigint")


def days_since(date_col: Column | str, as_of: date) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``; negative if ``date_col`` is later."""
    return F.datediff(F.lit(as_of), date_col).cast("bigint")


def age_in_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Return the age on ``as_of``. In non-leap years, a 29 February birthday falls on 1 March."""
    is_before_birthday = F.month(as_of) * 100 + F.day(as_of) < F.month(
        birth_date
    ) * 100 + F.day(birth_date)
    return F.year(as_of) - F.year(birth_date) - is_before_birthday.cast("int")


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def shift_months(start_date: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the target month."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(
        year, month + 1, min(start_date.day, calendar.monthrange(year, month + 1)[1])
    )


def shift_months_preserving_month_end(start_date: date, months: int) -> date:
    """Add months like ``shift_months``, but map a month-end date to the end of the target month."""
    return shift_months(start_date + timedelta(days=1), months) - timedelta(days=1)
