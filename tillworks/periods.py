"""Default reporting dates for runs that don't specify their own.

Jobs never read the system clock, so reruns are reproducible.
"""

from datetime import date

from tillworks.functions.dates import shift_months

# End dates of the last closed fiscal year and of the additional half year covered by the extracts.
YEAR_END = date(2024, 12, 31)
HALF_YEAR_END = date(2025, 6, 30)

# Data retention cutoff: customers whose latest order is before this date are no longer kept.
RETENTION_START = date(2023, 1, 1)

# After this many months without a sale, a customer has churned and a product is dormant.
INACTIVE_MONTHS = 3


def get_activity_cutoff(as_of: date, inactive_months: int = INACTIVE_MONTHS) -> date:
    """Return the earliest date on which a sale still counts as recent."""
    return shift_months(as_of, -inactive_months)
