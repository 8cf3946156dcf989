"""Default reporting parameters for jobs."""

import os
from datetime import date

# An encounter within this many days after a discharge counts as a readmission.
READMISSION_DAYS = 30

# Row limit for the "most common pairs" reports.
TOP_PAIRS = 20

# Lookback windows in calendar months, including the current month: the reporting period, the
# model scoring period (excluded from training), and recent patient changes (older are backlog).
PERIOD_MONTHS = 3
SCORED_MONTHS = 6
RECENT_CHANGE_MONTHS = 8

TODAY_ENV_VAR = "WARDHOUSE_TODAY"


def today() -> date:
    """Return the current date, or the ``WARDHOUSE_TODAY`` override for reproducible runs."""
    override = os.environ.get(TODAY_ENV_VAR)
    return date.fromisoformat(override) if override else date.today()


def start_of_trailing_months(months: int, end_date: date | None = None) -> date:
    """Return the first day of a trailing window of ``months`` calendar months.

    The window ends with the month of ``end_date``, which defaults to today.
    """
    as_of_date = end_date or today()
    year, month = divmod(as_of_date.year * 12 + as_of_date.month - months, 12)
    return date(year, month + 1, 1)
