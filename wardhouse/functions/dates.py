"""Date expressions that are independent of the session time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.model.table import TIMESTAMP


def start_of_day(day: date) -> Column:
    """Return the start of ``day``, cast to the source timestamp type for predicate pushdown."""
    return F.lit(day).cast(TIMESTAMP)


def date_key(timestamp_col: Column | str) -> Column:
    """Convert a date or timestamp to a yyyyMMdd integer key."""
    date_col = F.to_date(timestamp_col)
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key_col: str) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return F.expr(
        f"make_date({key_col} div 10000, {key_col} div 100 % 100, {key_col} % 100)"
    )


def month_start(timestamp_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp_col), "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date_col, "yyyy-MM")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def period_number(timestamp_col: str, days: int) -> Column:
    """Return the index of the epoch-aligned period of ``days`` days containing the timestamp."""
    return F.expr(f"int(floor(unix_date(date({timestamp_col})) / {days:d}))")


def calendar_attributes(date_col: str) -> dict[str, Column]:
    """Derive the date dimension columns from ``date_col``."""
    day_of_week = F.weekday(date_col) + 1
    return {
        "date_key": date_key(date_col),
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month_number": F.month(date_col),
        "month_name": F.monthname(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "day_of_week": day_of_week,
        "week_of_year": F.weekofyear(date_col),
        "is_weekend": day_of_week >= 6,
    }
