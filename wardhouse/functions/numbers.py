"""Money and rate expressions. Both use decimals so results do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.model.table import MONEY_SUM


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0.00 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_SUM)


def rate(numerator: str, denominator: str) -> Column:
    """Divide two counts, rounding half up to four decimal places; null if ``denominator`` is 0."""
    return F.expr(
        f"try_divide({numerator}::decimal(19, 0), {denominator}::decimal(19, 0))::decimal(5, 4)"
    )


def share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two numbers as a double, or null if ``denominator`` is 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")
