"""Age and age group expressions for reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.defaults import today
from wardhouse.functions.dates import date_key

# (label, minimum age) for each age group, in ascending order.
AGE_GROUPS = (("0-17", 0), ("18-34", 18), ("35-49", 35), ("50-64", 50), ("65+", 65))


def completed_years(birth_date: Column | str, day: Column | str) -> Column:
    """Return the whole years from ``birth_date`` to ``day``, negative for a future birth date.

    Subtracting yyyyMMdd date keys treats a 29 February birthday as 1 March in non-leap years.
    """
    return ((date_key(day) - date_key(birth_date)) / 10_000).cast("smallint")


def age_group(age_years: Column) -> Column:
    """Return the age group label. Negative ages map to the youngest group; nulls stay null."""
    (youngest_label, _), *older_groups = AGE_GROUPS
    group = F.when(age_years.isNotNull(), youngest_label)
    for label, min_age in older_groups:
        group = F.when(age_years >= min_age, label).otherwise(group)
    return group


def age_columns(day: Column | date | None = None) -> dict[str, Column]:
    """Derive ``age_years`` and ``age_group`` from ``date_of_birth``, as of ``day`` or today."""
    age_years = completed_years("date_of_birth", F.lit(today() if day is None else day))
    return {"age_years": age_years, "age_group": age_group(age_years)}
