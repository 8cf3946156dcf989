"""The date dimension.

The date range is never padded: the readmission cohort uses the last calendar date as the end of
the observation period, so extra dates would include stays with an incomplete 30-day follow-up.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.dates import calendar_attributes
from wardhouse.model.star import DIM_DATE
from wardhouse.operators.frames import union_all
from wardhouse.plans.measures import ALL_CHILDREN
from wardhouse.plans.publishing import checked_draft, open_load
from wardhouse.sources.reader import Source, SourceLike, open_source
from wardhouse.sources.warehouse import Draft

# Event date columns that the date dimension must cover, by source table.
EVENT_COLUMNS = {
    "encounters": ("encounter_date", "discharge_date"),
    "billing": ("claim_date",),
    "encounter_procedures": ("procedure_date",),
}


def event_days(source: Source, children: Collection[str] = ALL_CHILDREN) -> DataFrame:
    """Unpivot event dates in encounters and ``children`` to ``(column_name, calendar_date)``."""

    def unpivot_dates(table: str, columns: tuple[str, ...]) -> DataFrame:
        stack_args = ", ".join(f"'{name}', date({name})" for name in columns)
        stack_expr = (
            f"stack({len(columns)}, {stack_args}) AS (column_name, calendar_date)"
        )
        return source[table].selectExpr(stack_expr)

    event_tables = [name for name in EVENT_COLUMNS if name in ("encounters", *children)]
    return union_all(unpivot_dates(name, EVENT_COLUMNS[name]) for name in event_tables)


def date_bounds(dates: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` of ``calendar_date``, overall or per group."""
    return dates.groupBy(*group_cols).agg(
        F.min("calendar_date").alias("first_day"),
        F.max("calendar_date").alias("last_day"),
    )


def calendar_rows(bounds: DataFrame) -> DataFrame:
    """Generate one dimension row per date in the inclusive range from :func:`date_bounds`."""
    dates = bounds.select(
        F.explode(F.sequence("first_day", "last_day")).alias("calendar_date")
    )
    return dates.withColumns(calendar_attributes("calendar_date"))


def extend_calendar(
    draft: Draft, source: Source, children: Collection[str] = ALL_CHILDREN
) -> None:
    """Extend the date dimension to cover the source's event dates, keeping it contiguous."""
    dates = union_all(
        [event_days(source, children), draft.read(DIM_DATE).select("calendar_date")]
    )
    draft.insert_absent(DIM_DATE, calendar_rows(date_bounds(dates)))


def event_date_bounds(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each event column's date range, to show which ones determine the calendar bounds.

    A single future-dated claim extends the calendar, which changes the star's readmission cohort.
    """
    return date_bounds(event_days(open_source(spark, source)).dropna(), "column_name")


def load_dim_date(
    spark: SparkSession, source: SourceLike, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the date dimension from the earliest to the latest event date and return it."""
    tables, warehouse = open_load(spark, source, warehouse_dir)
    with checked_draft(warehouse) as draft:
        extend_calendar(draft, tables)
    return draft[DIM_DATE.name]
