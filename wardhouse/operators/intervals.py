"""Find follow-up events within a given number of days of a row, without a range join.

Joining stays to all later encounters of the same patient is quadratic for patients with many
encounters. Instead, time is bucketed into periods as long as the follow-up window. A row's window
covers the rest of its own period and the start of the next. So if it contains any event, it
contains the last event of the row's period or the first event of the next. These are ordinary
aggregates, which Spark partially computes before the shuffle, and each input row joins to at most
one aggregated row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import period_number
from wardhouse.operators.joins import lookup

_PERIOD = "_period"

# The two candidate events: each one's period offset from the row, and the aggregate that finds it.
_BOUNDARY_AGGREGATES = {0: "max", 1: "min"}


def with_follow_up(
    df: DataFrame,
    events_df: DataFrame,
    on: str,
    row_time: str,
    event_time: str,
    days: int,
) -> DataFrame:
    """Add the columns of an event with the same key within ``days`` days after each row, or nulls.

    The event is strictly after the row's time and at most ``days`` times 24 hours later; it is not
    necessarily the earliest match. Times may be dates or timestamps. The join key must be the only
    column that ``events_df`` shares with ``df``.
    """
    event_columns = [name for name in events_df.columns if name != on]

    def boundary_agg(name: str, offset: int) -> Column:
        agg = _BOUNDARY_AGGREGATES[offset]
        time_sql = f"if(_ahead = {offset}, {event_time}, null)"
        agg_sql = (
            f"{agg}({time_sql})"
            if name == event_time
            else f"{agg}_by({name}, {time_sql})"
        )
        return F.expr(f"{agg_sql} AS _{agg}_{name}")

    def first_match_sql(name: str) -> str:
        cases = [
            f"WHEN {_follows_within_sql(row_time, f'_{agg}_{event_time}', days)} THEN _{agg}_{name}"
            for agg in _BOUNDARY_AGGREGATES.values()
        ]
        return f"CASE {' '.join(cases)} END AS {name}"

    boundaries_df = (
        events_df.filter(f"{on} IS NOT NULL AND {event_time} IS NOT NULL")
        .withColumn(_PERIOD, period_number(event_time, days))
        .selectExpr("*", "explode(array(0, 1)) AS _ahead")
        .groupBy(on, F.expr(f"{_PERIOD} - _ahead AS {_PERIOD}"))
        .agg(
            *(
                boundary_agg(name, offset)
                for name in event_columns
                for offset in _BOUNDARY_AGGREGATES
            )
        )
    )
    bucketed_df = df.withColumn(_PERIOD, period_number(row_time, days))
    # Force a sort-merge join: boundary rows can outnumber the events, but Spark would estimate
    # their size from the event files.
    joined_df = lookup(bucketed_df, boundaries_df.hint("merge"), [on, _PERIOD], "left")
    return joined_df.selectExpr(*df.columns, *map(first_match_sql, event_columns))


def follows_within(earlier: str, later: str, days: int) -> Column:
    """Check that ``later`` is strictly after ``earlier``, by at most ``days`` times 24 hours."""
    return F.expr(_follows_within_sql(earlier, later, days))


def _follows_within_sql(earlier: str, later: str, days: int) -> str:
    return f"{later} > {earlier} AND {later} <= {earlier} + INTERVAL {days:d} DAYS"
