from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardhouse.functions.ages import age_columns
from wardhouse.functions.dates import calendar_attributes, date_from_key, period_number
from wardhouse.functions.numbers import rate


def evaluate(spark, columns, **values):
    input_df = spark.range(1).withColumns(
        {name: F.lit(value) for name, value in values.items()}
    )
    return tuple(input_df.select(*columns).first())


@pytest.mark.parametrize(
    ("born", "day", "expected"),
    [
        ("2008-02-29", "2026-02-28", (17, "0-17")),
        ("2008-02-29", "2026-03-01", (18, "18-34")),
        ("2008-02-29", "2028-02-29", (20, "18-34")),
        ("1991-02-28", "2026-02-28", (35, "35-49")),
        ("1976-03-01", "2026-02-28", (49, "35-49")),
        ("1961-03-01", "2026-02-28", (64, "50-64")),
        ("1961-02-28", "2026-02-28", (65, "65+")),
        ("2027-02-27", "2026-02-28", (0, "0-17")),
        ("2028-02-29", "2026-02-28", (-2, "0-17")),
        (None, "2026-02-28", (None, None)),
    ],
)
def test_computes_age_and_age_group(spark, born, day, expected):
    columns = age_columns(date.fromisoformat(day)).values()
    assert (
        evaluate(spark, columns, date_of_birth=born and date.fromisoformat(born))
        == expected
    )


@pytest.mark.parametrize(
    ("day", "expected"),
    [
        (date(2023, 1, 1), (20230101, 2023, 1, 1, "Jan", 1, 7, 52, True)),
        (date(2024, 12, 30), (20241230, 2024, 4, 12, "Dec", 30, 1, 1, False)),
    ],
)
def test_calendar_attributes_use_iso_week_and_calendar_year(spark, day, expected):
    assert evaluate(spark, calendar_attributes("day").values(), day=day) == expected
    assert evaluate(spark, [date_from_key("key")], key=expected[0]) == (day,)


def test_period_number_rounds_down_before_epoch(spark):
    assert evaluate(spark, [period_number("day", 30)], day=date(1969, 12, 31)) == (-1,)


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (1, 32, Decimal("0.0313")),
        (2, 3, Decimal("0.6667")),
        (10**17, 10**17, 1),
        (0, 0, None),
    ],
)
def test_rate_rounds_half_up(spark, part, whole, expected):
    assert evaluate(spark, [rate("part", "whole")], part=part, whole=whole) == (
        expected,
    )
