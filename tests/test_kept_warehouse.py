"""Test running different jobs in sequence against the same warehouse."""

from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F
from tests.hospitals import at, on, row, make_small_hospital
from tests.stored import read_surrogate_keys
from wardhouse import Warehouse
from wardhouse.defaults import TODAY_ENV_VAR, start_of_trailing_months, today
from wardhouse.model.star import (
    BRIDGE_DIAGNOSES,
    BRIDGE_PROCEDURES,
    FACT,
    FACT_KEY,
    MONTH,
)
from wardhouse.plans.backfill import backfill_encounter_months
from wardhouse.plans.bridges import load_bridge_diagnoses
from wardhouse.plans.facts import load_fact_encounters
from wardhouse.plans.merges import merge_duplicate_patients
from wardhouse.reports.lookups import look_up_encounters, lookup_by_keys
from wardhouse.reports.star import star_monthly_revenue
from wardhouse.streaming.loads import stream_load_encounters


@pytest.fixture
def hospital():
    return make_small_hospital()


def make_encounter(encounter_id: int, patient_id: int = 1, **overrides) -> dict:
    return row(
        "encounters",
        encounter_id,
        patient_id,
        1,
        "ER",
        at("02-15"),
        None,
        1,
        **overrides,
    )


def fact_ids(warehouse: Warehouse) -> set[int]:
    return set(read_surrogate_keys(warehouse.current(), FACT))


def test_today_uses_system_date_unless_env_var_is_set(monkeypatch):
    assert [start_of_trailing_months(months) for months in (1, 3)] == [
        date(2026, 2, 1),
        date(2025, 12, 1),
    ]
    monkeypatch.delenv(TODAY_ENV_VAR)
    assert date.today() <= today() <= date.today()


@pytest.mark.parametrize(
    ("table", "column"),
    [
        (FACT, "encounter_id"),
        (BRIDGE_DIAGNOSES, FACT_KEY),
        (BRIDGE_PROCEDURES, FACT_KEY),
    ],
)
def test_lookup_pushes_down_predicate_on_bloom_filter_column(
    spark, warehouse, configure, table, column
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    df = spark.range(100).toDF(column).withColumn(MONTH, F.lit(on("01-01")))
    files = warehouse.publish_table(table, df).inputFiles()
    matched_df = lookup_by_keys(
        warehouse.current(), table, spark.range(2, 5).toDF(column)
    )
    assert f"PushedFilters: [In({column}" in matched_df._jdf.queryExecution().toString()
    assert matched_df.count() == 3
    sql = "SELECT bloom_filter_offset FROM parquet_metadata(?) WHERE path_in_schema = ?"
    assert all(offset for (offset,) in duckdb.execute(sql, [files, column]).fetchall())
