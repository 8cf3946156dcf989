"""Tests for reading, staging and generating source tables."""

from datetime import date, timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.comparing import query, collect_sorted_rows
from tests.hospitals import row, make_small_hospital, write_source
from tests.stored import read_column_by_key
from wardhouse import open_source
from wardhouse.plans.publishing import IntegrityError
from wardhouse.plans.staging import stage_source_tables
from wardhouse.quality.checks import check_foreign_keys, check_required_columns
from wardhouse.sources.reader import SchemaError, open_database
from wardhouse.sources.scratch import shared_folder
from wardhouse.sources.synthetic import (
    generate_source,
    generate_text_columns,
    synthetic_source,
)


def test_numeric_types_are_widened_and_extra_columns_dropped(spark):
    df = spark.sql(
        "SELECT 'C' AS specialty_code, 1 AS SPECIALTY_ID, 'c' AS specialty_name, 2"
    )
    df.createOrReplaceGlobalTempView("specialties")
    assert open_database(spark, "global_temp")["specialties"].dtypes == [
        ("specialty_id", "bigint"),
        ("specialty_name", "string"),
        ("specialty_code", "string"),
    ]


def test_missing_column_or_wrong_type_raises_schema_error(spark, small_source):
    billing_df = open_source(spark, small_source)["billing"]
    with pytest.raises(SchemaError, match="no column claim_date"):
        open_source(spark, {"billing": billing_df.drop("claim_date")})["billing"]
    with pytest.raises(SchemaError, match="claim_amount is double"):
        open_source(
            spark, {"billing": billing_df.withColumn("claim_amount", F.lit(1.0))}
        )["billing"]


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_shared_folder_requires_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_staging_cascades_rejections_and_is_idempotent(spark, warehouse, tmp_path):
    hospital = make_small_hospital()
    hospital["patients"][1]["mrn"] = "M1"
    source = write_source(tmp_path, hospital)
    first_result = collect_sorted_rows(
        stage_source_tables(spark, source, warehouse.root)
    )
    assert (
        collect_sorted_rows(stage_source_tables(spark, source, warehouse.root))
        == first_result
    )
    staged = warehouse.current()
    assert read_column_by_key(staged, "rejected_patients", "patient_id", "reasons") == {
        2: ["repeated mrn"]
    }
    assert read_column_by_key(staged, "rejected_billing", "billing_id", "reasons") == {
        3: ["dangling encounter_id"],
        4: ["dangling encounter_id"],
    }
    assert (
        check_foreign_keys(spark, warehouse.root)
        .filter("violation_count > 0")
        .isEmpty()
    )


@pytest.mark.parametrize("bad_id", [None, 1])
def test_staging_fails_on_null_or_duplicate_id(spark, warehouse, tmp_path, bad_id):
    hospital = make_small_hospital()
    hospital["billing"].append(row("billing", bad_id))
    with pytest.raises(IntegrityError, match="billing"):
        stage_source_tables(spark, write_source(tmp_path, hospital), warehouse.root)
    assert not warehouse.current()


def test_generated_tables_satisfy_constraints_and_value_ranges(spark, tmp_path):
    source_dir = str(tmp_path / "generated")
    counts_df = generate_source(spark, source_dir, rows=10_000)
    assert {count for _, count in counts_df.collect()} == {0, 10_000}
    for check in (check_foreign_keys, check_required_columns):
        assert check(spark, source_dir).filter("violation_count > 0").isEmpty()
    stats_by_type = query(
        source_dir,
        "SELECT count(*), min(stay), max(stay) "
        "FROM (SELECT encounter_type, discharge_date - encounter_date AS stay FROM encounters) "
        "GROUP BY encounter_type ORDER BY encounter_type",
    )
    for (count, min_stay, max_stay), (percent, max_hours) in zip(
        stats_by_type, [(25, 12), (50, 240), (25, 6)]
    ):
        assert count == pytest.approx(percent * 100, abs=200)
        assert timedelta(0) <= min_stay < timedelta(hours=max_hours * 0.9) < max_stay
        assert max_stay <= timedelta(hours=max_hours)
    ((min_amount, max_amount, min_date, max_date),) = query(
        source_dir,
        "SELECT min(claim_amount), max(claim_amount), min(claim_date), max(claim_date) "
        "FROM billing",
    )
    assert 50 <= min_amount < max_amount <= 10_050
    assert date(2023, 1, 1) <= min_date < max_date <= date(2024, 12, 31)


def test_generated_rows_depend_only_on_seed(spark, configure):
    encounters = collect_sorted_rows(synthetic_source(spark, 50, seed=3)["encounters"])
    configure("spark.sql.leafNodeDefaultParallelism", "3")
    assert (
        collect_sorted_rows(synthetic_source(spark, 50, seed=3)["encounters"])
        == encounters
    )
    assert (
        collect_sorted_rows(synthetic_source(spark, 50, seed=4)["encounters"])
        != encounters
    )


def test_generated_codes_are_zero_padded_without_truncation(spark):
    ids_df = spark.createDataFrame([(7,), (10_000,), (100_000,)], "id long")
    codes_df = ids_df.withColumns(generate_text_columns("diagnosis_codes"))
    assert collect_sorted_rows(codes_df, "icd10_code") == [
        ("D00007",),
        ("D10000",),
        ("D100000",),
    ]
