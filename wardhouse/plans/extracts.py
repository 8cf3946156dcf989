"""Denormalized and pre-aggregated tables for reporting tools that cannot join a star schema."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.dates import month_start
from wardhouse.functions.numbers import money_sum
from wardhouse.model.star import MONTH
from wardhouse.model.table import MONEY_SUM, Layout, Table
from wardhouse.operators.screening import accepted
from wardhouse.plans.dimensions import DIAGNOSIS, PROCEDURE
from wardhouse.plans.facts import validate_encounters
from wardhouse.plans.measures import with_billing
from wardhouse.plans.publishing import open_load
from wardhouse.sources.reader import Source, SourceLike

ENCOUNTER_DETAILS = Table(
    "encounter_details",
    "One flat row per fact, with labels and code lists.",
    layout=Layout(partition_by=MONTH, sort_by=("start_day", "encounter_id")),
)

ENCOUNTER_CUBE = Table(
    "encounter_cube",
    "Encounters, patients and revenue per slice. A null in a slicing column means all.",
)


def export_encounter_details(
    spark: SparkSession, source: SourceLike, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one denormalized row per fact, partitioned by start month.

    Each row includes dimension attributes, code lists and revenue.
    """
    tables, warehouse = open_load(spark, source, warehouse_dir)
    attributes = ("department_name", "specialty_name", "provider_name")
    facts = with_billing(
        accepted(validate_encounters(tables, *attributes)), tables["billing"]
    )
    details = (
        facts.join(_diagnosis_lists(tables), "encounter_id", "left")
        .join(_procedure_lists(tables), "encounter_id", "left")
        .select(
            "encounter_id",
            "patient_id",
            F.to_date("encounter_date").alias("start_day"),
            "encounter_type",
            *attributes,
            F.coalesce("icd10_codes", F.array()).alias("icd10_codes"),
            F.coalesce("cpt_codes", F.array()).alias("cpt_codes"),
            F.col("total_allowed_amount").cast(MONEY_SUM),
            month_start("encounter_date").alias(MONTH),
        )
    )
    return warehouse.publish_table(ENCOUNTER_DETAILS, details).drop(MONTH)


def encounter_cube(
    spark: SparkSession,
    source: SourceLike,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write a cube of encounter metrics over year, specialty, encounter type and age group.

    Each patient has one age group, so distinct patient counts are additive across age groups. Only
    the other three columns need a distinct count per grouping set, halving the largest shuffle.
    """
    tables, warehouse = open_load(spark, source, warehouse_dir)
    facts = accepted(
        validate_encounters(tables, "specialty_name", "age_group", as_of=as_of)
    )
    group_cols = ["year", "specialty_name", "encounter_type"]
    totals = [
        F.sum("total_encounters").alias("total_encounters"),
        money_sum("total_allowed_amount").alias("total_allowed_amount"),
    ]
    per_patient = (
        with_billing(facts, tables["billing"])
        .withColumn("year", F.year("encounter_date").cast("smallint"))
        .withColumn("total_encounters", F.lit(1))
        .groupBy(*group_cols, "age_group", "patient_id")
        .agg(*totals)
    )
    cube_cols = [*group_cols, "age_group"]
    grouping_sets = [
        [*subset, "age_group"]
        for size in range(4)
        for subset in combinations(group_cols, size)
    ]
    cube = (
        per_patient.groupingSets(grouping_sets, *cube_cols)
        .agg(F.count_distinct("patient_id").alias("unique_patients"), *totals)
        .groupingSets([cube_cols, group_cols], *cube_cols)
        .agg(F.sum("unique_patients").alias("unique_patients"), *totals)
        .select(
            *cube_cols, "total_encounters", "unique_patients", "total_allowed_amount"
        )
    )
    return warehouse.publish_table(ENCOUNTER_CUBE, cube)


def _diagnosis_lists(source: Source) -> DataFrame:
    diagnoses = (
        source["encounter_diagnoses"]
        .dropna(subset=["encounter_id", "diagnosis_sequence"])
        .groupBy("encounter_id", "diagnosis_id")
        .agg(F.min("diagnosis_sequence").alias("sequence"))
        .join(DIAGNOSIS.members(source), "diagnosis_id")
    )
    codes = _code_list("icd10_code", "sequence", "diagnosis_id")
    return diagnoses.groupBy("encounter_id").agg(codes.alias("icd10_codes"))


def _procedure_lists(source: Source) -> DataFrame:
    procedures = source["encounter_procedures"].join(
        PROCEDURE.members(source), "procedure_id"
    )
    codes = _code_list("cpt_code", "procedure_id")
    return procedures.groupBy("encounter_id").agg(codes.alias("cpt_codes"))


def _code_list(code_col: str, *order: str) -> Column:
    """Collect codes into an array sorted by the ``order`` columns.

    There is one entry per distinct id, so the array size is bounded by the size of the code table.
    """
    return F.sort_array(F.collect_set(F.struct(*order, code_col))).getField(code_col)
