"""Validate the source against its declared constraints before loading.

Each check reports every rule, including those that pass, so missing output cannot be mistaken for
success.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.model.source import BASE_TABLES, BILLING, SOURCE_TABLES
from wardhouse.model.table import MONEY, Table
from wardhouse.operators.constraints import (
    Limit,
    UniqueKey,
    count_limit_violations,
    count_nulls,
    count_orphans,
    count_repeats,
)
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import lookup
from wardhouse.sources.reader import SourceLike, open_source

# Non-primary keys that reports and bridge tables assume are unique.
SECONDARY_KEYS = (
    UniqueKey("patients", ("mrn",)),
    UniqueKey("diagnosis_codes", ("icd10_code",)),
    UniqueKey("procedure_codes", ("cpt_code",)),
    UniqueKey("encounter_diagnoses", ("encounter_id", "diagnosis_id")),
    UniqueKey("encounter_procedures", ("encounter_id", "procedure_id")),
)

MAX_MONEY_TOTAL = Decimal(10**MONEY.precision - 1).scaleb(-MONEY.scale)


def check_unique_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count duplicate ids, MRNs, codes and links."""
    natural_keys = [
        UniqueKey(table.name, table.natural_key) for table in SOURCE_TABLES.values()
    ]
    return count_repeats(open_source(spark, source), [*natural_keys, *SECONDARY_KEYS])


def check_required_columns(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count nulls and blank strings in the columns that the warehouse requires.

    Billing is skipped because the warehouse requires none of its columns.
    """
    tables = open_source(spark, source)
    return union_all(
        count_nulls(table.name, tables[table.name], table.required_columns)
        for table in BASE_TABLES
        if table != BILLING
    )


def check_foreign_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count rows that reference a missing parent. Violations do not cascade to child rows."""
    tables = open_source(spark, source)
    children = {
        table.name: tables[table.name] for table in BASE_TABLES if table.foreign_keys
    }
    return count_orphans(children, tables, SOURCE_TABLES)


def check_value_limits(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count strings, numbers and per-encounter totals outside warehouse length or range limits."""
    tables = open_source(spark, source)
    amount_cols = ("claim_amount", "allowed_amount")
    totals = (
        tables["billing"]
        .filter(F.isnotnull("encounter_id"))
        .groupBy("encounter_id")
        .agg(*(F.sum(name).alias(name) for name in amount_cols))
    )
    total_limits = [
        Limit(name, name, -MAX_MONEY_TOTAL, MAX_MONEY_TOTAL) for name in amount_cols
    ]
    column_violations = [
        count_limit_violations(name, tables[name], limits)
        for name, table in SOURCE_TABLES.items()
        if (limits := _declared_limits(table))
    ]
    return union_all(
        [*column_violations, count_limit_violations("billing", totals, total_limits)]
    )


def check_event_chronology(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return encounters, procedures and claims whose dates are out of chronological order."""
    tables = open_source(spark, source)
    encounters = (
        tables["encounters"]
        .drop("arrived_at")
        .withColumns(
            {
                "start_day": F.to_date("encounter_date"),
                "discharge_day": F.to_date("discharge_date"),
            }
        )
    )
    return union_all(
        [
            _find_chronology_violations(
                lookup(encounters, tables["patients"], "patient_id", "left"),
                "encounter_id",
                discharge_before_start=("encounter_date", "discharge_date"),
                start_before_birth=("date_of_birth", "start_day"),
            ),
            _find_chronology_violations(
                lookup(tables["encounter_procedures"], encounters, "encounter_id"),
                "encounter_procedure_id",
                procedure_before_start=("start_day", "procedure_date"),
                procedure_after_discharge=("procedure_date", "discharge_day"),
            ),
            _find_chronology_violations(
                lookup(tables["billing"], encounters, "encounter_id"),
                "billing_id",
                claim_before_start=("start_day", "claim_date"),
            ),
        ]
    )


def _declared_limits(table: Table) -> list[Limit]:
    limits = []
    for field in table.fields:
        if field.max_length:
            limits.append(
                Limit(field.name, f"length({field.name})", 0, field.max_length)
            )
        if field.between:
            limits.append(Limit(field.name, field.name, *field.between))
    return limits


def _find_chronology_violations(
    df: DataFrame, id_col: str, **rules: tuple[str, str]
) -> DataFrame:
    """Return one row per violation, where a rule's first date column is later than its second."""
    rule_results = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.datediff(start_col, end_col).alias("days_off"),
            (F.col(start_col) > F.col(end_col)).alias("broken"),
        )
        for rule, (start_col, end_col) in rules.items()
    ]
    return (
        df.select(
            F.col(id_col).alias("row_id"),
            "encounter_id",
            F.inline(F.array(*rule_results)),
        )
        .filter("broken")
        .select("rule", "row_id", "encounter_id", "days_off")
    )
