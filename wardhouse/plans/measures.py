"""Encounter-level measures. Child tables are aggregated before joining to avoid fan-out.

Each load specifies which child tables to compute measures from. The fact table omits the columns
of the others, so a measure that was never computed is not reported as zero.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.numbers import money_sum
from wardhouse.model.star import FACT
from wardhouse.model.table import Table
from wardhouse.sources.reader import Source
from wardhouse.sources.warehouse import Draft, Snapshot

BILLING_MEASURES = ("total_claim_amount", "total_allowed_amount", "has_billing")

# Fact table columns derived from each child table.
MEASURES_BY_TABLE = {
    "encounter_diagnoses": ("diagnosis_count",),
    "encounter_procedures": ("procedure_count",),
    "billing": BILLING_MEASURES,
}

ALL_CHILDREN = tuple(MEASURES_BY_TABLE)

MEASURES = (
    "diagnosis_count",
    "procedure_count",
    "total_claim_amount",
    "total_allowed_amount",
    "length_of_stay_days",
    "has_billing",
)


def link_counts(links: DataFrame, count_col: str) -> DataFrame:
    """Count link rows per encounter, including duplicate and invalid rows."""
    return links.groupBy("encounter_id").agg(F.count("*").alias(count_col))


def billing_totals(billing: DataFrame) -> DataFrame:
    """Aggregate claim counts and amounts per encounter, regardless of claim status or sign."""
    return (
        billing.filter(F.isnotnull("encounter_id"))
        .groupBy("encounter_id")
        .agg(
            F.count("*").alias("claim_count"),
            money_sum("claim_amount").alias("total_claim_amount"),
            money_sum("allowed_amount").alias("total_allowed_amount"),
            F.max("claim_date").alias("last_claim_date"),
        )
    )


def with_link_count(
    encounters: DataFrame, links: DataFrame, count_col: str
) -> DataFrame:
    """Add :func:`link_counts`, defaulting to 0 for encounters without links."""
    return encounters.join(
        link_counts(links, count_col), "encounter_id", "left"
    ).fillna(0, [count_col])


def with_billing(encounters: DataFrame, billing: DataFrame) -> DataFrame:
    """Add ``claim_count`` and the billing measures (0 or false for encounters without claims)."""
    return (
        encounters.join(
            billing_totals(billing).drop("last_claim_date"), "encounter_id", "left"
        )
        .fillna(0, ["claim_count", "total_claim_amount", "total_allowed_amount"])
        .withColumn("has_billing", F.col("claim_count") > 0)
    )


def with_measures(
    encounters: DataFrame, source: Source, child_tables: Collection[str]
) -> DataFrame:
    """Add the measures from ``child_tables`` without reading any other child table."""
    for name in child_tables:
        if name == "billing":
            encounters = with_billing(encounters, source[name]).drop("claim_count")
        else:
            encounters = with_link_count(
                encounters, source[name], *MEASURES_BY_TABLE[name]
            )
    return encounters


def fact_table(child_tables: Collection[str]) -> Table:
    """Return the fact table definition, omitting measures from child tables that are not listed."""
    excluded_cols = [
        c
        for name in ALL_CHILDREN
        if name not in child_tables
        for c in MEASURES_BY_TABLE[name]
    ]
    return replace(
        FACT,
        fields=tuple(field for field in FACT.fields if field.name not in excluded_cols),
    )


def get_measured_tables(star: Snapshot) -> tuple[str, ...]:
    """Return the child tables with measures in the stored fact table (empty until it is loaded)."""
    columns = star.columns(FACT.name)
    return tuple(
        name for name, measures in MEASURES_BY_TABLE.items() if measures[0] in columns
    )


def stored_fact_table(star: Snapshot) -> Table:
    """Return the fact table definition with the measures stored in this warehouse."""
    return fact_table(get_measured_tables(star))


def add_measures(
    draft: Draft, source: Source, child_tables: Collection[str] = ALL_CHILDREN
) -> None:
    """Backfill missing measures in the stored fact table, preserving its rows and keys."""
    existing = get_measured_tables(draft)
    missing = [name for name in child_tables if name not in existing]
    if missing and FACT.name in draft:
        facts = with_measures(draft[FACT.name], source, missing)
        draft.replace(fact_table([*existing, *missing]), facts)
