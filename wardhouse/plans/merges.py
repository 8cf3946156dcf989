"""Merge duplicate patient registrations so that each person's facts share one patient key."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.model.star import DIM_PATIENT, FACT, FACT_KEY, MONTH
from wardhouse.operators.graphs import connected_components
from wardhouse.operators.joins import semi_join, lookup
from wardhouse.plans.dimensions import insert_members, patient_dimension
from wardhouse.plans.facts import load_facts, with_source_ids
from wardhouse.plans.measures import stored_fact_table
from wardhouse.plans.persons import (
    MERGED_PATIENTS,
    matching_registrations,
    survivor_keys,
    with_surviving_patients,
)
from wardhouse.plans.publishing import IntegrityError, checked_draft, open_load
from wardhouse.sources.reader import Source, SourceLike
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Snapshot


def merge_duplicate_patients(
    spark: SparkSession,
    source: SourceLike,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Merge duplicate patients and return every fact with its original and surviving patient ids.

    Matching is transitive, and the complete registration with the lowest id survives. Only a
    fact's patient key changes. Merges are persisted and apply to all later loads, including full
    reloads, but never turn a rejected encounter into a fact. An empty warehouse is first loaded
    from the source.
    """
    tables, warehouse = open_load(spark, source, warehouse_dir)
    with checked_draft(warehouse) as draft:
        if FACT.name in draft:
            insert_members(draft, tables, patient_dimension(as_of))
        else:
            load_facts(draft, tables, as_of)
        draft.replace(MERGED_PATIENTS, _build_merge_mapping(draft, tables))
        _reassign_facts(draft)
    return facts_with_original_and_surviving_patients(draft, tables)


def facts_with_original_and_surviving_patients(
    star: Snapshot, source: Source
) -> DataFrame:
    """Return each fact with its source patient id and the id that its patient key resolves to."""
    source_patients = source["encounters"].selectExpr(
        "encounter_id", "patient_id AS source_patient_id"
    )
    return (
        with_source_ids(star[FACT.name], star, DIM_PATIENT)
        .join(source_patients, "encounter_id", "left")
        .select("encounter_id", "source_patient_id", "patient_id", FACT_KEY)
    )


def _build_merge_mapping(star: Snapshot, source: Source) -> DataFrame:
    """Map each duplicate ``patient_id`` to its ``survivor_id``.

    Previous merges count as matches because reassigned facts cannot be separated again.
    """
    matches = matching_registrations(source["patients"]).union(
        star.read(MERGED_PATIENTS)
    )
    duplicates = connected_components(matches).toDF("patient_id", "person_id")
    members = duplicates.union(duplicates.select("person_id", "person_id").distinct())
    survivors = (
        semi_join(members, patient_dimension().members(source).select("patient_id"))
        .groupBy("person_id")
        .agg(F.min("patient_id").alias("survivor_id"))
    )
    return lookup(members, survivors, "person_id").filter("patient_id <> survivor_id")


def _reassign_facts(draft: Draft) -> None:
    merged_keys = materialize(survivor_keys(draft).select("patient_key"))
    reassigned = materialize(
        with_surviving_patients(draft.matching(FACT, merged_keys), draft)
    )
    draft.merge(
        stored_fact_table(draft),
        reassigned,
        replacing=reassigned.select(FACT_KEY, MONTH),
    )
    if not draft.matching(FACT, merged_keys).isEmpty():
        raise IntegrityError("facts are left with a merged-away patient")
