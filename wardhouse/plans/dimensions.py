"""Dimensions that are copied from source tables and assigned surrogate keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.ages import age_columns
from wardhouse.model import source as origins
from wardhouse.model import star
from wardhouse.model.table import Table
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import semi_join, lacking_key, build_bitmap_filter
from wardhouse.operators.screening import accepted, not_null_rules, screen
from wardhouse.plans import quarantine
from wardhouse.plans.findings import report_overlong_text, report_shared_mrns
from wardhouse.plans.publishing import checked_draft, open_load
from wardhouse.session import run_concurrently
from wardhouse.sources.reader import Source, SourceLike
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft


@dataclass(frozen=True)
class Dimension:
    """Mapping from a source table to a dimension table.

    A row is loaded only if all of its copied columns are non-null. Strings are copied without
    modification.
    """

    table: Table
    origin: Table
    derived: Callable[[], dict[str, Column]] = dict

    def screen(self, source: Source) -> DataFrame:
        """Validate the source rows, adding rejection reasons to those that cannot be loaded."""
        copied_cols = [
            name for name in self.origin.columns if name in self.table.columns
        ]
        return screen(source[self.origin.name], not_null_rules(copied_cols))

    def members(self, source: Source) -> DataFrame:
        """Return the valid dimension rows, without surrogate keys."""
        return accepted(self.screen(source)).withColumns(self.derived())


def _provider_name() -> dict[str, Column]:
    return {"provider_name": F.concat("first_name", F.lit(" "), "last_name")}


SPECIALTY = Dimension(star.DIM_SPECIALTY, origins.SPECIALTIES)
DEPARTMENT = Dimension(star.DIM_DEPARTMENT, origins.DEPARTMENTS)
DIAGNOSIS = Dimension(star.DIM_DIAGNOSIS, origins.DIAGNOSIS_CODES)
PROCEDURE = Dimension(star.DIM_PROCEDURE, origins.PROCEDURE_CODES)
PROVIDER = Dimension(star.DIM_PROVIDER, origins.PROVIDERS, _provider_name)

PATIENT_ATTRIBUTES = ("mrn", "first_name", "last_name", "date_of_birth", "gender")


def patient_dimension(as_of: date | None = None) -> Dimension:
    """Return the patient dimension, with ages calculated on ``as_of`` (default: today)."""
    return Dimension(star.DIM_PATIENT, origins.PATIENTS, partial(age_columns, as_of))


def fact_dimensions(as_of: date | None = None) -> list[Dimension]:
    """Return the source-backed dimensions referenced by the fact table."""
    return [patient_dimension(as_of), PROVIDER, SPECIALTY, DEPARTMENT]


def all_dimensions(as_of: date | None = None) -> list[Dimension]:
    """Return all source-backed dimensions in the warehouse."""
    return [*fact_dimensions(as_of), DIAGNOSIS, PROCEDURE]


def encounter_types(encounters: DataFrame) -> DataFrame:
    """Return the distinct non-null encounter types, without normalizing case or whitespace."""
    names = encounters.select(F.col("encounter_type").alias("encounter_type_name"))
    return names.dropna().distinct()


def insert_encounter_types(draft: Draft, source: Source) -> None:
    """Insert the encounter types missing from the dimension."""
    draft.insert_absent(star.DIM_ENCOUNTER_TYPE, encounter_types(source["encounters"]))


def insert_members(draft: Draft, source: Source, dimension: Dimension) -> None:
    """Insert new dimension members and quarantine incomplete source rows."""
    run_concurrently(
        draft.spark,
        [
            partial(
                _insert_missing_members,
                draft,
                dimension.table,
                dimension.members(source),
            ),
            partial(
                quarantine.replace, draft, dimension.origin, dimension.screen(source)
            ),
        ],
    )


def _insert_missing_members(draft: Draft, table: Table, members: DataFrame) -> None:
    """Insert the members missing from ``table``.

    Most patients already exist, so only their ids are shuffled to find the new ones.
    """
    if table != star.DIM_PATIENT or table.name not in draft:
        draft.insert_absent(table, members)
        return
    incoming_ids, existing_ids = (
        df.select(*table.natural_key) for df in (members, draft[table.name])
    )
    new_ids = materialize(lacking_key(incoming_ids, existing_ids))
    draft.append(table, semi_join(build_bitmap_filter(new_ids)(members), new_ids))


def insert_dimensions(
    draft: Draft, source: Source, dimensions: Sequence[Dimension]
) -> None:
    """Run :func:`insert_members` for each dimension and report string length violations."""
    loads = [
        partial(insert_members, draft, source, dimension) for dimension in dimensions
    ]
    source_tables = [dimension.origin for dimension in dimensions]
    run_concurrently(
        draft.spark,
        [*loads, partial(report_overlong_text, draft, source, source_tables)],
    )


def upsert_members(
    draft: Draft,
    table: Table,
    incoming: DataFrame,
    *,
    version: Sequence[str] = (),
    incidental: Sequence[str] = (),
    few: bool = False,
) -> bool:
    """Upsert members (SCD Type 1), preserving surrogate keys. Return whether any were written.

    ``incoming`` must be unique on the natural key. A row is ignored if it is stale (its
    ``version`` columns are lower than the stored ones) or differs only in ``incidental`` columns.
    Set ``few`` for a small incremental batch, so that existing members are filtered to the
    incoming keys rather than shuffled.
    """
    if table.name not in draft:
        draft.append(table, incoming)
        return True
    keys = list(table.natural_key)
    surrogate_key = table.surrogate_key
    tracked = F.struct(
        *(c for c in table.columns if c not in (*keys, surrogate_key, *incidental))
    )
    if few:
        incoming = materialize(incoming)
    existing = (
        draft.matching(table, incoming.select(*keys)) if few else draft[table.name]
    )
    existing = existing.select(*keys, surrogate_key, tracked.alias("stored"))
    joined = incoming.to(table.schema).drop(surrogate_key).join(existing, keys, "left")
    changed = joined.filter(~tracked.eqNullSafe(F.col("stored")))
    if version:
        changed = changed.filter(
            F.struct(*version) >= F.struct(*(f"stored.{v}" for v in version))
        )
    changed = materialize(changed.drop("stored"))
    upsert_count, update_count = changed.agg(
        F.count("*"), F.count(surrogate_key)
    ).first()
    if update_count:
        draft.supersede(table, changed.filter(F.isnotnull(surrogate_key)))
    if upsert_count > update_count:
        draft.append(table, changed.filter(F.isnull(surrogate_key)))
    return upsert_count > 0


def load_dim_patient(
    spark: SparkSession,
    source: SourceLike,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load the patients that have no null column, with their ages, and return the dimension."""
    tables, warehouse = open_load(spark, source, warehouse_dir)
    with checked_draft(warehouse) as draft:
        insert_dimensions(draft, tables, [patient_dimension(as_of)])
        report_shared_mrns(draft)
    return draft["dim_patient"].select(
        "patient_key", "patient_id", *PATIENT_ATTRIBUTES, "age_years", "age_group"
    )


def load_dim_provider(
    spark: SparkSession, source: SourceLike, warehouse_dir: str | None = None
) -> DataFrame:
    """Load providers that have a first name, last name and credential; return the dimension."""
    tables, warehouse = open_load(spark, source, warehouse_dir)
    with checked_draft(warehouse) as draft:
        insert_dimensions(draft, tables, [PROVIDER])
    return draft["dim_provider"]


def load_dim_encounter_type(
    spark: SparkSession, source: SourceLike, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the distinct encounter types and return the dimension."""
    tables, warehouse = open_load(spark, source, warehouse_dir)
    with checked_draft(warehouse) as draft:
        insert_encounter_types(draft, tables)
    return draft["dim_encounter_type"]


def load_lookup_dimensions(
    spark: SparkSession, source: SourceLike, warehouse_dir: str | None = None
) -> DataFrame:
    """Load specialties, departments, diagnoses and procedures, and return their union."""
    column_aliases = {
        SPECIALTY: {"specialty_code": "code", "specialty_name": "name"},
        DEPARTMENT: {"department_name": "name"},
        DIAGNOSIS: {"icd10_code": "code", "icd10_description": "name"},
        PROCEDURE: {"cpt_code": "code", "cpt_description": "name"},
    }
    tables, warehouse = open_load(spark, source, warehouse_dir)
    with checked_draft(warehouse) as draft:
        insert_dimensions(draft, tables, list(column_aliases))

    def build_output(table: Table, aliases: dict[str, str]) -> DataFrame:
        renames = {
            table.surrogate_key: "surrogate_key",
            table.natural_key[0]: "source_id",
            **aliases,
        }
        renamed = draft[table.name].withColumnsRenamed(renames)
        return renamed.withColumn("dimension", F.lit(table.name))

    members = union_all(
        build_output(dim.table, aliases) for dim, aliases in column_aliases.items()
    )
    return members.select(
        "dimension", "surrogate_key", "source_id", "code", "name", "floor", "capacity"
    )
