"""Patient history (SCD Type 2) and point-in-time lookups. The dimension has only current state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.ages import age_columns
from wardhouse.model.source import PATIENT_CHANGES, PATIENTS
from wardhouse.model.table import BOOLEAN, INT, TIMESTAMP, Field, Layout, Table
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import lookup
from wardhouse.operators.keys import last_per_key
from wardhouse.operators.ordered import (
    asof_join,
    first_after,
    last_before,
    sum_before,
    with_running,
)
from wardhouse.operators.screening import accepted
from wardhouse.plans import quarantine
from wardhouse.plans.change_logs import validate_patient_changes
from wardhouse.plans.dimensions import PATIENT_ATTRIBUTES
from wardhouse.plans.publishing import checked_draft, open_load
from wardhouse.sources.reader import SourceLike, open_source

PATIENT_HISTORY = Table(
    "patient_history",
    "Every version of a patient's attributes, with the period in which it held.",
    (
        *PATIENTS.pick("patient_id"),
        Field("version", INT, "Counts from 1 for each patient."),
        *PATIENTS.pick(*PATIENT_ATTRIBUTES),
        Field(
            "valid_from", TIMESTAMP, "Null for the registration itself.", required=False
        ),
        Field(
            "valid_to",
            TIMESTAMP,
            "Exclusive; null for the last version.",
            required=False,
        ),
        Field("is_current", BOOLEAN, "Whether this is the last version."),
    ),
    natural_key=("patient_id", "version"),
    layout=Layout(sort_by=("patient_id", "version")),
)


def effective_changes(validated: DataFrame) -> DataFrame:
    """Deduplicate valid changes by patient and timestamp, keeping the highest ``change_id``."""
    return last_per_key(
        accepted(validated), ["patient_id", "changed_at"], ["change_id"]
    )


def patient_versions(patients: DataFrame, changes: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping versions from registrations and :func:`effective_changes`.

    No-op changes don't create a new version, but reverting to earlier values does.
    """
    states = union_all([patients.dropna(), changes]).select(
        "patient_id",
        F.col("changed_at").alias("valid_from"),
        F.struct(*PATIENT_ATTRIBUTES).alias("state"),
    )
    apply_window = partial(with_running, keys=["patient_id"], order=["valid_from"])
    lagged = apply_window(states, previous=last_before("state"))
    versions = lagged.filter(~F.col("state").eqNullSafe(F.col("previous"))).drop(
        "previous"
    )
    periods = apply_window(
        versions, older=sum_before(F.lit(1)), valid_to=first_after("valid_from")
    )
    return periods.select(
        "patient_id",
        (F.col("older") + 1).alias("version"),
        "state.*",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def patient_version_history(
    spark: SparkSession, source: SourceLike, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each patient with its validity period."""
    tables, warehouse = open_load(spark, source, warehouse_dir)
    validated = validate_patient_changes(tables["patient_changes"])
    with checked_draft(warehouse) as draft:
        versions = patient_versions(tables["patients"], effective_changes(validated))
        draft.replace(PATIENT_HISTORY, versions)
        quarantine.add(draft, PATIENT_CHANGES, validated)
    return draft[PATIENT_HISTORY.name]


def encounters_with_patient_version(
    spark: SparkSession, source: SourceLike
) -> DataFrame:
    """Enrich each encounter with the patient's birth date, gender and age as of its start time.

    Encounters before a patient's first change fall back to the registration, if it has no nulls.
    """
    tables = open_source(spark, source)
    demographics = F.struct("date_of_birth", "gender")
    encounters = tables["encounters"].select(
        "encounter_id", "patient_id", "encounter_date"
    )
    registrations = (
        tables["patients"]
        .dropna()
        .select("patient_id", demographics.alias("registered"))
    )
    changes = effective_changes(
        validate_patient_changes(tables["patient_changes"])
    ).select("patient_id", "changed_at", "change_id", demographics.alias("changed"))
    matched = asof_join(
        encounters.dropna(), changes, "patient_id", "encounter_date", "changed_at"
    )
    return (
        lookup(matched, registrations, "patient_id", "left")
        .withColumn("person", F.coalesce("changed", "registered"))
        .select("encounter_id", "patient_id", "change_id", "person.*", "encounter_date")
        .withColumns(age_columns(F.col("encounter_date")))
        .drop("encounter_date")
    )
