"""Validate change log (CDC) records and apply merged changes and deletions to the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.model.source import ENCOUNTER_CHANGES, ENCOUNTERS, PATIENT_CHANGES
from wardhouse.model.table import Layout, Table
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import lacking_key
from wardhouse.operators.keys import last_per_key
from wardhouse.operators.screening import length_rules, not_null_rules, screen
from wardhouse.sources.reader import Source
from wardhouse.sources.warehouse import Snapshot

# Sort order that determines the latest change per key, regardless of arrival time.
CHANGE_ORDER = ("changed_at", "change_id")

DELETE = "delete"
CHANGE_TYPES = ("insert", "update", DELETE)

ACTIVE_ENCOUNTER_CHANGES = Table(
    "encounter_changes_in_force",
    "The winning change of every encounter that has one, deletes included.",
    ENCOUNTER_CHANGES.fields,
    natural_key=("encounter_id",),
    layout=Layout(shard_by="encounter_id", sort_by=("encounter_id",)),
)

DELETED_ENCOUNTERS = Table(
    "deleted_encounters",
    "The encounters that were purged, or are to be if they ever arrive.",
    ENCOUNTERS.pick("encounter_id"),
    natural_key=("encounter_id",),
    layout=Layout(sort_by=("encounter_id",)),
)


def validate_patient_changes(changes: DataFrame) -> DataFrame:
    """Flag patient changes that contain a null or a string exceeding its maximum length."""
    return screen(
        changes, not_null_rules(PATIENT_CHANGES.columns) | length_rules(PATIENT_CHANGES)
    )


def validate_encounter_changes(changes: DataFrame) -> DataFrame:
    """Flag encounter changes that lack an encounter id, a timestamp or a known change type."""
    type_rule = {"unknown change_type": f"change_type NOT IN {CHANGE_TYPES}"}
    return screen(
        changes, not_null_rules(ENCOUNTER_CHANGES.required_columns) | type_rule
    )


def get_superseding_changes(
    valid_changes: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Return each encounter's latest valid change if it is newer than any already applied."""
    candidates = union_all(
        [valid_changes, applied_changes.withColumn("applied", F.lit(True))]
    )
    latest = last_per_key(candidates, ["encounter_id"], [*CHANGE_ORDER, "applied"])
    return latest.filter(F.isnull("applied")).select(*ENCOUNTER_CHANGES.columns)


def encounters_from_changes(latest_changes: DataFrame) -> DataFrame:
    """Build encounter rows from the latest changes, excluding deletes.

    An ``encounter_type`` that exceeds its maximum length is set to null.
    """
    is_too_long = F.expr(length_rules(ENCOUNTERS)["overlong encounter_type"])
    return (
        latest_changes.filter(F.col("change_type") != DELETE)
        .withColumn("encounter_type", F.when(~is_too_long, F.col("encounter_type")))
        .select(*ENCOUNTERS.columns)
    )


def filter_unchanged_encounters(encounters: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the encounters that have been neither changed by a merge nor deleted."""
    return _anti_join_tables(
        encounters, snapshot, ACTIVE_ENCOUNTER_CHANGES, DELETED_ENCOUNTERS
    )


def apply_active_changes(source: Source, snapshot: Snapshot) -> Source:
    """Apply merged changes and deletions to the source so that later loads don't revert them."""
    encounters = filter_unchanged_encounters(source["encounters"], snapshot)
    if ACTIVE_ENCOUNTER_CHANGES.name in snapshot:
        changed = encounters_from_changes(snapshot[ACTIVE_ENCOUNTER_CHANGES.name])
        encounters = encounters.unionByName(
            _anti_join_tables(changed, snapshot, DELETED_ENCOUNTERS)
        )
    return source.replacing(ENCOUNTERS, encounters)


def _anti_join_tables(
    encounters: DataFrame, snapshot: Snapshot, *tables: Table
) -> DataFrame:
    for table in tables:
        if table.name in snapshot:
            encounters = lacking_key(
                encounters, snapshot[table.name].select("encounter_id")
            )
    return encounters
