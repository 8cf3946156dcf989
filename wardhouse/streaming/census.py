"""Maintain a live count of open inpatient stays per department."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.functions.clinical import is_inpatient
from wardhouse.model.source import ENCOUNTER_CHANGES, ENCOUNTERS
from wardhouse.model.table import BIGINT, TIMESTAMP, Field, Layout, Table
from wardhouse.operators.screening import accepted
from wardhouse.plans import quarantine
from wardhouse.plans.change_logs import (
    encounters_from_changes,
    get_superseding_changes,
    validate_encounter_changes,
)
from wardhouse.plans.publishing import checked_draft
from wardhouse.session import run_concurrently
from wardhouse.sources.reader import Source, SourceLike, open_source
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Warehouse
from wardhouse.streaming.runner import publish_batches, read_landing, read_batch_state

OPEN_STAY_CHANGES = Table(
    "open_stay_changes",
    "The encounter changes that were the latest of their encounter when they landed.",
    ENCOUNTER_CHANGES.fields,
    layout=Layout(shard_by="encounter_id", sort_by=("encounter_id",)),
)

OPEN_STAYS = Table(
    "open_stays",
    "The inpatient stays that have begun and have no discharge.",
    ENCOUNTERS.pick("encounter_id", "department_id", "encounter_date"),
)

OPEN_STAY_COUNTS = Table(
    "open_stay_counts",
    "The departments that have open inpatient stays, null and unknown ones included.",
    (
        *ENCOUNTERS.pick("department_id"),
        Field("open_stays", BIGINT, "Stays without a discharge."),
        Field("oldest_start", TIMESTAMP, "The earliest start among them."),
    ),
)


def stream_open_inpatient_stays(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    source: SourceLike,
    every: str | None = None,
) -> DataFrame:
    """Apply incoming encounter changes and return open inpatient stay counts per department."""
    warehouse = Warehouse(spark, warehouse_dir)
    changes = read_landing(spark, landing_dir, "encounter_changes")
    start_open_stay_counts(
        changes, open_source(spark, source), warehouse, every
    ).awaitTermination()
    return warehouse.current().read(OPEN_STAY_COUNTS)


def start_open_stay_counts(
    changes: DataFrame, source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that applies admissions, discharges, transfers and deletes to the open stays.

    The first run bootstraps from the source encounters. Each encounter's latest changes are
    stored, including deletes, so an older change that arrives late cannot reopen a stay.
    """
    if OPEN_STAYS.name not in warehouse.current():
        with checked_draft(warehouse) as draft:
            draft.replace(OPEN_STAYS, _filter_open_stays(source["encounters"]))
            _rebuild_open_stay_counts(draft)
    state_tables = [OPEN_STAYS, OPEN_STAY_CHANGES]
    return publish_batches(
        changes,
        warehouse,
        "open_stay_counts",
        _apply_change_batch,
        every=every,
        growing=state_tables,
    )


def _apply_change_batch(draft: Draft, batch: DataFrame) -> None:
    validated_changes = validate_encounter_changes(batch)
    seen_changes = read_batch_state(
        draft, OPEN_STAY_CHANGES, accepted(validated_changes).select("encounter_id")
    )
    latest_changes = materialize(
        get_superseding_changes(accepted(validated_changes), seen_changes)
    )
    open_stays = _filter_open_stays(encounters_from_changes(latest_changes))
    run_concurrently(
        draft.spark,
        [
            partial(draft.append, OPEN_STAY_CHANGES, latest_changes),
            partial(
                draft.merge,
                OPEN_STAYS,
                open_stays,
                latest_changes.select("encounter_id"),
            ),
            partial(quarantine.add, draft, ENCOUNTER_CHANGES, validated_changes),
        ],
    )
    _rebuild_open_stay_counts(draft)


def _filter_open_stays(encounters: DataFrame) -> DataFrame:
    is_admitted = is_inpatient() & F.isnotnull("encounter_date")
    return encounters.filter(is_admitted & F.isnull("discharge_date")).select(
        *OPEN_STAYS.columns
    )


def _rebuild_open_stay_counts(draft: Draft) -> None:
    counts = (
        draft[OPEN_STAYS.name]
        .groupBy("department_id")
        .agg(
            F.count("*").alias("open_stays"),
            F.min("encounter_date").alias("oldest_start"),
        )
    )
    draft.replace(OPEN_STAY_COUNTS, counts)
