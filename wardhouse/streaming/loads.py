"""Streaming loads into the star schema's fact and dimension tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardhouse.model.source import CHILD_TABLES, ENCOUNTERS
from wardhouse.model.star import FACT_KEY
from wardhouse.operators.keys import first_per_key
from wardhouse.plans.calendar import extend_calendar
from wardhouse.plans.change_logs import filter_unchanged_encounters
from wardhouse.plans.dimensions import (
    PATIENT_ATTRIBUTES,
    Dimension,
    fact_dimensions,
    insert_encounter_types,
    insert_members,
    patient_dimension,
)
from wardhouse.plans.facts import insert_facts, facts_with_source_ids
from wardhouse.plans.patients import upsert_patients
from wardhouse.plans.publishing import checked_draft
from wardhouse.session import run_concurrently
from wardhouse.sources.reader import Source, SourceLike, open_source
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Warehouse
from wardhouse.streaming.runner import publish_batches, read_landing


def stream_load_encounters(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    source: SourceLike,
    every: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Append each incoming encounter to the fact table exactly once and return the facts."""
    warehouse = Warehouse(spark, warehouse_dir)
    encounters = read_landing(spark, landing_dir, "encounters")
    source_tables = open_source(spark, source)
    start_encounter_load(
        encounters, source_tables, warehouse, every, as_of
    ).awaitTermination()
    return facts_with_source_ids(warehouse.current()).drop(FACT_KEY)


def stream_upsert_patients(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    source: SourceLike,
    every: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Upsert incoming changes into the patient dimension and return each patient's attributes."""
    warehouse = Warehouse(spark, warehouse_dir)
    changes = read_landing(spark, landing_dir, "patient_changes")
    source_tables = open_source(spark, source)
    start_patient_upserts(
        changes, source_tables, warehouse, every, as_of
    ).awaitTermination()
    patients = warehouse.current()["dim_patient"]
    return patients.select("patient_id", *PATIENT_ATTRIBUTES, "last_change_id")


def start_encounter_load(
    encounters: DataFrame,
    source: Source,
    warehouse: Warehouse,
    every: str | None = None,
    as_of: date | None = None,
) -> StreamingQuery:
    """Start a query that appends each incoming encounter to the fact table or quarantines it.

    Code counts and billing measures use their defaults until the nightly refresh backfills them.
    That refresh also adds new patients and providers, and retries the encounters that reference
    them. Encounters that have already been deleted or corrected are not reinserted.
    """
    _load_missing_dimensions(warehouse, source, fact_dimensions(as_of))

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        batch_source = source.replacing(ENCOUNTERS, batch).without(*CHILD_TABLES)
        steps = (insert_encounter_types, extend_calendar)
        run_concurrently(
            draft.spark, [partial(step, draft, batch_source) for step in steps]
        )
        deduplicated = first_per_key(
            filter_unchanged_encounters(batch, draft), ["encounter_id"], ["arrived_at"]
        )
        insert_facts(
            draft, batch_source.replacing(ENCOUNTERS, materialize(deduplicated))
        )

    return publish_batches(
        encounters, warehouse, "encounter_load", process_batch, every=every
    )


def start_patient_upserts(
    changes: DataFrame,
    source: Source,
    warehouse: Warehouse,
    every: str | None = None,
    as_of: date | None = None,
) -> StreamingQuery:
    """Start a query that upserts patients, handling late, out-of-order and duplicate changes."""
    _load_missing_dimensions(warehouse, source, [patient_dimension(as_of)])
    upsert = partial(upsert_patients, as_of=as_of)
    return publish_batches(changes, warehouse, "patient_upserts", upsert, every=every)


def _load_missing_dimensions(
    warehouse: Warehouse, source: Source, dimensions: list[Dimension]
) -> None:
    snapshot = warehouse.current()
    missing = [
        dimension for dimension in dimensions if dimension.table.name not in snapshot
    ]
    if missing:
        with checked_draft(warehouse) as draft:
            run_concurrently(
                draft.spark,
                [partial(insert_members, draft, source, d) for d in missing],
            )
