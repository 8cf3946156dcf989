"""Validate encounters, resolve their dimension keys and insert them into the fact table."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.clinical import length_of_stay_days
from wardhouse.functions.dates import date_key, month_start
from wardhouse.model.source import ENCOUNTERS
from wardhouse.model.star import (
    DIM_DEPARTMENT,
    DIM_ENCOUNTER_TYPE,
    DIM_PATIENT,
    DIM_PROVIDER,
    DIM_SPECIALTY,
    FACT,
    FACT_KEY,
    MONTH,
)
from wardhouse.model.table import Table
from wardhouse.operators.joins import broadcast_if_small, semi_join, lookup, unseen
from wardhouse.operators.screening import accepted, nullify_quarantine_columns, screen
from wardhouse.plans import quarantine
from wardhouse.plans.calendar import extend_calendar
from wardhouse.plans.change_logs import apply_active_changes
from wardhouse.plans.dimensions import (
    fact_dimensions,
    insert_encounter_types,
    insert_members,
)
from wardhouse.plans.measures import (
    ALL_CHILDREN,
    MEASURES,
    add_measures,
    fact_table,
    get_measured_tables,
    with_measures,
)
from wardhouse.plans.persons import with_surviving_patients
from wardhouse.plans.publishing import checked_draft, open_load
from wardhouse.session import run_concurrently
from wardhouse.sources.reader import Source, SourceLike
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Snapshot

KEYED_DIMENSIONS = (
    DIM_PATIENT,
    DIM_PROVIDER,
    DIM_SPECIALTY,
    DIM_DEPARTMENT,
    DIM_ENCOUNTER_TYPE,
)
DATE_KEYS = ("encounter_date_key", "discharge_date_key")
SOURCE_IDS = tuple(dimension.natural_key[0] for dimension in KEYED_DIMENSIONS)

# The fact table needs only the date part of these timestamps.
_DAY_COLUMNS = {"encounter_date": "_start_day", "discharge_date": "_end_day"}


def resolve_dimension_keys(
    encounters: DataFrame,
    providers: DataFrame,
    tables: Mapping[str, DataFrame],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Look up each encounter's five dimension keys, adding rejection ``reasons`` to invalid rows.

    The specialty comes from the provider and the department from the encounter. ``attributes``
    lists extra dimension columns to include. If there is no encounter type dimension, the type
    name is used as its key.
    """
    is_stored = isinstance(tables, Draft)

    def join_dimension(df: DataFrame, dimension: Table, join_key: str) -> DataFrame:
        members = tables[dimension.name].withColumnRenamed(
            dimension.natural_key[0], join_key
        )
        extra_cols = [name for name in attributes if name in dimension.columns]
        members = members.select(join_key, dimension.surrogate_key, *extra_cols)
        if dimension == DIM_PATIENT:
            members = with_surviving_patients(members, tables)
        elif is_stored and dimension in (DIM_DEPARTMENT, DIM_ENCOUNTER_TYPE):
            members = broadcast_if_small(members)
        return lookup(df, members, join_key, "left")

    provider_keys = join_dimension(
        providers.select("provider_id", "specialty_id"), DIM_PROVIDER, "provider_id"
    )
    provider_keys = join_dimension(
        provider_keys, DIM_SPECIALTY, "specialty_id"
    ).withColumn("on_staff", F.lit(True))
    if is_stored:
        # Spark can't estimate the size of a join result and would otherwise shuffle the encounters.
        provider_keys = broadcast_if_small(materialize(provider_keys))
    # Join the large patient dimension first to keep the other keys out of its shuffle.
    joined = join_dimension(encounters, DIM_PATIENT, "patient_id")
    joined = lookup(joined, provider_keys, "provider_id", "left")
    joined = join_dimension(joined, DIM_DEPARTMENT, "department_id")
    if DIM_ENCOUNTER_TYPE.name in tables:
        joined = join_dimension(joined, DIM_ENCOUNTER_TYPE, "encounter_type")
    else:
        joined = joined.withColumn(
            DIM_ENCOUNTER_TYPE.surrogate_key, F.col("encounter_type")
        )
    rejection_rules = {
        "date": "encounter_date IS NULL",
        "type": "encounter_type IS NULL",
        "patient": "patient_key IS NULL",
        "department": "department_key IS NULL",
        "provider": "provider_key IS NULL",
        "specialty": "on_staff AND specialty_key IS NULL",
    }
    return screen(joined, rejection_rules).drop("on_staff")


def validate_encounters(
    source: Source, *attributes: str, as_of: date | None = None
) -> DataFrame:
    """Run :func:`resolve_dimension_keys` without a warehouse, using source ids as the keys."""
    members = {d.table: d.members(source) for d in fact_dimensions(as_of)}
    dimensions = {
        table.name: df.withColumn(table.surrogate_key, F.col(table.natural_key[0]))
        for table, df in members.items()
    }
    return resolve_dimension_keys(
        source["encounters"], source["providers"], dimensions, attributes
    )


def fact_rows(
    resolved: DataFrame, source: Source, measured: Sequence[str] = ALL_CHILDREN
) -> DataFrame:
    """Build fact rows from valid ``resolved`` encounters, with measures from links and claims."""
    valid = accepted(resolved).withColumns(
        {ts_col: F.col(ts_col).cast("date") for ts_col in _DAY_COLUMNS}
    )
    # Derive these after the joins, so that two dates are shuffled instead of four columns.
    facts = with_measures(valid, source, measured).withColumns(
        {
            "encounter_date_key": date_key("encounter_date"),
            "discharge_date_key": date_key("discharge_date"),
            "length_of_stay_days": length_of_stay_days(),
            MONTH: month_start("encounter_date"),
        }
    )
    columns = [name for name in fact_table(measured).columns if name != FACT_KEY]
    return facts.select(*columns)


def with_source_ids(df: DataFrame, snapshot: Snapshot, *parents: Table) -> DataFrame:
    """Add the source ids of the ``parents`` tables by joining on their surrogate keys."""
    for parent in parents:
        ids = snapshot.read(parent).select(parent.surrogate_key, *parent.natural_key)
        df = lookup(df, ids, parent.surrogate_key)
    return df


def facts_with_source_ids(snapshot: Snapshot) -> DataFrame:
    """Return the stored facts with source ids in place of their dimension keys."""
    facts = with_source_ids(snapshot.read(FACT), snapshot, *KEYED_DIMENSIONS)
    measures = [name for name in MEASURES if name in facts.columns]
    return facts.select(FACT_KEY, "encounter_id", *DATE_KEYS, *SOURCE_IDS, *measures)


def insert_fact_dimensions(
    draft: Draft,
    source: Source,
    as_of: date | None,
    measured: Sequence[str] = ALL_CHILDREN,
) -> None:
    """Insert the members, types and dates that encounters and ``measured`` tables may reference."""
    steps = [partial(insert_members, dimension=d) for d in fact_dimensions(as_of)]
    steps += [insert_encounter_types, partial(extend_calendar, children=measured)]
    run_concurrently(draft.spark, [partial(step, draft, source) for step in steps])


def insert_facts(
    draft: Draft, source: Source, measured: Sequence[str] = ALL_CHILDREN
) -> None:
    """Append new encounters to the fact table and quarantine the invalid ones.

    ``measured`` applies only to the initial load. Incremental loads use the existing measures.
    """
    encounters = source["encounters"]
    is_incremental = FACT.name in draft
    if is_incremental:
        encounters = materialize(
            unseen(encounters, draft[FACT.name].select("encounter_id"))
        )
    resolved = resolve_dimension_keys(encounters, source["providers"], draft).drop(
        "specialty_id"
    )
    natural_keys = ("patient_id", "provider_id", "department_id", "encounter_type")
    resolved = resolved.withColumns(
        {
            date_col: F.col(ts_col).cast("date")
            for ts_col, date_col in _DAY_COLUMNS.items()
        }
    )
    resolved = materialize(
        nullify_quarantine_columns(
            resolved, (*natural_keys, *_DAY_COLUMNS, "arrived_at")
        ),
        dense=True,
    )
    with_dates = resolved.withColumns(
        {ts_col: F.col(date_col) for ts_col, date_col in _DAY_COLUMNS.items()}
    )
    if is_incremental:
        source = source.for_encounters(accepted(resolved))
        measured = get_measured_tables(draft)
    run_concurrently(
        draft.spark,
        [
            partial(
                draft.append,
                fact_table(measured),
                fact_rows(with_dates, source, measured),
            ),
            partial(quarantine.record, draft, ENCOUNTERS, resolved, encounters),
        ],
    )


def load_facts(
    draft: Draft,
    source: Source,
    as_of: date | None = None,
    since: date | None = None,
    measured: Sequence[str] = ALL_CHILDREN,
) -> None:
    """Insert missing fact and dimension rows, leaving existing values unchanged.

    With ``since``, only encounters that arrived from that date on or are quarantined are processed.
    """
    source = apply_active_changes(source, draft)
    add_measures(draft, source, measured)
    if since and FACT.name in draft:
        pending_ids = materialize(
            quarantine.get_pending_ids(draft, source, ENCOUNTERS, since)
        )
        source = source.replacing(
            ENCOUNTERS, materialize(semi_join(source["encounters"], pending_ids))
        )
    insert_fact_dimensions(
        draft, source, as_of, [*measured, *get_measured_tables(draft)]
    )
    insert_facts(draft, source, measured)


def load_fact_encounters(
    spark: SparkSession,
    source: SourceLike,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load one fact per valid encounter, and return the facts with their source ids."""
    tables, warehouse = open_load(spark, source, warehouse_dir)
    with checked_draft(warehouse) as draft:
        load_facts(draft, tables, as_of)
    return facts_with_source_ids(draft)
