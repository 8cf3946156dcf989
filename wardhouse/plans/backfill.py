"""Backfill selected months to refresh stale data older than the nightly lookback window."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.defaults import today
from wardhouse.functions.dates import start_of_day
from wardhouse.functions.numbers import money_sum
from wardhouse.model.star import FACT, FACT_KEY, MONTH
from wardhouse.operators.frames import union_all
from wardhouse.plans.bridges import replace_bridge_rows, stored_bridges
from wardhouse.plans.change_logs import apply_active_changes
from wardhouse.plans.corrections import sync_facts
from wardhouse.plans.dimensions import insert_members
from wardhouse.plans.facts import insert_fact_dimensions
from wardhouse.plans.measures import add_measures
from wardhouse.plans.pair_counts import adjust_pair_counts
from wardhouse.plans.publishing import open_load
from wardhouse.plans.run_log import BACKFILL, logged_run
from wardhouse.session import run_concurrently
from wardhouse.sources.reader import Source, SourceLike
from wardhouse.sources.warehouse import Draft


def rebuild_months(
    draft: Draft,
    source: Source,
    first_month: date,
    last_month: date,
    as_of: date | None,
) -> None:
    """Replace fact and bridge rows for an inclusive range of months, given by their first days."""
    source = apply_active_changes(source, draft)
    add_measures(draft, source)
    bridges = stored_bridges(draft)
    code_loads = [
        partial(insert_members, draft, source, bridge.codes) for bridge in bridges
    ]
    run_concurrently(
        draft.spark,
        [partial(insert_fact_dimensions, draft, source, as_of), *code_loads],
    )

    def read_fact_keys() -> DataFrame:
        facts_df = draft.read(FACT).filter(
            F.col(MONTH).between(first_month, last_month)
        )
        return facts_df.select("encounter_id", FACT_KEY, MONTH)

    next_month = (last_month + timedelta(days=31)).replace(day=1)
    start = F.col("encounter_date")
    in_range = (start >= start_of_day(first_month)) & (start < start_of_day(next_month))
    source_ids_df = source["encounters"].filter(in_range).select("encounter_id")
    existing_ids_df = read_fact_keys().select("encounter_id")
    sync_facts(
        draft, source, source_ids_df.unionByName(existing_ids_df), delete_absent=True
    )

    snapshot = draft.freeze()
    facts_df = read_fact_keys()
    changed_dfs = run_concurrently(
        draft.spark,
        [
            partial(replace_bridge_rows, draft, source, bridge, facts_df)
            for bridge in bridges
        ],
    )
    if changed_dfs:
        adjust_pair_counts(draft, snapshot, union_all(changed_dfs))


def backfill_encounter_months(
    spark: SparkSession,
    source: SourceLike,
    warehouse_dir: str,
    first_month: date,
    last_month: date,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild a range of encounter start months from the source and return totals for all months.

    Both bounds are truncated to the month. Existing facts keep their surrogate keys, and other
    months are not rewritten unless the source has moved an encounter into or out of the range.
    """
    first_month = first_month.replace(day=1)
    last_month = last_month.replace(day=1)
    if first_month > last_month:
        raise ValueError("first_month is after last_month")
    tables, warehouse = open_load(spark, source, warehouse_dir)
    with logged_run(warehouse, BACKFILL, today()) as draft:
        rebuild_months(draft, tables, first_month, last_month, as_of)
    return (
        draft[FACT.name]
        .groupBy(
            F.col(MONTH).alias("month_start"),
            F.col(MONTH).between(first_month, last_month).alias("backfilled"),
        )
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("diagnosis_count").alias("diagnosis_count"),
            F.sum("procedure_count").alias("procedure_count"),
            money_sum("total_allowed_amount").alias("total_allowed_amount"),
            F.sum("length_of_stay_days").alias("length_of_stay_days"),
        )
    )
