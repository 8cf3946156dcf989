"""Bridge tables, with one row per fact and code, and the jobs that maintain the pair counts.

These jobs also load the facts they depend on. ``measured`` lists additional child tables, such as
``billing``, whose measures should be included in the fact table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.dates import date_key
from wardhouse.model.source import ENCOUNTER_DIAGNOSES, ENCOUNTER_PROCEDURES
from wardhouse.model.star import (
    BRIDGE_DIAGNOSES,
    BRIDGE_PROCEDURES,
    FACT,
    FACT_KEY,
    MONTH,
    PAIR_COUNTS,
)
from wardhouse.model.table import Table
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import (
    broadcast_if_small,
    semi_join,
    key_range_predicate,
    lacking_key,
    build_bitmap_filter,
)
from wardhouse.operators.screening import (
    REASONS,
    accepted,
    not_null_rules,
    nullify_quarantine_columns,
    screen,
)
from wardhouse.plans import quarantine
from wardhouse.plans.dimensions import DIAGNOSIS, PROCEDURE, Dimension, insert_members
from wardhouse.plans.facts import load_facts, with_source_ids
from wardhouse.plans.measures import ALL_CHILDREN
from wardhouse.plans.pair_counts import (
    adjust_pair_counts,
    diff_pair_counts,
    rebuild_pair_counts,
    with_code_ids,
)
from wardhouse.plans.publishing import checked_draft, open_load
from wardhouse.session import run_concurrently
from wardhouse.sources.reader import Source, SourceLike
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Snapshot

_SPREAD = "_spread"


@dataclass(frozen=True)
class Bridge:
    """Mapping from a source link table to a bridge table.

    When several links share a fact and code, ``detail`` comes from the one with the lowest value
    in the ``first_by`` column.
    """

    table: Table
    origin: Table
    codes: Dimension
    first_by: str
    detail: Callable[[], Column]
    required: tuple[str, ...] = ()

    @property
    def parents(self) -> tuple[Table, Table]:
        return FACT, self.codes.table

    def due_links(
        self, snapshot: Snapshot, source: Source, since: date | None
    ) -> DataFrame:
        """Return links that arrived on or after ``since``, plus rejects with a new fact or code."""
        return quarantine.get_pending_rows(
            snapshot, source, self.origin, since, self.parents
        )

    def screen(
        self, links: DataFrame, facts: DataFrame, snapshot: Snapshot, how: str = "left"
    ) -> DataFrame:
        """Resolve each link's fact and code keys, adding rejection reasons to invalid links.

        If ``how`` is "inner", links with no match in ``facts`` are dropped instead of rejected.
        """
        code_table = self.codes.table
        members = broadcast_if_small(snapshot[code_table.name])
        code_keys = members.select(*code_table.natural_key, code_table.surrogate_key)
        # Salt null encounter ids to avoid skew; they never match a fact in any partition.
        salt = F.when(F.isnull("encounter_id"), F.hash(*links.columns)).otherwise(0)
        fact_keys = facts.select("encounter_id", FACT_KEY, MONTH)
        fact_keys = fact_keys.withColumn(_SPREAD, F.isnull("encounter_id").cast("int"))
        joined = links.withColumn(_SPREAD, salt).join(
            fact_keys, ["encounter_id", _SPREAD], how
        )
        joined = joined.join(code_keys, list(code_table.natural_key), "left")
        fk_rules = {
            "encounter": f"{FACT_KEY} IS NULL",
            "code": f"{code_table.surrogate_key} IS NULL",
        }
        return screen(joined, fk_rules | not_null_rules(self.required))

    def without_repeats(self, validated: DataFrame) -> DataFrame:
        """Deduplicate to the first valid link per fact and code, keeping all rejected rows.

        The join in :meth:`screen` already co-locates each encounter's links, so this adds no
        shuffle.
        """
        window = Window.partitionBy("encounter_id", _SPREAD, *self.table.natural_key)
        ordered_window = window.orderBy(
            F.isnotnull(REASONS), F.asc_nulls_last(self.first_by)
        )
        ranked = validated.withColumn("_rank", F.row_number().over(ordered_window))
        return ranked.filter(f"_rank = 1 OR {REASONS} IS NOT NULL").drop(
            "_rank", _SPREAD
        )

    def rows(self, deduplicated: DataFrame) -> DataFrame:
        """Build bridge rows from :meth:`without_repeats` output, omitting the surrogate key."""
        return accepted(deduplicated).select(
            *self.table.natural_key, MONTH, self.detail()
        )

    def traced(self, snapshot: Snapshot) -> DataFrame:
        """Return the stored rows with source ids in place of their fact and code keys."""
        bridge_key, *detail_cols = (
            snapshot[self.table.name].drop(*self.table.natural_key, MONTH).columns
        )
        joined = with_source_ids(
            snapshot[self.table.name], snapshot, FACT, self.codes.table
        )
        return joined.select(
            bridge_key, "encounter_id", *self.codes.table.natural_key, *detail_cols
        )


def _diagnosis_sequence() -> Column:
    return F.col("diagnosis_sequence")


def _procedure_date_key() -> Column:
    return date_key("procedure_date").alias("procedure_date_key")


DIAGNOSES = Bridge(
    BRIDGE_DIAGNOSES,
    ENCOUNTER_DIAGNOSES,
    DIAGNOSIS,
    "encounter_diagnosis_id",
    _diagnosis_sequence,
    ("diagnosis_sequence",),
)
PROCEDURES = Bridge(
    BRIDGE_PROCEDURES,
    ENCOUNTER_PROCEDURES,
    PROCEDURE,
    "procedure_date",
    _procedure_date_key,
)
BRIDGES = (DIAGNOSES, PROCEDURES)


def stored_bridges(snapshot: Snapshot) -> list[Bridge]:
    """Return the bridges already loaded, which must be kept in sync with the fact table."""
    return [bridge for bridge in BRIDGES if bridge.table.name in snapshot]


def insert_bridge_rows(
    draft: Draft,
    source: Source,
    bridge: Bridge,
    since: date | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Append the (fact, code) pairs missing from the bridge and return them.

    With ``since``, an existing bridge processes only :meth:`Bridge.due_links`. Pass the matching
    ``facts``, if already known, to skip the lookup. The load is insert-only, so each pair keeps
    the values from its first load.
    """
    links = source[bridge.origin.name]
    parent_facts = draft[FACT.name]
    fact_cols = ("encounter_id", FACT_KEY, MONTH)
    if bridge.table.name in draft:
        links = materialize(bridge.due_links(draft, source, since))
        referenced = semi_join(
            parent_facts.select(*fact_cols), links.select("encounter_id").distinct()
        )
        parent_facts = materialize(referenced) if facts is None else facts
    existing = draft.matching(bridge.table, parent_facts.select(FACT_KEY, MONTH))
    deduplicated = bridge.without_repeats(bridge.screen(links, parent_facts, draft))
    source_ids = (
        *bridge.origin.natural_key,
        "encounter_id",
        *bridge.codes.table.natural_key,
    )
    validated = materialize(
        nullify_quarantine_columns(deduplicated, (*source_ids, "arrived_at")),
        dense=True,
    )
    new_rows = lacking_key(
        bridge.rows(validated), existing.select(*bridge.table.natural_key)
    )
    appended, _ = run_concurrently(
        draft.spark,
        [
            partial(draft.append, bridge.table, new_rows),
            partial(quarantine.record, draft, bridge.origin, validated, links),
        ],
    )
    quarantine.update_retry_watermark(draft, bridge.origin, bridge.parents)
    return appended


def replace_bridge_rows(
    draft: Draft, source: Source, bridge: Bridge, facts: DataFrame
) -> DataFrame:
    """Rebuild the bridge rows of existing ``facts``; return the fact key and month of each change.

    Retained pairs keep their surrogate keys, and unchanged rows are not rewritten.
    """
    table = bridge.table
    join_keys = [*bridge.table.natural_key, MONTH]
    ids = facts.select("encounter_id")
    links = build_bitmap_filter(ids)(
        source[bridge.origin.name].filter(key_range_predicate(ids))
    )
    deduplicated = bridge.without_repeats(bridge.screen(links, facts, draft, "inner"))
    validated = materialize(deduplicated, dense=True)
    rebuilt = bridge.rows(validated)
    details = F.struct(*rebuilt.drop(*join_keys).columns)
    existing = draft.matching(table, facts.select(FACT_KEY, MONTH))
    old_rows = existing.select(*join_keys, table.surrogate_key, details.alias("old"))
    joined = rebuilt.withColumn("new", details).join(old_rows, join_keys, "full")
    changed = materialize(joined.filter(~F.col("new").eqNullSafe(F.col("old"))))
    steps = [partial(quarantine.record, draft, bridge.origin, validated, validated)]
    if not changed.isEmpty():
        added, removed = (changed.filter(F.isnotnull(side)) for side in ("new", "old"))
        steps.append(
            partial(
                draft.merge, table, added.drop("new", "old"), removed.select(*join_keys)
            )
        )
    run_concurrently(draft.spark, steps)
    return changed.select(FACT_KEY, MONTH)


def extend_bridges(
    draft: Draft,
    source: Source,
    bridges: Sequence[Bridge] = BRIDGES,
    since: date | None = None,
    facts: DataFrame | None = None,
) -> None:
    """Run :func:`insert_bridge_rows` for each bridge and update any stored pair counts."""
    before = draft.freeze()
    steps = [
        partial(insert_bridge_rows, draft, source, bridge, since, facts)
        for bridge in bridges
    ]
    appended = {
        b.table: df for b, df in zip(bridges, run_concurrently(draft.spark, steps))
    }
    adjust_pair_counts(draft, before, union_all(appended.values()), appended)


def load_bridges(
    draft: Draft,
    source: Source,
    as_of: date | None = None,
    bridges: Sequence[Bridge] = BRIDGES,
    since: date | None = None,
    measured: Sequence[str] = ALL_CHILDREN,
) -> None:
    """Load the referenced facts and code dimensions, then insert the missing bridge rows.

    The fact table includes link counts for ``bridges`` and measures from the ``measured`` tables.
    """
    measured = sorted({*measured, *(bridge.origin.name for bridge in bridges)})
    fact_load = partial(load_facts, draft, source, as_of, since, measured)
    code_loads = [
        partial(insert_members, draft, source, bridge.codes) for bridge in bridges
    ]
    run_concurrently(draft.spark, [fact_load, *code_loads])
    extend_bridges(draft, source, bridges, since)


def load_bridge_diagnoses(
    spark: SparkSession,
    source: SourceLike,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
    measured: Sequence[str] = (),
) -> DataFrame:
    """Load one row per fact and diagnosis, using the sequence from the first valid link."""
    tables, warehouse = open_load(spark, source, warehouse_dir)
    with checked_draft(warehouse) as draft:
        load_bridges(draft, tables, as_of, [DIAGNOSES], measured=measured)
    return DIAGNOSES.traced(draft)


def load_bridge_procedures(
    spark: SparkSession,
    source: SourceLike,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
    measured: Sequence[str] = (),
) -> DataFrame:
    """Load one row per fact and procedure, using the earliest procedure date."""
    tables, warehouse = open_load(spark, source, warehouse_dir)
    with checked_draft(warehouse) as draft:
        load_bridges(draft, tables, as_of, [PROCEDURES], measured=measured)
    return PROCEDURES.traced(draft)


def load_pair_counts(
    spark: SparkSession,
    source: SourceLike,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
    measured: Sequence[str] = (),
) -> DataFrame:
    """Rebuild the fact counts per (diagnosis, procedure) pair and return all pairs."""
    tables, warehouse = open_load(spark, source, warehouse_dir)
    with checked_draft(warehouse) as draft:
        load_bridges(draft, tables, as_of, measured=measured)
        rebuild_pair_counts(draft)
    return with_code_ids(draft[PAIR_COUNTS.name], draft)


def append_bridge_rows(
    spark: SparkSession,
    source: SourceLike,
    warehouse_dir: str,
    since: date | None = None,
    as_of: date | None = None,
    measured: Sequence[str] = (),
) -> DataFrame:
    """Append links that arrived on or after ``since`` to both bridges.

    Return all bridge rows, with the appended ones flagged by ``is_new``.
    """
    tables, warehouse = open_load(spark, source, warehouse_dir)
    before = warehouse.current()
    with checked_draft(warehouse) as draft:
        load_bridges(draft, tables, as_of, since=since, measured=measured)

    def build_output(name: str, bridge: Bridge) -> DataFrame:
        is_new = F.col(bridge.table.surrogate_key) > before.last_key(bridge.table)
        df = bridge.traced(draft).withColumnRenamed(f"{name}_id", "code_id")
        return df.withColumns({"bridge": F.lit(name), "is_new": is_new})

    return union_all(
        [build_output("diagnosis", DIAGNOSES), build_output("procedure", PROCEDURES)]
    ).select(
        "bridge",
        "encounter_id",
        "code_id",
        "diagnosis_sequence",
        "procedure_date_key",
        "is_new",
    )


def refresh_pair_counts(
    spark: SparkSession,
    source: SourceLike,
    warehouse_dir: str,
    since: date | None = None,
    as_of: date | None = None,
    measured: Sequence[str] = (),
) -> DataFrame:
    """Incrementally update the pair counts from new links and return the pairs that changed."""
    tables, warehouse = open_load(spark, source, warehouse_dir)
    before = warehouse.current()
    with checked_draft(warehouse) as draft:
        load_bridges(draft, tables, as_of, since=since, measured=measured)
        if PAIR_COUNTS.name not in draft:
            rebuild_pair_counts(draft)
    return diff_pair_counts(before, draft)
