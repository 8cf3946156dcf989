"""Write-audit-publish: run integrity checks on every load before it is visible to readers."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.model.star import DIM_PATIENT, FACT, FACT_KEY, MONTH, STAR_TABLES
from wardhouse.model.table import TEXT, Table
from wardhouse.operators.constraints import (
    UniqueKey,
    count_orphans,
    count_repeated_ids,
    count_duplicate_int_keys,
    count_repeats,
    has_orphans,
)
from wardhouse.operators.frames import literal_frame, union_all
from wardhouse.operators.joins import semi_join, key_range_predicate, lacking_key
from wardhouse.operators.screening import REASONS, not_null_rules, range_rules, screen
from wardhouse.plans.measures import stored_fact_table
from wardhouse.plans.persons import MERGED_PATIENTS, survivor_keys
from wardhouse.session import run_concurrently
from wardhouse.sources import files
from wardhouse.sources.reader import Source, SourceLike, open_source
from wardhouse.sources.scratch import scratch_scope
from wardhouse.sources.warehouse import Draft, Snapshot, Warehouse

_VIOLATION_SCHEMA = "table_name string, rule string, violation_count bigint"


class Violation(NamedTuple):
    """A violated rule and the number of rows that violate it."""

    table_name: str
    rule: str
    violation_count: int

    def __str__(self) -> str:
        return f"{self.table_name}: {self.rule} ({self.violation_count} rows)"


class IntegrityError(RuntimeError):
    """A load violated a star schema constraint and was not published."""


def open_load(
    spark: SparkSession, source: SourceLike, warehouse_dir: str | None
) -> tuple[Source, Warehouse]:
    """Open the source and target warehouse of a load.

    Without ``warehouse_dir``, the warehouse is temporary and lasts until the application exits.
    """
    return open_source(spark, source), Warehouse(spark, warehouse_dir)


@contextmanager
def checked_draft(warehouse: Warehouse) -> Iterator[Draft]:
    """Yield a draft that is verified and published on success, and discarded on failure."""
    draft = warehouse.draft()
    baseline = draft.freeze()
    with scratch_scope(warehouse.spark):
        yield draft
    verify(draft, baseline)
    draft.publish()


def verify(star: Snapshot, sound: Snapshot | None = None) -> None:
    """Check required columns, ranges, surrogate and natural keys, and foreign keys.

    If ``sound``, an earlier snapshot known to be valid, is given, only rows written since then are
    checked, against each other and against existing rows whose keys they could duplicate.
    Violations are recorded for :func:`read_violations` and raise :class:`IntegrityError`.
    """
    sound = sound or star.warehouse.at(0)
    rows = {
        name: df
        for name, df in star.written_since(sound).items()
        if name in STAR_TABLES
    }
    children = {name: df for name, df in rows.items() if STAR_TABLES[name].foreign_keys}
    checks = [
        partial(_count_row_violations, star, rows),
        partial(_count_duplicate_keys, star, sound, rows),
    ]
    if children:
        checks.append(partial(_count_orphan_keys, star, children, FACT.name in sound))

    def run_check(check: Callable[[], DataFrame]) -> list[Violation]:
        failed_rules = check().filter("violation_count > 0").select(*Violation._fields)
        return [Violation(*row) for row in failed_rules.collect()]

    jobs = [partial(run_check, check) for check in checks] if rows else []
    if violations := sorted(chain(*run_concurrently(star.spark, jobs))):
        records = [
            {"version": star.version, **violation._asdict()} for violation in violations
        ]
        files.append_text(
            star.spark, _violations_folder(star.warehouse), json.dumps(records)
        )
        raise IntegrityError("; ".join(map(str, violations)))


def read_violations(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the violations from the most recent failed check, with their row counts."""
    payload = files.read_latest_text(
        spark, _violations_folder(Warehouse(spark, warehouse_dir))
    )
    return literal_frame(
        spark, json.loads(payload or "[]"), f"version int, {_VIOLATION_SCHEMA}"
    )


def _violations_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/_broken_rules"


def _count_row_violations(star: Snapshot, rows: Mapping[str, DataFrame]) -> DataFrame:
    def find_violations(table: Table) -> DataFrame:
        rules = not_null_rules(table.required_columns) | range_rules(table)
        return screen(rows[table.name], rules).select(
            F.lit(table.name).alias("table_name"), F.explode(REASONS).alias("rule")
        )

    tables = STAR_TABLES | {FACT.name: stored_fact_table(star)}
    grouped = union_all(find_violations(tables[name]) for name in rows).groupBy(
        "table_name", "rule"
    )
    return grouped.agg(F.count("*").alias("violation_count"))


def _count_duplicate_keys(
    star: Snapshot, sound: Snapshot, rows: Mapping[str, DataFrame]
) -> DataFrame:
    """Count duplicate keys, using blocks of adjacent values for integers and group-by for text."""
    id_candidates = {}
    natural_key_candidates = {}
    id_keys = []
    composite_keys = []
    text_keys = []
    for name, new_rows in rows.items():
        table = STAR_TABLES[name]
        first_field, *other_fields = table.pick(*table.natural_key)
        id_candidates[name] = (
            _duplicate_key_candidates(star, sound, table, new_rows)
            if name in sound
            else new_rows
        )
        if table.surrogate_key:
            id_keys.append(UniqueKey(name, (table.surrogate_key,)))
        if other_fields or first_field.dtype == TEXT:
            (composite_keys if other_fields else text_keys).append(
                UniqueKey(name, table.natural_key)
            )
            natural_key_candidates[name] = new_rows
            if name in sound:
                key_prefixes = new_rows.select(first_field.name).distinct()
                natural_key_candidates[name] = union_all(
                    [new_rows, semi_join(star.kept_beside(sound, name), key_prefixes)]
                )
        else:
            id_keys.append(UniqueKey(name, table.natural_key))
    counts = [count_repeated_ids(id_candidates, id_keys)] if id_keys else []
    if composite_keys:
        counts.append(count_duplicate_int_keys(natural_key_candidates, composite_keys))
    if text_keys:
        counts.append(count_repeats(natural_key_candidates, text_keys))
    return union_all(counts).withColumn("rule", F.concat(F.lit("repeated "), "rule"))


def _duplicate_key_candidates(
    star: Snapshot, sound: Snapshot, table: Table, new_rows: DataFrame
) -> DataFrame:
    """Return the new rows plus the existing rows that could have the same keys."""
    if table == FACT:
        # An encounter may be duplicated in another month; every other key determines its partition.
        return star[FACT.name].filter(
            key_range_predicate(new_rows.select("encounter_id", FACT_KEY))
        )
    return star.partitions_written_since(sound, table.name)


def _has_orphan_keys(star: Snapshot, children: Mapping[str, DataFrame]) -> bool:
    """Return whether any foreign key references a missing parent row.

    Facts are looked up in the month that the child row references; other partitions are pruned.
    """

    def unpivot_keys(rows: DataFrame, parent_by_column: Mapping[str, str]) -> DataFrame:
        stack_args = ", ".join(
            f"{list(STAR_TABLES).index(parent)}, bigint({column}), "
            + (f"unix_date({MONTH})" if parent == FACT.name else "0")
            for column, parent in parent_by_column.items()
        )
        return rows.selectExpr(
            f"stack({len(parent_by_column)}, {stack_args}) AS (parent, id, month)"
        )

    foreign_keys = {
        name: {f.name: f.parent for f in STAR_TABLES[name].foreign_keys}
        for name in children
    }
    parents = {
        p: star.read(STAR_TABLES[p])
        for keys in foreign_keys.values()
        for p in keys.values()
    }
    if FACT.name in parents:
        bridges = [
            children[name]
            for name, keys in foreign_keys.items()
            if FACT.name in keys.values()
        ]
        months = union_all(rows.select(MONTH) for rows in bridges).distinct().collect()
        parents[FACT.name] = parents[FACT.name].filter(
            F.col(MONTH).isin([month for (month,) in months])
        )
    if DIM_PATIENT.name in parents:
        parents[DIM_PATIENT.name] = _exclude_merged_patients(
            parents[DIM_PATIENT.name], star
        )
    return has_orphans(
        union_all(
            unpivot_keys(children[name], keys) for name, keys in foreign_keys.items()
        ),
        union_all(
            unpivot_keys(rows, {STAR_TABLES[name].primary_key: name})
            for name, rows in parents.items()
        ),
    )


def _exclude_merged_patients(patients: DataFrame, star: Snapshot) -> DataFrame:
    if MERGED_PATIENTS.name not in star:
        return patients
    return lacking_key(patients, survivor_keys(star).select("patient_key"))


def _count_orphan_keys(
    star: Snapshot, children: Mapping[str, DataFrame], is_increment: bool
) -> DataFrame:
    if not _has_orphan_keys(star, children):
        return literal_frame(star.spark, [], _VIOLATION_SCHEMA)
    referenced_keys = defaultdict(list)
    for name, rows in children.items():
        for field in STAR_TABLES[name].foreign_keys:
            parent = STAR_TABLES[field.parent]
            keys = rows.select(field.name, *([MONTH] if parent == FACT else []))
            referenced_keys[parent].append(
                keys.withColumnRenamed(field.name, parent.primary_key)
            )
    parents = {}
    for parent, keys in referenced_keys.items():
        # On incremental loads, filter large tables to the referenced keys to avoid a full shuffle.
        if is_increment and parent in (FACT, DIM_PATIENT):
            parents[parent.name] = star.matching(parent, union_all(keys).distinct())
        else:
            parents[parent.name] = star.read(parent)
        if parent == DIM_PATIENT:
            parents[parent.name] = _exclude_merged_patients(parents[parent.name], star)
    rule = F.concat(F.lit("dangling "), "column_name")
    return count_orphans(children, parents, STAR_TABLES).withColumn("rule", rule)
