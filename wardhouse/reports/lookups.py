"""Look up stored encounters by id, diagnosis or procedure without full table scans.

Bridge files are sorted by code, so a code lookup skips most of them using min/max statistics. The
months of the matching rows then prune the fact table's partitions. Lookups by encounter id, and
from a fact row to its codes, rely on Bloom filters. When there are too many keys for those, rows
are filtered during the scan so that few non-matching rows are shuffled.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.model.star import DIM_PATIENT, FACT, FACT_KEY, MONTH
from wardhouse.model.table import Table
from wardhouse.operators.frames import literal_frame, union_all
from wardhouse.operators.joins import key_pushdown_predicate, lookup
from wardhouse.plans.bridges import BRIDGES, DIAGNOSES, PROCEDURES, Bridge
from wardhouse.plans.facts import with_source_ids
from wardhouse.plans.marts import open_star
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Snapshot


def look_up_encounters(
    spark: SparkSession,
    warehouse_dir: str,
    encounter_ids: Sequence[int] | DataFrame = (),
    diagnoses: Sequence[str] = (),
    procedures: Sequence[str] = (),
) -> DataFrame:
    """Return fact rows matching the ids or codes, once per lookup type, with all of their codes.

    A code pattern is an exact value (``J18.9``), a prefix (``J18*``), or a range with an
    exclusive upper bound (``1000..1100``).
    """
    star = open_star(spark, None, warehouse_dir, measured=["billing"])
    if not isinstance(encounter_ids, DataFrame):
        encounter_ids = literal_frame(
            spark, [{"id": id_} for id_ in encounter_ids], "id bigint"
        )
    ids = materialize(encounter_ids.toDF("encounter_id").distinct())
    matches = {"encounter": lookup_by_keys(star, FACT, ids)}
    if diagnoses:
        matches["diagnosis"] = _facts_with_code(
            star, DIAGNOSES, _matches_any_pattern("icd10_code", diagnoses)
        )
    if procedures:
        matches["procedure"] = _facts_with_code(
            star, PROCEDURES, _matches_any_pattern("cpt_code", procedures)
        )
    fact_cols = (FACT_KEY, MONTH, "encounter_id", "patient_key", "encounter_date_key")
    facts = union_all(
        df.withColumn("lookup", F.lit(name)) for name, df in matches.items()
    )
    facts = materialize(facts.select("lookup", *fact_cols, "total_allowed_amount"))
    patients = lookup_by_keys(star, DIM_PATIENT, facts.select("patient_key"))
    enriched = lookup(
        facts, patients.select("patient_key", "patient_id"), "patient_key"
    )
    for bridge in BRIDGES:
        enriched = enriched.join(_code_lists(star, bridge, facts), FACT_KEY, "left")
    return enriched.select(
        "lookup",
        "encounter_id",
        "patient_id",
        "encounter_date_key",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("diagnosis_ids", "procedure_ids")
        ),
        "total_allowed_amount",
    )


def lookup_by_keys(star: Snapshot, table: Table, keys: DataFrame) -> DataFrame:
    """Return the rows matching ``keys``, with predicate pushdown on the first key column."""
    return star.sifted(table, keys).filter(
        key_pushdown_predicate(keys.select(keys.columns[0]))
    )


def _matches_any_pattern(column: str, patterns: Sequence[str]) -> Column:
    def matches_pattern(pattern: str) -> Column:
        start, separator, end = pattern.partition("..")
        if separator:
            return (code >= start) & (code < end)
        return (
            code.startswith(pattern[:-1]) if pattern.endswith("*") else code == pattern
        )

    code = F.col(column)
    return reduce(or_, map(matches_pattern, patterns))


def _facts_with_code(star: Snapshot, bridge: Bridge, predicate: Column) -> DataFrame:
    code_dim = bridge.codes.table
    links = lookup_by_keys(
        star,
        bridge.table,
        star[code_dim.name].filter(predicate).select(code_dim.surrogate_key),
    )
    return lookup_by_keys(
        star, FACT, materialize(links.select(FACT_KEY, MONTH).distinct())
    )


def _code_lists(star: Snapshot, bridge: Bridge, facts: DataFrame) -> DataFrame:
    (id_col,) = bridge.codes.table.natural_key
    links = lookup_by_keys(star, bridge.table, facts.select(FACT_KEY, MONTH))
    code_ids = F.sort_array(F.collect_set(id_col)).alias(f"{id_col}s")
    return (
        with_source_ids(links, star, bridge.codes.table).groupBy(FACT_KEY).agg(code_ids)
    )
