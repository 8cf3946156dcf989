"""Maintain the aggregate table of fact counts per diagnosis-procedure pair."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.model.star import (
    BRIDGE_DIAGNOSES,
    BRIDGE_PROCEDURES,
    DIM_DIAGNOSIS,
    DIM_PROCEDURE,
    FACT_KEY,
    MONTH,
    PAIR_COUNTS,
)
from wardhouse.model.table import Table
from wardhouse.operators.pairs import (
    add_counts,
    build_baskets,
    count_pair_changes,
    count_pairs,
)
from wardhouse.plans.facts import with_source_ids
from wardhouse.session import run_concurrently
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Snapshot

COUNT = "encounter_count"

_BRIDGES = (BRIDGE_DIAGNOSES, BRIDGE_PROCEDURES)


def pair_counts(star: Snapshot) -> DataFrame:
    """Count facts per diagnosis key and procedure key from the bridge tables."""
    codes = [star.read(bridge).select(*bridge.natural_key) for bridge in _BRIDGES]
    return count_pairs(build_baskets(*codes, FACT_KEY, by_item=True), FACT_KEY, COUNT)


def rebuild_pair_counts(draft: Draft) -> None:
    """Recompute and overwrite the pair counts from the draft's bridge tables."""
    draft.replace(PAIR_COUNTS, pair_counts(draft))


def adjust_pair_counts(
    draft: Draft,
    before: Snapshot,
    facts: DataFrame,
    appended: Mapping[Table, DataFrame] | None = None,
) -> None:
    """Incrementally update pair counts for ``facts`` whose bridge rows changed since ``before``.

    Only pairs added to or removed from those facts are counted. The table is then fully rewritten,
    since its size is bounded by the two code lists regardless of the number of encounters. For
    append-only changes, pass the new rows as ``appended`` to avoid a second bridge table scan.
    """
    if PAIR_COUNTS.name not in draft:
        return
    fact_keys = materialize(facts.select(FACT_KEY, MONTH).distinct())
    if fact_keys.isEmpty():
        return

    def read_old_and_new_codes(bridge: Table) -> tuple[DataFrame, DataFrame]:
        old = before.matching(bridge, fact_keys).select(*bridge.natural_key)
        if appended is None:
            return old, draft.matching(bridge, fact_keys).select(*bridge.natural_key)
        old = materialize(old)
        return old, old.union(
            appended.get(bridge, old.limit(0)).select(*bridge.natural_key)
        )

    old_codes, new_codes = zip(
        *run_concurrently(
            draft.spark,
            [partial(read_old_and_new_codes, bridge) for bridge in _BRIDGES],
        )
    )
    deltas = count_pair_changes(old_codes, new_codes, FACT_KEY, COUNT)
    draft.replace(PAIR_COUNTS, add_counts([draft[PAIR_COUNTS.name], deltas], COUNT))


def with_code_ids(pairs: DataFrame, star: Snapshot) -> DataFrame:
    """Replace each pair's surrogate keys with ``diagnosis_id`` and ``procedure_id``."""
    measure_cols = pairs.drop(*PAIR_COUNTS.natural_key).columns
    pairs_with_ids = with_source_ids(pairs, star, DIM_DIAGNOSIS, DIM_PROCEDURE)
    return pairs_with_ids.select("diagnosis_id", "procedure_id", *measure_cols)


def diff_pair_counts(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return pairs whose count differs between two snapshots, treating missing pairs as 0."""
    previous = before.read(PAIR_COUNTS).withColumnRenamed(COUNT, "previous_count")
    joined = previous.join(
        after.read(PAIR_COUNTS), list(PAIR_COUNTS.natural_key), "full"
    ).fillna(0)
    return with_code_ids(joined.filter(F.col("previous_count") != F.col(COUNT)), after)
