"""Quarantine tables that store rejected source rows in full, with their rejection reasons.

The quarantine is also the retry queue: a link that arrives before its encounter stays here until a
later load can resolve it. Most rejected rows are never resolved, so rows are partitioned by arrival
month, and a partition is rewritten only when the validation result of one of its rows changes.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardhouse.functions.dates import date_key, month_start
from wardhouse.functions.numbers import coalesce_zero
from wardhouse.model.table import INT, TEXT, Field, Layout, Table
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import semi_join, lacking_key
from wardhouse.operators.screening import REASONS, get_rejected_rows
from wardhouse.sources.reader import Source
from wardhouse.sources.warehouse import Draft, Snapshot

# Property storing, per source table, each parent's highest surrogate key as of the last retry.
RETRY_WATERMARK = "rejects_tried_up_to"

_REASONS_FIELD = Field(REASONS, ArrayType(TEXT), "Every rule that the row breaks.")
_MONTH_FIELD = Field(
    "arrival_month_key", INT, "Date key of the first day of the arrival month."
)


def quarantine_table(origin: Table) -> Table:
    """Return the quarantine table definition for a source table."""
    has_arrival_time = "arrived_at" in origin.columns
    return Table(
        f"rejected_{origin.name}",
        f"Rows of {origin.name} that could not be loaded.",
        (*origin.fields, _REASONS_FIELD, *([_MONTH_FIELD] if has_arrival_time else [])),
        natural_key=origin.natural_key,
        layout=Layout(partition_by=_MONTH_FIELD.name if has_arrival_time else None),
    )


def replace(draft: Draft, origin: Table, screened: DataFrame) -> None:
    """Overwrite the quarantine with the rejected rows of an entire source table."""
    draft.replace(quarantine_table(origin), _build_quarantine_rows(origin, screened))


def replace_if_changed(draft: Draft, origin: Table, screened: DataFrame) -> None:
    """Like :func:`replace`, but skip the write if the rejected rows and reasons are unchanged."""
    table = quarantine_table(origin)
    draft.revise(table, draft.read(table), _build_quarantine_rows(origin, screened))


def record(
    draft: Draft, origin: Table, screened: DataFrame, examined: DataFrame
) -> None:
    """Replace quarantined rows for the ids in ``examined`` with those rejected in ``screened``."""
    table = quarantine_table(origin)
    existing = draft.matching(table, examined.select(*origin.natural_key))
    draft.revise(table, existing, _build_quarantine_rows(origin, screened))


def add(draft: Draft, origin: Table, screened: DataFrame) -> None:
    """Quarantine rows that are permanently rejected for their own values, skipping duplicates."""
    draft.insert_absent(
        quarantine_table(origin), _build_quarantine_rows(origin, screened).distinct()
    )


def get_pending_ids(
    star: Snapshot, source: Source, origin: Table, since: date | None
) -> DataFrame:
    """Return the ids of rows that arrived on or after ``since``, plus all quarantined ids.

    Use this for tables whose rows may be corrected in place in the source.
    """
    pending_dfs = source.arrived(since=since)[origin.name], star.read(
        quarantine_table(origin)
    )
    return union_all(df.select(*origin.natural_key) for df in pending_dfs)


def get_pending_rows(
    star: Snapshot,
    source: Source,
    origin: Table,
    since: date | None,
    parents: Sequence[Table],
) -> DataFrame:
    """Return rows that arrived on or after ``since``, plus quarantined rows with a new parent.

    Surrogate keys increase monotonically, so new parents are those above the watermark last set by
    :func:`update_retry_watermark`, regardless of which job added them.
    """
    new_rows = source.arrived(since=since)[origin.name]
    if not star.folders(quarantine_table(origin).name):
        return new_rows
    quarantined = star.read(quarantine_table(origin)).select(*origin.columns)
    watermarks = star.properties.get(RETRY_WATERMARK, {}).get(origin.name, {})

    def get_retryable_rows(parent: Table) -> DataFrame:
        new_parents = star.read(parent).filter(
            F.col(parent.surrogate_key) > watermarks.get(parent.name, 0)
        )
        return semi_join(quarantined, new_parents.select(*parent.natural_key))

    retryable = union_all(map(get_retryable_rows, parents)).distinct()
    return new_rows.unionByName(
        lacking_key(retryable, new_rows.select(*origin.natural_key))
    )


def update_retry_watermark(
    draft: Draft, origin: Table, parents: Sequence[Table]
) -> None:
    """Record that quarantined rows have been retried against all current rows of ``parents``."""
    last_keys = {parent.name: draft.last_key(parent) for parent in parents}
    draft.properties.setdefault(RETRY_WATERMARK, {})[origin.name] = last_keys


def _build_quarantine_rows(origin: Table, screened: DataFrame) -> DataFrame:
    table = quarantine_table(origin)
    rejected = get_rejected_rows(screened)
    if table.layout.partition_by:
        rejected = rejected.withColumn(
            _MONTH_FIELD.name, coalesce_zero(date_key(month_start("arrived_at")))
        )
    return rejected.select(*table.columns)
