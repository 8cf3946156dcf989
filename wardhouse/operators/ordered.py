"""Skew-tolerant running totals, lag/lead values, ranks and as-of joins.

A window partitioned by patient or department processes a whole group in one task. Here rows are
instead range partitioned evenly by (group, order), so a skewed group spans many partitions.
An ordinary window runs within each partition. At most one group crosses each partition boundary,
so the cross-partition state is a table of at most two rows per partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.numbers import coalesce_zero
from wardhouse.operators.frames import union_all
from wardhouse.sources.scratch import materialize

_ALL = "_all"
_GROUP = "_group"
_PIECE = "_piece"
_PLACE = "_place"

# ``monotonically_increasing_id`` stores the row number in these low bits, below the partition id.
_ROW_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over either the preceding or the following rows of a group."""

    value: Column | str
    over_frame: Callable[[Column | str], Column]
    over_piece: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    later_rows: bool = False


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum over the preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        F.sum,
        lambda local, carry: coalesce_zero(local) + coalesce_zero(carry),
    )


def sum_after(value: Column | str) -> RunningAggregate:
    """Sum over the following rows, defaulting to 0 if there are none."""
    return replace(sum_before(value), later_rows=True)


def min_before(value: Column | str) -> RunningAggregate:
    """Take the minimum over the preceding rows."""
    return RunningAggregate(value, F.min, F.min, F.least)


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum over the preceding rows."""
    return RunningAggregate(value, F.max, F.max, F.greatest)


def last_before(value: Column | str) -> RunningAggregate:
    """Take the last non-null value from the preceding rows."""
    return RunningAggregate(
        value,
        _last_non_null,
        lambda v: F.max_by(v, _position_if_not_null(v)),
        F.coalesce,
    )


def first_after(value: Column | str) -> RunningAggregate:
    """Take the first non-null value from the following rows."""
    return RunningAggregate(
        value,
        _last_non_null,
        lambda v: F.min_by(v, _position_if_not_null(v)),
        F.coalesce,
        later_rows=True,
    )


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates grouped by ``keys``, treating null as an ordinary key value.

    ``order`` should be unique within a group, since tied rows stay in the same partition. If
    ``keys`` is empty, all rows form one group.
    """
    if not keys:
        return with_running(
            rows.withColumn(_ALL, F.lit(0)), [_ALL], order, **columns
        ).drop(_ALL)
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    indexed_df = materialize(
        sorted_df.withColumn(_PLACE, F.monotonically_increasing_id())
    ).withColumns({_PIECE: F.shiftright(_PLACE, _ROW_BITS), _GROUP: F.struct(*keys)})
    joined_df = indexed_df.join(
        F.broadcast(_cross_partition_aggregates(indexed_df, columns)),
        [_PIECE, _GROUP],
        "left",
    )
    return joined_df.select(
        *rows.columns,
        *(
            agg.combine(
                _apply_window(agg, agg.value, [_PIECE, *keys], _PLACE), F.col(name)
            ).alias(name)
            for name, agg in columns.items()
        ),
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], score_column: str, id_column: str
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a higher ``score_column``.

    Each score's row count sorts after the rows with that score, so tied rows get the same rank.
    ``rows`` is read twice.
    """
    score_counts_df = rows.groupBy(*keys, score_column).agg(
        F.count("*").alias("_tally")
    )
    ranked_df = with_running(
        union_all([rows, score_counts_df]),
        keys,
        [F.desc(score_column), "_tally", id_column],
        _ahead=sum_before("_tally"),
    )
    return ranked_df.filter(F.isnull("_tally")).select(
        *rows.columns, (F.col("_ahead") + 1).alias("rank")
    )


def asof_join(
    rows: DataFrame,
    events_df: DataFrame,
    on: str,
    row_time: str,
    event_time: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Left join each row to the nearest event with the same key.

    Matches the last event at or before the row's time or, if ``forward`` is set, the first event
    strictly after it. ``events_df`` must have one row per key and time, and share only the join
    key column with ``rows``.
    """
    event_columns = [name for name in events_df.columns if name != on]
    timeline_df = union_all(
        [
            events_df.dropna(subset=[on, event_time]).select(
                on,
                F.col(event_time).alias("_time"),
                F.struct(*event_columns).alias("_event"),
            ),
            rows.withColumns(
                {"_time": F.col(row_time), "_row": F.xxhash64(*rows.columns)}
            ),
        ]
    )
    # Events have a null ``_row``, so they sort before rows with the same time.
    nearest_event = (first_after if forward else last_before)("_event")
    matched_df = with_running(
        timeline_df, [on], ["_time", "_row"], _match=nearest_event
    )
    return (
        matched_df.filter(F.isnotnull("_row"))
        .withColumn("_match", F.when(F.isnotnull("_time"), F.col("_match")))
        .select(*rows.columns, "_match.*")
    )


def _cross_partition_aggregates(
    indexed_df: DataFrame, columns: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the aggregates carried over from other partitions for groups that may span several.

    Only a group that starts a partition can span several, so the shuffle partition count bounds
    both those groups and the result, regardless of data size. Both are therefore safe to broadcast.
    """
    boundary_groups_df = indexed_df.filter(
        F.col(_PLACE) == F.shiftleft(_PIECE, _ROW_BITS)
    ).select(_GROUP)
    partition_aggs_df = (
        indexed_df.join(F.broadcast(boundary_groups_df), _GROUP, "left_semi")
        .groupBy(_PIECE, _GROUP)
        .agg(*(agg.over_piece(agg.value).alias(name) for name, agg in columns.items()))
    )
    return partition_aggs_df.select(
        _PIECE,
        _GROUP,
        *(
            _apply_window(agg, name, [_GROUP], _PIECE).alias(name)
            for name, agg in columns.items()
        ),
    )


def _apply_window(
    agg: RunningAggregate, value: Column | str, partition_by: list[str], order: str
) -> Column:
    direction = F.desc if agg.later_rows else F.asc
    window = Window.partitionBy(*partition_by).orderBy(direction(order))
    return agg.over_frame(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _last_non_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)


def _position_if_not_null(value: Column | str) -> Column:
    return F.when(F.isnotnull(value), F.col(_PLACE))
