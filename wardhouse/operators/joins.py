"""Equi-joins that stay eligible for Spark's skew join optimization.

Adaptive query execution (AQE) broadcasts the right side if runtime statistics show it is small.
Otherwise it splits a skewed left partition across several tasks, but only if both sides come
directly from a shuffle and nothing downstream relies on the join's partitioning. Grouping by the
join key just before or after the join silently disables this optimization.

These joins compare ``greatest(key, key)``. It equals the key, but no other operator is partitioned
by that expression, so the join always gets its own shuffles and skewed partitions can be split.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_IN_LIST_KEYS = 1_000

# Row limit for broadcasting a table of a few key columns; above it, Spark picks the join strategy.
MAX_BROADCAST_MEMBERS = 2_000_000

# A million 64-bit words. A prime far from any power of two avoids collisions of evenly spaced ids.
BITMAP_FILTER_BITS = 64_000_031


def lookup(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``lookup_df``, which has few rows per key."""
    aliases = {key: f"_other_{key}" for key in ([on] if isinstance(on, str) else on)}
    keys_equal = [
        f"greatest({key}, {key}) = greatest({alias}, {alias})"
        for key, alias in aliases.items()
    ]
    # Add the not-null filters that Spark would infer from a plain equality and push down to scans.
    not_null = [f"{name} IS NOT NULL" for name in (*aliases, *aliases.values())]
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(aliases),
        F.expr(" AND ".join(keys_equal + not_null)),
        how,
    )
    return joined_df.drop(*aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to stored data based on row count, for joins that use only its keys."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_MEMBERS else df


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match one of the distinct rows of ``keys`` on all of its columns."""
    return lookup(rows, keys, keys.columns, "left_semi")


def lacking_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys`` (left anti join)."""
    return lookup(rows, keys, keys.columns, "left_anti")


def key_range_predicate(keys: DataFrame) -> Column:
    """Build a predicate matching rows within the min/max range of any column of ``keys``.

    Ids increase over time, so this lets a scan skip files older than an incremental batch.
    """
    ranges = keys.agg(
        *(F.array(F.min(key), F.max(key)) for key in keys.columns)
    ).first()
    return reduce(
        or_, (F.col(key).between(*bounds) for key, bounds in zip(keys.columns, ranges))
    )


def key_pushdown_predicate(keys: DataFrame) -> Column:
    """Build a predicate matching every value in single-column ``keys``, minimizing false positives.

    Uses an IN list, which Bloom filters can test, for up to :data:`MAX_IN_LIST_KEYS` values, and
    falls back to a min/max range above that.
    """
    values = [value for (value,) in keys.dropna().distinct().take(MAX_IN_LIST_KEYS + 1)]
    if len(values) > MAX_IN_LIST_KEYS:
        return key_range_predicate(keys)
    return F.col(keys.columns[0]).isin(values)


def build_bitmap_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that drops most rows whose id is not in ``keys``, without shuffling them.

    A join against too many keys to broadcast shuffles every row, however few of them match.
    Here each key sets one of :data:`BITMAP_FILTER_BITS` bits, so the broadcast size is bounded.
    Collisions cause false positives, so an exact join must follow. The transform is a no-op if the
    keys are few enough for that join to broadcast, or so many that they would saturate the bitmap.
    """
    (key,) = keys.columns
    if not MAX_IN_LIST_KEYS < keys.count() < BITMAP_FILTER_BITS:
        return lambda rows: rows
    bit_index = f"pmod({key}, {BITMAP_FILTER_BITS})"
    word = f"shiftright({bit_index}, 6)"
    bit = f"shiftleft(1L, int({bit_index} & 63))"
    masks_df = keys.groupBy(F.expr(f"{word} AS _word")).agg(
        F.expr(f"bit_or({bit}) AS _mask")
    )
    is_set = F.expr(f"{word} = _word AND ({bit} & _mask) <> 0")
    return lambda rows: rows.join(F.broadcast(masks_df), is_set, "left_semi")


def unseen(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Anti join a small incremental batch against a large key history, as in :func:`lacking_key`.

    An anti join cannot broadcast its left side and would shuffle the whole history, so the
    single-column history is first filtered to the batch's keys. ``rows`` is read three times.
    """
    keys_df = rows.select(*seen.columns)
    return lacking_key(
        rows, semi_join(seen.filter(key_range_predicate(keys_df)), keys_df)
    )
