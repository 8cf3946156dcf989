"""Surrogate key assignment, sharding and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A shard spans at least 2 ** 17 ids, and each doubling of the id range adds at most 2 ** 7 shards.
_BLOCK_BITS, _SHARD_BITS = 17, 7


def assign_surrogate_keys(df: DataFrame, key_column: str, last_key: int) -> DataFrame:
    """Fill nulls in ``key_column`` with unique surrogate keys greater than ``last_key``.

    Each task assigns keys from its own range, which avoids a shuffle but leaves gaps. Assignment
    is nondeterministic across task retries. Keys must therefore be assigned as the last step
    before a write, which commits one attempt per task, and only be used after reading them back
    from the written files.
    """
    new_key = F.monotonically_increasing_id() + (last_key + 1)
    keyed_df = df.withColumn(key_column, F.coalesce(key_column, new_key))
    return keyed_df.withMetadata(key_column, df.schema[key_column].metadata)


def shard_id(id_column: str) -> Column:
    """Compute the range-based shard of an id. Growing ids fill new shards, not older ones.

    Ranges widen as ids grow, like the spacing between floating-point numbers, so there are at most
    a few thousand shards, however sparse the ids are.
    """
    block = F.shiftright(id_column, _BLOCK_BITS)
    magnitude = F.greatest(block, F.bitwise_not(block))
    exponent = F.greatest(F.floor(F.log2(magnitude + 0.5)) - _SHARD_BITS, F.lit(0))
    shard = (
        exponent * 2**_SHARD_BITS + F.floor(magnitude / F.pow(2, exponent))
    ).cast("int")
    return F.when(block < 0, F.bitwise_not(shard)).otherwise(shard)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order``. Nulls sort first.

    Unlike a ``row_number`` window, this partially aggregates hot keys before the shuffle.
    """
    return _deduplicate_by_key(df, keys, F.min(_sort_struct(df, keys, order)))


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row by ``order``. Nulls sort first."""
    return _deduplicate_by_key(df, keys, F.max(_sort_struct(df, keys, order)))


def _sort_struct(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(
        *order, *(name for name in df.columns if name not in (*keys, *order))
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column
) -> DataFrame:
    deduped_df = df.groupBy(*keys).agg(row_agg.alias("_row"))
    return deduped_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
