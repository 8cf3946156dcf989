"""A Bloom filter cascade for exact membership tests over a known universe of keys.

The first level stores the listed keys. The second stores the first level's false positives from
the universe, the third stores the listed keys that match the second, and so on until no false
positives remain. A key is listed if it matches an odd number of levels before its first miss
(Larisch et al., "CRLite", 2017). Size is linear in the list and only logarithmic in the universe.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.arrays import (
    to_list_array,
    offsets_from_sizes,
    hash_strings,
    mix64,
    segment_sums,
)
from wardhouse.llm.frames import broadcast, apply_text_udf, text_or_empty, working_space
from wardhouse.sources.scratch import iterate, materialize

# Maximum size of a broadcast cascade.
MAX_BYTES = 1 << 28

# Upper bound across all levels, even if the universe is a billion times the size of the list.
_BYTES_PER_LISTED_KEY = 8

# Each hash halves a level's false positive rate. Fewer hashes would require many more levels.
_MIN_HASHES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` 64-bit ``words`` with ``hashes`` hashes derived from ``seed``."""

    seed: int
    hashes: int
    size: int
    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def bits_of(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys' word indices and bit masks for each hash function."""
        state = hash_strings(keys, self.seed)
        for _ in range(self.hashes):
            state = mix64(state + 1)
            yield ((state >> 6) % self.size).view(np.int64), (1 << (state & 63)).view(
                np.int64
            )

    def passes(self, keys: pa.Array) -> np.ndarray:
        return np.all(
            [self.words[indices] & masks for indices, masks in self.bits_of(keys)],
            axis=0,
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return whether each key is listed. Keys outside the universe may be false positives."""
        is_listed = np.zeros(len(keys), bool)
        active_indices = np.arange(len(keys))
        for level in self.levels:
            active_indices = active_indices[level.passes(keys.take(active_indices))]
            is_listed[active_indices] ^= True
        return is_listed

    def members(self, spark: SparkSession, keys: Column) -> Column:
        """Filter an array column to its listed keys, preserving order. Nulls are not allowed."""
        broadcast_cascade = broadcast(spark, self)

        def filter_listed_keys(key_lists: pa.Array) -> pa.Array:
            flat_keys = key_lists.flatten()
            is_listed = broadcast_cascade.value.contains(flat_keys)
            counts = segment_sums(
                is_listed, offsets_from_sizes(key_lists.value_lengths().to_numpy())
            )
            return to_list_array(
                flat_keys.filter(is_listed), offsets_from_sizes(counts)
            )

        return F.arrow_udf(filter_listed_keys, "array<string>")(keys)


def with_listed_keys(
    df: DataFrame,
    keys: Column,
    listed_df: DataFrame,
    output_col: str,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add ``output_col`` with the elements of ``keys`` found in ``listed_df``, preserving order.

    A list too large for one cascade of ``max_bytes`` is hash-partitioned into shards that fit.
    Each shard takes a separate pass over ``df``, so a task needs only one cascade at a time.
    """
    listed_df, universe = _normalize_keys(listed_df), df.select(F.explode(keys))
    num_shards = max(
        math.ceil(listed_df.distinct().count() * _BYTES_PER_LISTED_KEY / max_bytes), 1
    )
    shard_id = F.pmod(F.xxhash64("key"), F.lit(num_shards))
    pending_shards = [
        listed_df.filter(shard_id == shard) for shard in range(num_shards)
    ]

    def match_next_shard() -> Column:
        return build_cascade(pending_shards.pop(), universe, max_bytes).members(
            df.sparkSession, keys
        )

    def merge_next_shard(result: DataFrame) -> DataFrame:
        return result.withColumn(
            output_col,
            F.array_intersect(keys, F.concat(output_col, match_next_shard())),
        )

    result = df.withColumn(output_col, match_next_shard())
    return (
        iterate(result, merge_next_shard, until=lambda _: not pending_shards)
        if pending_shards
        else result
    )


def build_cascade(
    listed_df: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomCascade:
    """Build a cascade from two DataFrames of one string column, ignoring nulls and duplicates.

    The universe is scanned twice, but only keys that match the first level are shuffled, to
    separate listed keys from false positives. Each level's size is checked before it is built,
    and ``ValueError`` is raised if the cascade would exceed ``max_bytes``.
    """
    levels: list[BloomFilter] = []
    with working_space(listed_df.sparkSession):
        level_keys, probe_keys = materialize(
            _normalize_keys(listed_df).distinct()
        ), _normalize_keys(universe)
        while num_keys := level_keys.count():
            num_hashes = max(
                math.ceil(math.log2(1 + probe_keys.count() / num_keys)), _MIN_HASHES
            )
            level = BloomFilter(
                len(levels),
                num_hashes,
                math.ceil(num_keys * num_hashes / math.log(2) / 64),
            )
            if (
                8 * sum(bloom_filter.size for bloom_filter in (*levels, level))
                > max_bytes
            ):
                raise ValueError(
                    f"the cascade for this list needs more than {max_bytes} bytes"
                )
            levels.append(_populate_filter(level, level_keys))
            false_positives = _apply_bloom_filter(probe_keys, levels[-1])
            if len(levels) == 1:
                false_positives = false_positives.distinct().exceptAll(level_keys)
            level_keys, probe_keys = materialize(false_positives), level_keys
    return BloomCascade(tuple(levels))


def _normalize_keys(df: DataFrame) -> DataFrame:
    return df.toDF("key").dropna().select(text_or_empty("key").alias("key"))


def _populate_filter(level: BloomFilter, keys: DataFrame) -> BloomFilter:
    def emit_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, masks in level.bits_of(batch["key"]):
                yield pa.record_batch({"word": indices, "bit": masks})

    words_df = (
        keys.mapInArrow(emit_bit_masks, "word long, bit long")
        .groupBy("word")
        .agg(F.bit_or("bit"))
    )
    word_indices, word_values = (
        column.to_numpy() for column in words_df.toArrow().columns
    )
    words = np.zeros(level.size, np.int64)
    words[word_indices] = word_values
    return replace(level, words=words)


def _apply_bloom_filter(keys: DataFrame, level: BloomFilter) -> DataFrame:
    broadcast_filter = broadcast(keys.sparkSession, level)
    return keys.filter(
        apply_text_udf(
            lambda batch: pa.array(broadcast_filter.value.passes(batch)),
            "boolean",
            "key",
        )
    )
