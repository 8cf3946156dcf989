"""Bottom-k sketches: a text's fingerprint is the ``size`` smallest hashes of its word shingles.

The smallest hashes are a uniform sample of the distinct shingles, and sampling is consistent across
texts. Sketches can therefore estimate set overlap and be merged into the sketch of a union. All
estimates are exact when the union has fewer than ``size`` shingles.

A sketch is an ascending ``array<long>``. Sketches are comparable only if they were built with the
same size and shingle width.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.arrays import to_list_array, offsets_from_sizes, word_shingle_sets
from wardhouse.llm.frames import apply_text_udf

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

# Hashes are uniformly distributed between 0 and this value.
_HASH_RANGE = float(1 << 63)


def sketch(
    text: Column | str, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a deterministic sketch of a text of any length.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    produces one shingle. A null text, or one with no words, produces an empty sketch.
    """
    if size < 2 or shingle_words < 1:
        raise ValueError(
            "a sketch holds at least two hashes, and a shingle at least one word"
        )

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sketches = [hashes[:size] for hashes in word_shingle_sets(texts, shingle_words)]
        offsets = offsets_from_sizes([len(hashes) for hashes in sketches])
        return to_list_array((np.concatenate(sketches) >> 1).view(np.int64), offsets)

    return apply_text_udf(compute_sketches, "array<long>", text)


def union_sketches(
    left: Column | str, right: Column | str, size: int = SKETCH_SIZE
) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def merge_sketches(
    df: DataFrame, key: str, column: str = "sketch", size: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches by ``key``, for example chapters by book or documents by source.

    The result equals the full text's sketch if the parts overlap by one word less than a shingle.
    Null keys form their own group, null sketches are treated as empty, and duplicates have no
    effect. Each task emits at most ``size`` hashes per key, so a key may have any number of rows.
    """
    hash_window = Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    return (
        df.select(F.col(key).alias("key"), F.explode_outer(column).alias("hash"))
        .distinct()
        .withColumn("rank", F.row_number().over(hash_window))
        .filter(F.col("rank") <= size)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")))
        .toDF(key, column)
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SKETCH_SIZE
) -> Column:
    """Estimate Jaccard similarity, from 0 to 1. Two empty sketches have a similarity of 1."""
    sample = union_sketches(left, right, size)
    overlap = F.array_intersect(sample, F.array_intersect(left, right))
    return F.when(F.size(sample) == 0, 1.0).otherwise(
        F.array_size(overlap) / F.array_size(sample)
    )


def estimate_containment(
    part: Column | str, whole: Column | str, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``part``'s shingles contained in ``whole``; 1 if ``part`` is empty.

    Returns null if ``whole`` is so much larger that all its sampled hashes are below ``part``'s.
    """
    covered = F.filter(
        part, lambda value: F.coalesce(value <= F.get(whole, size - 1), F.lit(True))
    )
    ratio = F.try_divide(
        F.array_size(F.array_intersect(part, whole)), F.array_size(covered)
    )
    return F.when(F.size(part) == 0, 1.0).otherwise(ratio)


def estimate_distinct_shingles(hashes: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count, with relative standard error ``1 / sqrt(size - 2)``."""
    estimate = (size - 1) * _HASH_RANGE / F.get(hashes, size - 1)
    return F.coalesce(estimate, F.array_size(hashes).cast("double"))


def sketch_to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    digits = F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(digits, ""))
