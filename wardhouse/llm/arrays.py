"""Executor-side helpers for processing texts as flat arrays.

A batch of texts is stored as a single values array plus *offsets*: the start index of each text,
followed by the length of the values array.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate bytes of text that a task processes at a time, regardless of Spark's batch size.
CHUNK_BYTES = 1 << 19

WHITESPACE = " \t\n\v\f\r"

# SplitMix64 generator constants.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def offsets_from_sizes(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each text's values, or 0 if it has none."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def iter_run_slices(sorted_values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values."""
    run_offsets = [
        *np.flatnonzero(run_start_mask(sorted_values)).tolist(),
        len(sorted_values),
    ]
    return (slice(start, end) for start, end in pairwise(run_offsets))


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts that start within the same ``chunk_bytes``-sized byte range.

    Unused memory is released to the OS after the last slice. Workers are reused across tasks, so
    their allocators would otherwise retain the peak memory of any task they have run.
    """
    yield from iter_run_slices(
        offsets_from_sizes(pc.binary_length(texts).to_numpy() + 1)[:-1] // chunk_bytes
    )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` bytes of ``text`` each."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_text_slices(batch["text"], chunk_bytes)
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of the texts and their offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, offsets_from_sizes([len(text) for text in texts])


def dictionary_encode_parts(
    parts: pa.ListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the lists' non-empty strings as ``(dictionary, indices, offsets)``."""
    flat_parts = parts.flatten()
    non_empty = pc.binary_length(flat_parts).to_numpy() > 0
    encoded = flat_parts.filter(non_empty).dictionary_encode()
    offsets = offsets_from_sizes(non_empty)[
        offsets_from_sizes(parts.value_lengths().to_numpy())
    ]
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and encode with :func:`dictionary_encode_parts`."""
    return dictionary_encode_parts(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array([digest(value, seed) for value in values], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIXERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIXERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_tuples(columns: Sequence[np.ndarray] | np.ndarray) -> np.ndarray:
    """Combine the unsigned integer ``columns`` into one hash per row."""
    hashes = columns[0].astype(np.uint64)
    for column in columns[1:]:
        hashes *= _GAMMA
        hashes += column
    return mix64(hashes)


def hash_shingles(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's shingles of ``width`` consecutive values; return the hashes and offsets.

    A text shorter than ``width`` is padded to a single shingle, and an empty text has none.
    """
    sizes = np.diff(offsets)
    padded_sizes = np.where(sizes > 0, np.maximum(sizes, width), 0)
    values = np.insert(values, np.repeat(offsets[1:], padded_sizes - sizes), 0)
    num_windows = max(len(values) - width + 1, 0)
    hashes = hash_tuples(
        [values[shift : shift + num_windows] for shift in range(width)]
    )
    is_valid_start = np.ones(len(values), bool)
    is_valid_start[np.cumsum(padded_sizes)[sizes > 0, None] - np.arange(1, width)] = (
        False
    )
    return hashes[is_valid_start[:num_windows]], offsets_from_sizes(
        np.maximum(padded_sizes - width + 1, 0)
    )


def sorted_unique_per_text(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return each text's distinct values in ascending order."""
    sorted_segments = (
        np.sort(values[start:end]) for start, end in pairwise(offsets.tolist())
    )
    return [segment[run_start_mask(segment)] for segment in sorted_segments]


def word_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes."""
    vocabulary, word_ids, offsets = split_words(texts)
    return sorted_unique_per_text(
        *hash_shingles(hash_strings(vocabulary)[word_ids], offsets, width)
    )
