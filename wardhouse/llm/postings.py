"""Find keys, such as shingles or MinHash bands, that are shared by different texts.

A text has hundreds of keys, few of which are shared. Shuffling one row per key would cost far more
than shuffling the texts, so keys are shuffled as packed arrays and only shared keys become rows.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardhouse.llm.arrays import (
    rebatch_by_bytes,
    flatten_bytes,
    run_start_mask,
    iter_run_slices,
)
from wardhouse.llm.frames import shard_count

# A posting is a (key, node) pair. These limits bound the memory of map and reduce tasks.
POSTINGS_PER_BLOCK = 1 << 20
POSTINGS_PER_SHARD = 1 << 21

# Returns a flat array of each text's distinct uint64 keys, and the key count per text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def find_shared_keys(
    texts: DataFrame, keys_of: KeyExtractor, num_postings: int
) -> DataFrame:
    """Return the (``key``, ``node``) rows of every key shared by two or more nodes.

    ``texts`` has a ``text`` column and its hash as ``node``. Duplicate texts are allowed; their
    output rows appear at most twice. ``num_postings`` estimates the total key count over all rows.
    """
    shards = shard_count(texts.sparkSession, num_postings, POSTINGS_PER_SHARD)
    packed_postings = texts.select("node", "text").mapInArrow(
        partial(_shard_postings, keys_of, shards),
        "shard int, proven boolean, keys binary, nodes binary",
    )
    return packed_postings.repartitionById(shards, "shard").mapInArrow(
        _reduce_postings, "key long, node long"
    )


def _blocks(
    keys_of: KeyExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of (keys, nodes) arrays, deduplicating texts within each block."""
    keys, nodes, seen = [], [], set()
    for chunk in rebatch_by_bytes(batches):
        chunk_nodes = chunk["node"].to_pylist()
        new_node_rows = {
            node: row for row, node in enumerate(chunk_nodes) if node not in seen
        }
        if not new_node_rows:
            continue
        seen.update(new_node_rows)
        chunk_keys, counts = keys_of(chunk["text"].take(list(new_node_rows.values())))
        keys.append(chunk_keys.view(np.int64))
        nodes.append(np.repeat(np.array(list(new_node_rows), np.int64), counts))
        if sum(map(len, keys)) + len(seen) >= POSTINGS_PER_BLOCK:
            block = np.concatenate(keys), np.concatenate(nodes)
            keys, nodes, seen = [], [], set()
            yield block
    if keys:
        yield np.concatenate(keys), np.concatenate(nodes)


def _shard_postings(
    keys_of: KeyExtractor, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack postings by shard, routing up to two per key and block to the key's own shard.

    Two postings are enough to prove that a key is shared. The rest skip that check and are salted
    across all shards, so even a hot key found in a third of the corpus causes no skew.
    """
    for keys, nodes in _blocks(keys_of, batches):
        order = np.argsort(keys)
        known_shared = np.zeros(len(keys), bool)
        known_shared[order[2:]] = keys[order[2:]] == keys[order[:-2]]
        bucket_ids = (
            np.where(known_shared, keys ^ nodes, keys) % shards * 2 + known_shared
        )
        # A stable sort keeps each node's postings together, which compresses well.
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(2 * shards)), kind="stable"
        )
        bucket_ids, keys, nodes = bucket_ids[order], keys[order], nodes[order]
        buckets = list(iter_run_slices(bucket_ids))
        bucket_ids = bucket_ids[run_start_mask(bucket_ids)]
        yield pa.record_batch(
            {
                "shard": pa.array(bucket_ids // 2, pa.int32()),
                "proven": bucket_ids % 2 == 1,
                "keys": pa.array(
                    [keys[bucket].tobytes() for bucket in buckets], pa.binary()
                ),
                "nodes": pa.array(
                    [nodes[bucket].tobytes() for bucket in buckets], pa.binary()
                ),
            }
        )


def _reduce_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers: dict[bool, list[np.ndarray]] = {}
    for batch in batches:
        flags = batch["proven"].to_numpy(zero_copy_only=False)
        for known_shared in (False, True):
            buffers.setdefault(known_shared, []).append(
                _unpack_postings(batch.filter(flags == known_shared))
            )
    for known_shared in list(buffers):
        postings = np.concatenate(buffers.pop(known_shared), axis=1)
        order = np.argsort(postings[0])
        postings = postings[
            :, order[_duplicate_mask(postings[0, order]) | known_shared]
        ]
        postings = postings[:, np.lexsort(postings[::-1])]
        keys, nodes = postings[
            :, run_start_mask(postings[0]) | run_start_mask(postings[1])
        ]
        is_shared = _duplicate_mask(keys) | known_shared
        yield pa.record_batch({"key": keys[is_shared], "node": nodes[is_shared]})


def _unpack_postings(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack(
        [flatten_bytes(batch[name])[0].view(np.int64) for name in ("keys", "nodes")]
    )


def _duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    starts = run_start_mask(sorted_values)
    return ~(starts & np.roll(starts, -1))
