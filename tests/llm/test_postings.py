from collections import Counter

import numpy as np
import pyarrow as pa

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_dataframe
from wardhouse.llm import postings

# Each text has the hot key 0, a key shared with an adjacent node, and a unique key.
TEXTS = [(node, f"0 {1_000 + node // 2} {10_000 + node}") for node in range(601)]


def make_key_extractor():
    def extract_keys(texts):
        keys = [np.array(text.split(), np.uint64) for text in texts.to_pylist()]
        return np.concatenate(keys), np.array([len(text_keys) for text_keys in keys])

    return extract_keys


def test_returns_only_keys_shared_by_multiple_nodes(spark):
    texts_df = make_dataframe(spark, TEXTS * 3, "node long, text string").repartition(3)
    all_postings = [(int(key), node) for node, text in TEXTS for key in text.split()]
    node_counts = Counter(key for key, _ in all_postings)
    expected = [(key, node) for key, node in all_postings if node_counts[key] > 1]
    actual = Counter(
        collect_sorted_rows(
            postings.find_shared_keys(texts_df, make_key_extractor(), 2_000)
        )
    )
    assert set(actual) == set(expected)
    assert all(count <= (2 if key == 0 else 1) for (key, _), count in actual.items())


def test_hot_key_does_not_skew_shards():
    batch = pa.record_batch(list(map(list, zip(*TEXTS))), names=["node", "text"])
    shard_sizes = Counter()
    for output_batch in postings._shard_postings(
        make_key_extractor(), 16, iter([batch])
    ):
        for record in output_batch.to_pylist():
            shard_sizes[record["shard"]] += len(record["keys"])
    assert max(shard_sizes.values()) < 1.2 * shard_sizes.total() / 16
