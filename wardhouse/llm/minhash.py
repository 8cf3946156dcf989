"""MinHash LSH banding over the character shingles of short texts.

Signatures use one-permutation hashing: each shingle is hashed once, the hash selects a bin, and
each bin keeps its minimum. An empty bin copies the first non-empty bin in its own fixed random
probe order; see Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing"
(2017). The probability that two signatures match in a bin then equals their Jaccard similarity.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardhouse.llm.arrays import (
    WHITESPACE,
    flatten_code_points,
    hash_tuples,
    mix64,
    hash_shingles,
    sorted_unique_per_text,
)
from wardhouse.llm.clustering import CandidateLookup

_EMPTY_BIN = np.iinfo(np.uint64).max

# A band key stores the hash in this many low bits and the band index in the high bits.
_HASH_BITS = 57


@dataclass(frozen=True)
class Banding:
    """LSH scheme with ``bands`` keys per text, each a hash of ``rows`` signature values.

    Texts are trimmed and lowercased before comparison. The defaults give 99.8% recall for pairs
    with similarity 0.8, and 99.99% for pairs with similarity 0.85.
    """

    shingle_chars: int = 5
    bands: int = 20
    rows: int = 6

    def __post_init__(self) -> None:
        if min(self.shingle_chars, self.bands, self.rows) < 1 or self.bands > 64:
            raise ValueError(
                "shingle_chars, bands and rows must be positive, and bands at most 64"
            )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share a band key."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        return sorted_unique_per_text(*self._shingles(texts))

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return the MinHash signatures, one row of ``bands * rows`` values per text."""
        hashes, offsets = self._shingles(texts)
        num_bins = self.bands * self.rows
        bin_indices = ((hashes >> 32) * num_bins >> 32).view(np.int64)
        bin_indices += np.repeat(np.arange(len(texts)) * num_bins, np.diff(offsets))
        min_hashes = np.full(len(texts) * num_bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(min_hashes, bin_indices, hashes)
        return _densify_signatures(min_hashes, num_bins).reshape(len(texts), num_bins)

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened band keys of all texts and the number of keys per text."""
        by_band = self.signatures(texts).reshape(len(texts), self.bands, self.rows)
        keys = hash_tuples(np.moveaxis(by_band, 2, 0)) >> (64 - _HASH_BITS)
        keys |= np.arange(self.bands, dtype=np.uint64) << _HASH_BITS
        return keys.ravel(), np.full(len(texts), self.bands)

    def index(self, keys: Sequence[Sequence[int]]) -> CandidateLookup:
        """Build a lookup of earlier texts sharing a key, given a subset of each text's keys."""
        table = np.full((len(keys), self.bands), -1)
        for row, text_keys in zip(table, map(np.array, keys)):
            row[text_keys >> _HASH_BITS] = text_keys
        return lambda i: np.flatnonzero(
            ((table[:i] == table[i]) & (table[i] >= 0)).any(1)
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points, offsets = flatten_code_points(
            [text.strip(WHITESPACE).lower() for text in texts.to_pylist()]
        )
        # Short texts are zero-padded, so add 1 to distinguish NUL characters from padding.
        return hash_shingles(code_points + 1, offsets, self.shingle_chars)


def _densify_signatures(min_hashes: np.ndarray, num_bins: int) -> np.ndarray:
    probe_priorities = mix64(
        np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)
    ).reshape(num_bins, num_bins)
    densified = min_hashes.copy()
    empty_indices = np.flatnonzero(min_hashes == _EMPTY_BIN)
    empty_bins = empty_indices % num_bins
    for probe_offsets in np.argsort(probe_priorities, axis=0) - np.arange(num_bins):
        if not len(empty_indices):
            break
        densified[empty_indices] = probed_hashes = min_hashes[
            empty_indices + probe_offsets[empty_bins]
        ]
        still_empty = probed_hashes == _EMPTY_BIN
        empty_indices = empty_indices[still_empty]
        empty_bins = empty_bins[still_empty]
    return densified
