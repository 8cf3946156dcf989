"""Compute word probabilities under a subword unigram model, marginalized over all segmentations.

A word's *lattice* has a node at every byte boundary and an edge for each matching vocabulary
piece. Each path through it is a segmentation, so the forward algorithm sums them all in one pass
(Kudo, "Subword Regularization", 2018). The pass is vectorized across words, one byte at a time.

Text without spaces is a single very long word. To limit memory use, edges are built for one *band*
(a range of byte offsets) at a time, and only one value per node is stored for the whole word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from math import exp, log1p
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from wardhouse.llm.arrays import (
    offsets_from_sizes,
    flatten_bytes,
    segment_ids,
    iter_run_slices,
)
from wardhouse.llm.tokens import resolve_tokenizer_path

# Words are prefixed with a space. The end-of-text marker is a byte that never occurs in UTF-8.
_WORD_START, _END = b" ", b"\xff"

# Additive smoothing for expected piece counts, so every string has a nonzero probability.
_PSEUDO_COUNT = 0.5

# The first band covers a typical word in full. Each later band covers BAND_BYTES more per word.
BAND_BYTES = 1 << 16
_FIRST_BAND_BYTES = 64

# Below this many edges per byte offset, a plain loop is faster than a vectorized operation.
_MIN_EDGES_PER_STEP = 16


@dataclass(frozen=True)
class Vocabulary:
    """Distinct ``pieces``, including all single bytes, and their natural log probabilities."""

    pieces: tuple[bytes, ...]
    scores: np.ndarray

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> Vocabulary:
        """Build a vocabulary by normalizing log weights. Missing bytes get the minimum weight."""
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | scores
        weights = np.array(list(scores.values()))
        return cls(tuple(scores), weights - np.logaddexp.reduce(weights))

    @classmethod
    def from_sentencepiece(cls, model: str) -> Vocabulary:
        """Load the pieces of a SentencePiece model that do not cross word boundaries.

        Unigram scores are used as log weights directly. BPE scores are integer merge ranks, so
        they are converted to probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(
            model_file=str(resolve_tokenizer_path(model))
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(piece_id)
            .replace("▁", " ")
            .encode(): processor.get_score(piece_id)
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            ranks = np.minimum(np.abs(list(scores.values())), len(processor))
            scores = dict(zip(scores, -np.log1p(ranks)))
        return cls.of(
            {piece: s for piece, s in scores.items() if _WORD_START not in piece[1:]}
        )

    def reweighted(self, expected_counts: np.ndarray) -> Vocabulary:
        """Return a copy with probabilities re-estimated from the smoothed expected counts."""
        counts = expected_counts + _PSEUDO_COUNT
        return replace(self, scores=np.log(counts / counts.sum()))

    @cached_property
    def trie(self) -> tuple[pd.Index, np.ndarray]:
        """Each trie node's key (``256 * parent + byte``, root is -1) and piece ID (-1 if none)."""
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = -1
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions))
            terminal_nodes.append(node)
        piece_ids = np.full(len(transitions), -1, np.int32)
        piece_ids[terminal_nodes] = np.arange(len(terminal_nodes))
        return pd.Index(np.fromiter(transitions, np.int64)), piece_ids


class _Edges(NamedTuple):
    """The edges of one band, sorted by starting byte offset within the word."""

    words: np.ndarray
    depths: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    scores: np.ndarray

    def turned(self) -> _Edges:
        """Return the edges with their order and direction reversed, for the backward pass."""
        reversed_edges = _Edges(*(values[::-1] for values in self))
        return reversed_edges._replace(
            starts=reversed_edges.ends, ends=reversed_edges.starts
        )


class Lattice:
    """Segmentation lattice for one or more words. The empty string represents end-of-text."""

    def __init__(
        self, vocabulary: Vocabulary, words: pa.Array, band_bytes: int = BAND_BYTES
    ) -> None:
        words = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        self._data, offsets = flatten_bytes(
            pa.array([_WORD_START + w if w else _END for w in words])
        )
        self._vocabulary = vocabulary
        self._bounds = offsets
        # A word of n bytes has n + 1 nodes, so node indices shift by one per preceding word.
        self._first_nodes = offsets[:-1] + np.arange(len(words))
        self._last_nodes = offsets[1:] + np.arange(len(words))
        max_word_bytes = int(np.diff(offsets).max())
        split_points = range(
            min(_FIRST_BAND_BYTES, band_bytes), max_word_bytes, band_bytes
        )
        self._spans = list(pairwise([0, *split_points, max_word_bytes]))
        self._first_band = self._band(*self._spans[0])

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        return self._forward()[self._last_nodes]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by ``word_counts``."""
        forward = self._forward()
        backward = self._origins(self._last_nodes)
        marginals = forward[self._last_nodes]
        piece_counts = np.zeros(len(self._vocabulary.pieces))
        for edges in self._bands(-1):
            _propagate_log_probs(backward, edges.turned())
            edge_log_probs = forward[edges.starts] + edges.scores + backward[edges.ends]
            posteriors = np.exp(edge_log_probs - marginals[edges.words])
            piece_counts += np.bincount(
                edges.pieces, posteriors * word_counts[edges.words], len(piece_counts)
            )
        return piece_counts

    def _forward(self) -> np.ndarray:
        """Return each node's log probability, summed over all paths from the start of its word."""
        log_probs = self._origins(self._first_nodes)
        for edges in self._bands(1):
            _propagate_log_probs(log_probs, edges)
        return log_probs

    def _origins(self, nodes: np.ndarray) -> np.ndarray:
        log_probs = np.full(self._last_nodes[-1] + 1, -np.inf)
        log_probs[nodes] = 0
        return log_probs

    def _bands(self, direction: int) -> Iterator[_Edges]:
        for low, high in self._spans[::direction]:
            yield self._band(low, high) if low else self._first_band

    def _band(self, low: int, high: int) -> _Edges:
        """Build the edges whose starting byte offset within the word is in ``[low, high)``."""
        band_offsets = offsets_from_sizes(
            np.clip(np.diff(self._bounds), low, high) - low
        )
        word_ids = segment_ids(band_offsets)
        depths = np.arange(len(word_ids)) - band_offsets[word_ids]
        starts = self._bounds[word_ids] + low + depths
        edges = _find_pieces(
            self._vocabulary, self._data, starts, self._bounds[word_ids + 1]
        )
        order = np.argsort(
            depths[edges[0]].astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        start_indices, ends, piece_ids = edges.take(order, axis=1)
        word_ids = word_ids[start_indices]
        scores = self._vocabulary.scores[piece_ids]
        return _Edges(
            word_ids,
            depths[start_indices],
            starts[start_indices] + word_ids,
            ends + word_ids,
            piece_ids,
            scores,
        )


def _propagate_log_probs(log_probs: np.ndarray, edges: _Edges) -> None:
    """Accumulate path probabilities from each edge's start to its end, in place in log space."""
    starts = edges.starts
    ends = edges.ends
    scores = edges.scores
    if len(scores) > _MIN_EDGES_PER_STEP * np.ptp(edges.depths):
        for step in iter_run_slices(edges.depths):
            np.logaddexp.at(
                log_probs, ends[step], log_probs[starts[step]] + scores[step]
            )
        return
    view = memoryview(log_probs)
    for start, end, score in zip(starts.tolist(), ends.tolist(), scores.tolist()):
        new, old = view[start] + score, view[end]
        view[end] = (
            new + log1p(exp(old - new)) if new > old else old + log1p(exp(new - old))
        )


def _find_pieces(
    vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, word_ends: np.ndarray
) -> np.ndarray:
    """Find all trie matches at ``starts``. Rows are index into ``starts``, end and piece ID."""
    transitions, node_piece_ids = vocabulary.trie
    start_indices = np.arange(len(starts))
    ends = starts
    nodes = np.full(len(starts), -1)
    edges = []
    while len(start_indices):
        nodes = transitions.get_indexer(256 * nodes + data[ends])
        ends = ends + 1
        piece_ids = np.where(nodes >= 0, node_piece_ids[nodes], -1)
        matched = np.flatnonzero(piece_ids >= 0)
        edges.append((start_indices[matched], ends[matched], piece_ids[matched]))
        active = np.flatnonzero((nodes >= 0) & (ends < word_ends[start_indices]))
        start_indices = start_indices[active]
        ends = ends[active]
        nodes = nodes[active]
    return np.concatenate(edges, axis=1)
