"""Detect benchmark contamination in documents using approximate string matching.

An item that allows ``k`` edits is split into ``k + 1`` pieces. Each edit affects at most one, so
every match contains an unchanged piece. An Aho-Corasick automaton finds all pieces in one pass, and
the text around each hit is verified with Myers' bit-parallel edit distance. There are no false
negatives, and the documents are never shuffled.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import (
    offsets_from_sizes,
    flatten_code_points,
    iter_text_slices,
    segment_sums,
)
from wardhouse.llm.frames import unique_column_name, text_or_empty
from wardhouse.sources.scratch import iterate

ERROR_RATE = 0.1

# Minimum number of alphanumeric characters for a single line to count as evidence of contamination.
MIN_DISTINCTIVE_CHARS = 40

# Approximate limit on benchmark characters per automaton. Each character uses about 50 bytes.
AUTOMATON_CHARS = 1 << 22

_MATCHES_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))
_FRAGMENT_CHARS = 4


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    automaton_chars: int = AUTOMATON_CHARS,
    column: str = "matches",
) -> DataFrame:
    """Add ``matches``: the ``item_id`` and minimum edit ``distance`` of each item in the text.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Both sides are case-folded, and each
    run of non-alphanumeric characters is collapsed to one space. An item matches if the Levenshtein
    distance between the whole item and some substring of the document is at most ``error_rate``
    times the item's length. Matches are sorted by item.

    A benchmark larger than ``automaton_chars`` is split into shards of about that size, with one
    pass over the documents per shard.

    Null or empty documents and items with no alphanumeric characters never match. Duplicate items
    are listed once; duplicate documents each get a result. All other columns are preserved.
    """
    if not 0 <= error_rate < 1:
        raise ValueError(f"an error rate lies from 0 to below 1, not at {error_rate}")
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    items = items.distinct()
    total_chars = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    n_shards = -(-total_chars // automaton_chars)
    pending = [
        items.filter(F.pmod(F.hash("*"), F.lit(n_shards)) == i) for i in range(n_shards)
    ]

    def match_next_shard(df: DataFrame) -> DataFrame:
        matches = F.array_union(column, _match_items(pending.pop(), error_rate))
        return df.withColumn(column, F.sort_array(matches))

    docs = docs.withColumn(
        column, F.array().cast("array<struct<item_id: long, distance: int>>")
    )
    docs = match_next_shard(docs)
    return (
        iterate(docs, match_next_shard, until=lambda _: not pending)
        if pending
        else docs
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop documents with a :func:`find_benchmark_items` match, leaving the rest unchanged."""
    column = unique_column_name(docs, "matches")
    annotated = find_benchmark_items(docs, benchmark, error_rate, column=column)
    return annotated.filter(F.size(column) == 0).drop(column)


def with_long_lines(
    benchmark: DataFrame, min_chars: int = MIN_DISTINCTIVE_CHARS
) -> DataFrame:
    """Return the items plus, under the same ids, any lines too long to match by chance.

    Use this when documents may be missing some lines of an item, such as after deduplication.
    """
    lines = benchmark.select("item_id", F.explode(F.split("text", "\n")).alias("text"))
    is_distinctive = F.regexp_count("text", F.lit(r"[\p{L}\p{N}]")) >= min_chars
    return benchmark.select("item_id", "text").union(lines.filter(is_distinctive))


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from a non-empty ``pattern`` to any substring of ``text``.

    Each distance matrix column is encoded as two bit vectors marking its +1 and -1 deltas; see
    Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999).
    """
    char_masks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
    return min_distance


class PieceIndex:
    """An Aho-Corasick index over pieces of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], error_rate: float
    ) -> None:
        # The last entry covers all code points beyond the Basic Multilingual Plane.
        self._in_word = np.array(
            [chr(code).isalnum() for code in range(0xFFFF)] + [True]
        )
        patterns = self.normalized([text for _, text in items])
        self._items = [
            (item_id, pattern, int(len(pattern) * error_rate + 1e-9))
            for (item_id, _), pattern in zip(items, patterns)
            if pattern
        ]
        # Map each piece to its items and how far a match can extend around its last character.
        self._pieces = ahocorasick.Automaton()
        for item_idx, (_, pattern, max_edits) in enumerate(self._items):
            offsets = [
                len(pattern) * piece // (max_edits + 1)
                for piece in range(max_edits + 2)
            ]
            for start, end in pairwise(offsets):
                postings = self._pieces.get(pattern[start:end], [])
                postings.append(
                    (item_idx, end - 1 + max_edits, len(pattern) - end + 1 + max_edits)
                )
                self._pieces.add_word(pattern[start:end], postings)
        self._pieces.make_automaton()

    def normalized(self, texts: Sequence[str]) -> list[str]:
        """Case-fold each text, collapse non-alphanumeric runs to one space, and trim the ends."""
        code_points, bounds = flatten_code_points([text.casefold() for text in texts])
        in_word = self._in_word.take(code_points, mode="clip")
        keep_mask = in_word | np.roll(in_word, 1)
        joined = (
            np.where(in_word, code_points, ord(" "))[keep_mask]
            .tobytes()
            .decode("utf-32-le")
        )
        offsets = offsets_from_sizes(segment_sums(keep_mask, bounds)).tolist()
        return [joined[start:end].strip(" ") for start, end in pairwise(offsets)]

    def matches(self, text: str) -> list[tuple[int | None, int]]:
        """Return the id and minimum edit distance of each item found in a normalized text."""
        results = []
        for item_idx, windows in self._windows(text).items():
            item_id, pattern, max_edits = self._items[item_idx]
            candidates = (text[max(start, 0) : end] for start, end in windows)
            distances = [
                min_substring_edit_distance(pattern, candidate)
                for candidate in candidates
                if _has_enough_fragments(pattern, candidate, max_edits)
            ]
            if distances and min(distances) <= max_edits:
                results.append((item_id, min(distances)))
        return results

    def _windows(self, text: str) -> dict[int, list[tuple[int, int]]]:
        """Return the candidate match windows for each item that has a piece in the text."""
        windows: dict[int, list[tuple[int, int]]] = {}
        for position, postings in self._pieces.iter(text) if self._items else ():
            for item_idx, before, after in postings:
                spans = windows.setdefault(item_idx, [])
                start, end = position - before, position + after
                if spans and start <= spans[-1][1]:
                    spans[-1] = min(start, spans[-1][0]), max(end, spans[-1][1])
                else:
                    spans.append((start, end))
        return windows


def _has_enough_fragments(pattern: str, candidate: str, max_edits: int) -> bool:
    """Cheaply reject false positives: each edit affects at most one fragment of the pattern."""
    for start in range(0, len(pattern), _FRAGMENT_CHARS):
        if pattern[start : start + _FRAGMENT_CHARS] not in candidate:
            max_edits -= 1
            if max_edits < 0:
                return False
    return True


def _match_items(items: DataFrame, error_rate: float) -> Column:
    items_bc = items.sparkSession.sparkContext.broadcast(
        [tuple(item) for item in items.collect()]
    )

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PieceIndex(items_bc.value, error_rate)
        for texts in batches:
            for part in iter_text_slices(texts):
                normalized = index.normalized(texts[part].to_pylist())
                yield pa.array(
                    [index.matches(text) for text in normalized], _MATCHES_TYPE
                )

    return F.arrow_udf(search, "array<struct<item_id: long, distance: int>>")(
        text_or_empty()
    )
