"""Language-independent text statistics that distinguish prose from menus, spam and repetition.

Each is transformed to be roughly normally distributed: sizes with a log transform, and proportions
with an arcsine square root transform.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardhouse.llm.arrays import (
    flatten_bytes,
    dictionary_encode_parts,
    segment_ids,
    run_start_mask,
    split_words,
    segment_sums,
)

_PROSE_MARKS = ".,;:'\"()-"

_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "prose_mark_share": _PROSE_MARKS,
    "symbol_share": "".join(sorted(set(string.punctuation) - set(_PROSE_MARKS))),
}

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    *_CHARACTER_CLASSES,
    "short_word_share",
    "repeated_word_share",
    "stutter_share",
    "repeated_line_share",
)

_SHORT_WORD_CHARS = 3

# Added to the denominator of each proportion, so that very short texts don't get extreme values.
_SMOOTHING = 10


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`STATISTICS` per text. Values are finite, and 0 for an empty text."""
    data, byte_offsets = flatten_bytes(texts)
    words, word_ids, word_offsets = split_words(texts)
    _, line_ids, line_offsets = dictionary_encode_parts(pc.split_pattern(texts, "\n"))
    word_lengths = pc.utf8_length(words).to_numpy()[word_ids]
    word_count = np.diff(word_offsets)
    line_count = np.diff(line_offsets)
    is_consecutive_repeat = ~(
        run_start_mask(word_ids) | run_start_mask(segment_ids(word_offsets))
    )
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1):
        class_by_byte[list(chars.encode())] = class_id
    class_ids = class_by_byte[data]
    return np.column_stack(
        [
            np.log1p(word_count),
            np.log1p(
                segment_sums(word_lengths, word_offsets) / np.maximum(word_count, 1)
            ),
            np.log1p(word_count / np.maximum(line_count, 1)),
            *(
                _arcsine_proportion(class_ids == n + 1, byte_offsets)
                for n in range(len(_CHARACTER_CLASSES))
            ),
            _arcsine_proportion(word_lengths <= _SHORT_WORD_CHARS, word_offsets),
            _arcsine_proportion(_mark_duplicates(word_ids, word_offsets), word_offsets),
            _arcsine_proportion(is_consecutive_repeat, word_offsets),
            _arcsine_proportion(_mark_duplicates(line_ids, line_offsets), line_offsets),
        ]
    )


def _arcsine_proportion(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.arcsin(
        np.sqrt(segment_sums(mask, offsets) / (np.diff(offsets) + _SMOOTHING))
    )


def _mark_duplicates(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag each repeat of an id within a text. The mask follows each text's sorted id order."""
    return ~run_start_mask(np.sort(segment_ids(offsets) << 32 | ids))
