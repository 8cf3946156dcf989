"""Encode texts as token ids using an existing tokenizer file."""

import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardhouse.llm.arrays import (
    WHITESPACE,
    offsets_from_sizes,
    flatten_bytes,
    dictionary_encode_parts,
)

# Ids are stored as unsigned 32-bit little-endian integers.
ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1 << 18
_WORDS_PER_CALL = 128


def resolve_tokenizer_path(name: str) -> Path:
    """Resolve a path on the submitting machine. A bare name is looked up in ``TOKENIZER_DIR``."""
    return (
        Path(name) if os.path.dirname(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


class Encoder:
    """Encodes texts as ``tokenizers`` does without special tokens, truncation or padding.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        per_word_ids = self._whole("some") + self._whole("thing")
        self._by_word = all(
            self._whole(f"{s}some{s}thing{s}") == per_word_ids for s in WHITESPACE
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        if not self._by_word:
            return [self._whole(text) for text in texts.to_pylist()]
        words, word_indices, text_offsets = dictionary_encode_parts(
            pc.ascii_split_whitespace(texts)
        )
        words = words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            for i, ids in zip(
                batch_indices, self._learn([words[i] for i in batch_indices])
            ):
                encoded[i] = ids
        packed, word_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(word_indices)
        )
        return [
            ids.tobytes() for ids in np.split(packed, word_offsets[text_offsets[1:-1]])
        ]

    def _whole(self, text: str) -> bytes:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _learn(self, words: list[str]) -> list[bytes]:
        """Encode words in one call, split the ids by token offset and update the word cache."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        packed = np.array(encoding.ids, ID_TYPE).tobytes()
        word_starts = offsets_from_sizes([len(word) + 1 for word in words])
        splits = np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        encoded = [
            packed[start:end]
            for start, end in pairwise((splits * ID_TYPE.itemsize).tolist())
        ]
        if len(self._known) < _WORD_CACHE_SIZE:
            self._known.update(
                (word, ids) for word, ids in zip(words, encoded) if len(word) <= 32
            )
        return encoded
