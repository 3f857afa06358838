"""Token id arrays for batches of texts, and a cache of previously encoded words."""

import os
import string
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from timebraid.llm.batches import sizes_to_offsets
from timebraid.llm.words import Words, as_list

ID_LIST_TYPE = pa.list_(pa.int32())

_ID_DTYPE = np.dtype("<i4")
_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
# Possible first bytes of a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = _IS_SPACE | np.isin(np.arange(256), list(b"\xc2\xe1\xe2\xe3"))


class TokenIds(NamedTuple):
    """A ragged array of token ids, where sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "TokenIds":
        """Read a column in either format produced by ``to_column``. Nulls become empty sequences."""
        if pa.types.is_list(column.type):
            return cls(
                column.flatten().to_numpy(),
                sizes_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy()),
            )
        filled = column.fill_null(b"")
        offsets = (
            sizes_to_offsets(pc.binary_length(filled).to_numpy()) // _ID_DTYPE.itemsize
        )
        return cls(np.frombuffer(b"".join(as_list(filled)), _ID_DTYPE), offsets)

    def to_column(self, packed: bool) -> pa.Array:
        """Convert to an Arrow list array or, if ``packed``, a binary array of little-endian int32 values."""
        values = self.values.astype(_ID_DTYPE, copy=False)
        if packed:
            return binary_array(pa.py_buffer(values), self.bounds * _ID_DTYPE.itemsize)
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)


def id_type(packed: bool) -> str:
    """Return the Spark SQL type of a token id column."""
    return "binary" if packed else "array<int>"


def binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), data],
    )


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pre-tokens that BPE split patterns handle independently.

    Splits before the last character of a whitespace run, and between a letter and a punctuation mark.
    Returns the pre-tokens and each text's offsets into them.
    """
    data = np.frombuffer(b"".join(as_list(texts.cast(pa.binary()))), np.uint8)
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    candidates = np.flatnonzero(data[:-1] < ord("A"))
    is_word_start = (
        _IS_SPACE[data[candidates]] & ~_MAY_BEGIN_SPACE[data[candidates + 1]]
    )
    is_word_end = _IS_PUNCTUATION[data[candidates]] & _IS_LETTER[data[candidates - 1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[is_word_start | is_word_end]] = True
    # Trailing whitespace in one text must not start the first word of the next.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return binary_array(pa.py_buffer(data), split_offsets).view(
        pa.string()
    ), np.searchsorted(split_offsets, text_offsets)


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` only on cache misses.

    The cache is direct-mapped: each word hashes to a single slot. Entries are stored in Arrow arrays,
    using a fifth of the memory of a dict, and are all evicted once they exceed ``capacity_bytes``.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        capacity_bytes: int = 48 << 20,
    ):
        self._encode_words = encode_words
        self._capacity_bytes = capacity_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the token ids of each text."""
        words = Words.numbered(*pretokenize(texts))
        ids_per_word = self._look_up(words).take(words.index)
        if self._words.nbytes + self._ids.nbytes > self._capacity_bytes:
            self._forget()
        return TokenIds(
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy()[words.bounds].astype(np.int64),
        )

    def _look_up(self, words: Words) -> pa.ListArray:
        slots = (words.hashes() % len(self._entries)).view(np.int64)
        entries = self._entries[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words.distinct))
        if len(misses):
            new_words = words.distinct.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(as_list(new_words))]
            )
            self._entries[slots[misses]] = entries[misses] = len(
                self._words
            ) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(entries)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([""]), pa.array([[]], ID_LIST_TYPE)
        self._entries = np.zeros(self._capacity_bytes // 8, np.int32)
