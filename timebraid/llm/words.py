"""Dictionary-encoded words for a batch of texts, so each distinct word is processed only once."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from timebraid.llm.batches import sizes_to_offsets, segment_sums

_SPACE = ord(" ")
# An odd 64-bit constant with well-mixed bits: the fractional part of the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words, where text ``i`` consists of ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
        non_empty = pc.binary_length(words).to_numpy() > 0
        return cls.numbered(
            words.filter(non_empty),
            offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets),
        )

    @classmethod
    def numbered(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words, given each text's offsets into it."""
        encoded = pc.dictionary_encode(words)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        encoded = as_list(self.distinct.cast(pa.binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one value per distinct word) over the words of each text."""
        return segment_sums(word_values[self.index], self.bounds)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def chain_hash(prefix_hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next element to get the hash of the extended sequence."""
    mixed = (prefix_hashes + next_values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def character_ngrams(
    words: pa.Array, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n from 1 to ``max_n``, yield the character n-gram hashes and their word indices.

    Words are padded with a space on both sides so that prefixes and suffixes form distinct n-grams.
    """
    if not len(words):
        return
    padded = f" {'  '.join(as_list(words))} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = np.repeat(np.arange(len(words)), lengths + 2)
    in_word = np.repeat(lengths > 0, lengths + 2)
    hashes = np.zeros_like(code_points)
    for offset in range(min(max_n, len(code_points))):
        count = len(code_points) - offset
        hashes = chain_hash(hashes[:count], code_points[offset:])
        is_valid = (
            in_word[:count] & (word_indices[:count] == word_indices[offset:])
            if offset
            else code_points != _SPACE
        )
        yield hashes[is_valid], word_indices[:count][is_valid]
