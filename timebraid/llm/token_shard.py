"""Binary file format for token store shards.

All integers are little-endian. A file starts with the magic bytes, then the array count and each
array's length as 64-bit integers, followed by the arrays:

- document ids, their validity mask, and each document's end offset in tokens;
- the shard's distinct token ids, sorted by descending frequency;
- three arrays per level of the directly addressable codes (DACs).

Each token is stored as its frequency rank, so the 256 most frequent tokens take a single byte.
"""

from dataclasses import dataclass
from itertools import chain, cycle

import numpy as np
import pyarrow as pa

from timebraid.llm.addressable_codes import (
    LEVEL_TYPES,
    Level,
    encode_levels,
    decode_at,
    decode_range,
)
from timebraid.llm.token_ids import TokenIds

MAGIC = b"TOKDAC01"

_HEADER_DTYPES = ("<i8", "?", "<i8", "<u4")
_PAGE_ITEMS = 4_096


def write_shard(file: pa.NativeFile, doc_ids: pa.Array, tokens: TokenIds) -> None:
    """Write documents and their tokens to an open file."""
    counts = np.bincount(tokens.values)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.uint32)
    ranks[alphabet] = np.arange(len(alphabet))
    header = [doc_ids.fill_null(0), doc_ids.is_valid(), tokens.bounds[1:], alphabet]
    arrays = [
        *map(np.asarray, header, _HEADER_DTYPES),
        *chain.from_iterable(encode_levels(ranks.take(tokens.values))),
    ]
    file.write(MAGIC)
    for array in (np.array([len(arrays), *map(len, arrays)], "<i8"), *arrays):
        file.write(array.tobytes())


@dataclass(frozen=True)
class _FileBackedArray:
    """A lazy array that reads only the requested slice or pages from its file."""

    file: pa.NativeFile
    offset: int
    length: int
    dtype: np.dtype

    def __getitem__(self, index: slice | np.ndarray) -> np.ndarray:
        if isinstance(index, slice):
            start, end, _ = index.indices(self.length)
            itemsize = self.dtype.itemsize
            return np.frombuffer(
                self.file.read_at(
                    (end - start) * itemsize, self.offset + start * itemsize
                ),
                self.dtype,
            )
        page_ids, inverse = np.unique(index // _PAGE_ITEMS, return_inverse=True)
        pages = [
            self[page_id * _PAGE_ITEMS : (page_id + 1) * _PAGE_ITEMS]
            for page_id in page_ids.tolist()
        ]
        return np.concatenate([np.empty(0, self.dtype), *pages])[
            inverse * _PAGE_ITEMS + index % _PAGE_ITEMS
        ]


class Shard:
    """Reader for an open shard file. Positions are relative to the shard's first token."""

    def __init__(self, file: pa.NativeFile):
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a token shard")
        lengths = np.frombuffer(
            file.read(8 * int.from_bytes(file.read(8), "little")), "<i8"
        ).tolist()
        arrays, offset = [], file.tell()
        for length, dtype in zip(
            lengths, map(np.dtype, chain(_HEADER_DTYPES, cycle(LEVEL_TYPES)))
        ):
            arrays.append(_FileBackedArray(file, offset, length, dtype))
            offset += length * dtype.itemsize
        if offset != file.size():
            raise ValueError(f"a token shard of {offset} bytes has {file.size()}")
        self._doc_ids, self._has_id, self._ends, self._alphabet, *level_arrays = arrays
        step = len(LEVEL_TYPES)
        self._levels = [
            Level(*level_arrays[start : start + step])
            for start in range(0, len(level_arrays), step)
        ]

    def doc_ids(self) -> pa.Array:
        """Return the document ids in storage order."""
        return pa.array(self._doc_ids[:], mask=~self._has_id[:])

    def bounds(self) -> np.ndarray:
        """Return each document's start offset, followed by the end offset of the last document."""
        return np.concatenate(([0], self._ends[:]))

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at arbitrary positions."""
        return self._alphabet[decode_at(self._levels, positions).astype(np.int64)]

    def tokens_between(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the range ``[start, end)``."""
        return self._alphabet[:].take(decode_range(self._levels, start, end))
