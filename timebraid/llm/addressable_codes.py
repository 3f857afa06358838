"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Each value is split into bytes, least significant first. Level 0 holds every value's first byte,
level 1 the second byte of those that have one, and so on. Each level has a continuation bitmap and
a rank directory that counts the set bits before each block. A value's rank in the bitmap is its
index in the next level, so a lookup reads one directory entry and one block per level.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_CHUNK_BITS = 8
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


class Level(NamedTuple):
    """One DAC level. Fields are in-memory arrays or any objects that support integer array indexing."""

    chunks: np.ndarray
    continues: np.ndarray
    ranks: np.ndarray


LEVEL_TYPES = ("u1", "<u8", "<u4")


def encode_levels(values: np.ndarray) -> list[Level]:
    """Encode fewer than 2**32 unsigned integers as DAC levels. The last level needs no bitmap."""
    levels = []
    while (has_next_byte := values >> _CHUNK_BITS > 0).any():
        padded = np.pad(has_next_byte, (0, -len(has_next_byte) % _BLOCK_BITS))
        bitmap = np.packbits(padded, bitorder="little").view("<u8")
        block_counts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        levels.append(
            Level(
                values.astype("u1"),
                bitmap,
                (np.cumsum(block_counts) - block_counts).astype("<u4"),
            )
        )
        values = values.take(np.flatnonzero(has_next_byte)) >> _CHUNK_BITS
    return [*levels, Level(values.astype("u1"), np.empty(0, "<u8"), np.empty(0, "<u4"))]


def decode_at(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode the values at ``positions`` without decoding their neighbours."""
    level, *higher_levels = levels
    values = level.chunks[positions].astype(np.uint32)
    if higher_levels and len(positions):
        has_next_byte = (
            level.continues[positions // 64] >> (positions % 64).astype(np.uint64) & 1
            > 0
        )
        values[has_next_byte] |= (
            decode_at(higher_levels, _rank(level, positions[has_next_byte]))
            << _CHUNK_BITS
        )
    return values


def decode_range(levels: Sequence[Level], start: int, end: int) -> np.ndarray:
    """Decode the values at positions ``[start, end)``. Their bytes are contiguous in every level."""
    level, *higher_levels = levels
    values = level.chunks[start:end].astype(np.uint32)
    if higher_levels and start < end:
        bits = np.unpackbits(
            level.continues[start // 64 : (end + 63) // 64].view("u1"),
            bitorder="little",
        )
        continued_idx = np.flatnonzero(bits[start % 64 :][: end - start].view(bool))
        next_start = int(_rank(level, np.array([start]))[0])
        values[continued_idx] |= (
            decode_range(higher_levels, next_start, next_start + len(continued_idx))
            << _CHUNK_BITS
        )
    return values


def _rank(level: Level, positions: np.ndarray) -> np.ndarray:
    """Count the set continuation bits before each position."""
    block_idx = positions // _BLOCK_BITS
    word_idx = block_idx[:, None] * _BLOCK_WORDS + np.arange(_BLOCK_WORDS)
    bits_to_drop = (
        (64 * (word_idx + 1) - positions[:, None]).clip(0, 64).astype(np.uint64)
    )
    prefix_bits = np.where(
        bits_to_drop < 64, level.continues[word_idx] << bits_to_drop, 0
    )
    return level.ranks[block_idx] + np.bitwise_count(prefix_bits).sum(
        axis=1, dtype=np.int64
    )
