"""Byte-level BPE implemented as a tree reduction over a monoid.

Encodings of byte strings form a monoid: ``join(encode(a), encode(b)) == encode(a + b)``. Each
pre-token is therefore split in half recursively, and the encoded halves are joined. Short halves and
boundary windows repeat far more often than whole words, so they are cached.

The join relies on this property: a token sequence is the encoding of its bytes if and only if every
adjacent pair is the encoding of its own bytes. The join re-encodes a window around the boundary. If
the window's first and last tokens are unchanged, every adjacent pair lies within a valid encoding,
so the result is correct. Otherwise the window is doubled.
"""

import base64
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import repeat
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from timebraid.llm.batches import sizes_to_offsets, with_computed_columns
from timebraid.llm.columns import to_valid_text
from timebraid.llm.token_ids import (
    TokenIds,
    WordCache,
    binary_array,
    id_type,
    read_vocabulary,
)

# Pre-tokenization pattern: contractions, letters, numbers, other symbols and whitespace are encoded separately.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BYTES = 8
_SHORT_BYTES = 16
_MERGE_CACHE_SIZE = 1 << 17
_WORD_CACHE_BYTES = 32 << 20
_NO_MERGE = 1 << 31
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]

Tokens = tuple[int, ...]


class BytePairCodec:
    """BPE encoder and decoder backed by a rank table, where a token's rank is also its id.

    Only the ranks are serialized to tasks, so the caches are freed when a task ends.
    """

    def __init__(self, ranks: dict[bytes, int]):
        if any(byte not in ranks for byte in _SINGLE_BYTES):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._byte_table = pa.array(
            [self._bytes.get(rank) for rank in range(max(self._bytes) + 1)], pa.binary()
        )
        self._merge_short = lru_cache(_MERGE_CACHE_SIZE)(self._merge_by_scans)
        self._memory = WordCache(self._encode_words, _WORD_CACHE_BYTES)

    def __reduce__(self) -> tuple:
        return BytePairCodec, (self._ranks,)

    @classmethod
    def load(cls, ranks_file: str) -> "BytePairCodec":
        """Load a codec from a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in read_vocabulary(ranks_file).splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, text: str) -> list[int]:
        """Encode one text. A pre-token in the vocabulary maps directly to its id, even if no merges produce it."""
        ids: list[int] = []
        for piece in map(str.encode, SPLIT_PATTERN.findall(text)):
            ids += (self._ranks[piece],) if piece in self._ranks else self.reduce(piece)
        return ids

    def reduce(self, piece: bytes) -> Tokens:
        """Encode bytes by recursively encoding each half and joining the results."""
        if len(piece) <= _LEAF_BYTES:
            return self._merge_short(piece)
        # Repeated characters merge in powers of two, so splitting at one rarely shifts the right half's tokens.
        middle = 1 << (len(piece) * 2 // 3).bit_length() - 1
        return self.join(self.reduce(piece[:middle]), self.reduce(piece[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not left or not right:
            return left or right
        lookbehind = lookahead = 1
        while True:
            window = left[-lookbehind:] + right[:lookahead]
            content = b"".join(map(self._bytes.__getitem__, window))
            reencoded = (
                self._merge_short(content)
                if len(content) <= _SHORT_BYTES
                else self._merge_by_queue(content)
            )
            if reencoded[0] != window[0] and lookbehind < len(left):
                lookbehind *= 2
            elif reencoded[-1] != window[-1] and lookahead < len(right):
                lookahead *= 2
            else:
                return left[:-lookbehind] + reencoded + right[lookahead:]

    def encode_all(self, texts: pa.Array) -> TokenIds:
        """Encode a batch of texts. Only uncached words are split and reduced."""
        return self._memory.encode(texts)

    def decode_all(self, ids: TokenIds) -> pa.Array:
        """Decode a batch of token id sequences to bytes.

        Decoding is a concatenation of token bytes. Once these are in one contiguous buffer, every
        sequence is a slice of that buffer, so no further copies are needed.
        """
        token_bytes = self._byte_table.take(ids.values)
        if token_bytes.null_count:
            raise ValueError("an id is not in the vocabulary")
        offsets = sizes_to_offsets(pc.binary_length(token_bytes).to_numpy())
        return binary_array(token_bytes.buffers()[2], offsets[ids.bounds])

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids, offsets = array("i"), array("q", [0])
        for word in words:
            ids.extend(self.encode(word))
            offsets.append(len(ids))
        return TokenIds(np.asarray(ids), np.asarray(offsets)).to_column(packed=False)

    def _merge_by_scans(self, content: bytes) -> Tokens:
        """Apply standard BPE: merge the lowest-ranked adjacent pair, leftmost first, until no merges remain."""
        get_rank = self._ranks.get
        parts = [_SINGLE_BYTES[byte] for byte in content]
        ranks = [*map(get_rank, map(add, parts, parts[1:]), repeat(_NO_MERGE))]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            del ranks[index]
            parts[index] = merged = parts[index] + parts.pop(index + 1)
            if index:
                ranks[index - 1] = get_rank(parts[index - 1] + merged, _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank(merged + parts[index + 1], _NO_MERGE)
        return tuple(map(get_rank, parts))

    def _merge_by_queue(self, content: bytes) -> Tokens:
        """Apply the same merges as ``_merge_by_scans`` using a priority queue, avoiding quadratic time on long windows."""
        get_rank, size = self._ranks.get, len(content)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        queue = [
            (get_rank(content[start : start + 2], _NO_MERGE), start, start + 2)
            for start in range(size - 1)
        ]
        heapify(queue)
        while queue and queue[0][0] != _NO_MERGE:
            _, start, end = heappop(queue)
            middle = ends[start]
            if not 0 < middle < size or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start:
                heappush(
                    queue,
                    (
                        get_rank(content[prev_starts[start] : end], _NO_MERGE),
                        prev_starts[start],
                        end,
                    ),
                )
            if end < size:
                heappush(
                    queue,
                    (get_rank(content[start : ends[end]], _NO_MERGE), start, ends[end]),
                )
        return tuple(
            [get_rank(content[start:end]) for start, end in enumerate(ends) if end]
        )


def bpe_encode(
    docs: DataFrame, ranks_file: str, packed: bool = False, text_column: str = "text"
) -> DataFrame:
    """Tokenize documents with a ``.tiktoken`` ranks file, adding or replacing ``token_ids`` and ``n_tokens``.

    Null text produces no tokens, and there are no special tokens. If ``packed`` is set, the ids are
    stored as little-endian 32-bit integers in a binary column. Does not shuffle.
    """
    codec = BytePairCodec.load(ranks_file)

    def encode(texts: pa.Array) -> list:
        ids = codec.encode_all(texts)
        return [ids.to_column(packed), np.diff(ids.bounds)]

    return with_computed_columns(
        docs,
        to_valid_text(text_column),
        encode,
        f"token_ids {id_type(packed)}, n_tokens bigint",
    )


def bpe_decode(
    encoded: DataFrame, ranks_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode packed or array ids, adding or replacing ``decoded``. Null produces no bytes; unknown ids raise an error."""
    codec = BytePairCodec.load(ranks_file)

    def decode(ids: pa.Array) -> list:
        return [codec.decode_all(TokenIds.of(ids))]

    return with_computed_columns(encoded, col(ids_column), decode, "decoded binary")


def bpe_round_trip(
    docs: DataFrame, ranks_file: str, packed: bool = False, text_column: str = "text"
) -> DataFrame:
    """Run the equivalent of ``bpe_encode`` followed by ``bpe_decode`` in one Python worker instead of two."""
    codec = BytePairCodec.load(ranks_file)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = codec.encode_all(texts)
        return [ids.to_column(packed), np.diff(ids.bounds), codec.decode_all(ids)]

    schema = f"token_ids {id_type(packed)}, n_tokens bigint, decoded binary"
    return with_computed_columns(
        docs, to_valid_text(text_column), encode_and_decode, schema
    )
