"""Tests for directly addressable codes (DACs) and the token store built on them."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.plain import (
    DOCUMENTS_SCHEMA,
    EOS_TOKEN_ID,
    encode_with_reference_tokenizer,
)
from timebraid.llm import write_token_store
from timebraid.llm.addressable_codes import encode_levels, decode_at, decode_range
from timebraid.llm.corpus import WORD_TOKENIZER_FILE
from timebraid.llm.token_ids import TokenIds, read_vocabulary
from timebraid.llm.token_shard import Shard, write_shard
from timebraid.llm.token_store import _load_encoder
from timebraid.session import configured

# Whitespace, contractions, and characters that Unicode normalisation composes, decomposes or expands.
FRAGMENTS = [
    *" \n\x1c\xa0'sLl1.<=!İΣ\u0301\u0338\u0344\u0958\u1100\u1161\U0001f600",
    "<|endoftext|>",
]


def serialize_shard(token_ids: np.ndarray) -> bytes:
    sink = pa.BufferOutputStream()
    write_shard(sink, pa.array([7]), TokenIds(token_ids, np.array([0, len(token_ids)])))
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize("count", [1, 63, 64, 512, 513, 5_000])
def test_decodes_arbitrary_positions_and_ranges(count):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 2**32, count, np.uint32) >> rng.integers(
        0, 32, count, np.uint32
    )
    levels = encode_levels(values)
    positions = rng.permutation(count)
    assert np.array_equal(decode_at(levels, positions), values[positions])
    for start, end in np.sort(rng.integers(0, count + 1, (50, 2))).tolist():
        assert np.array_equal(decode_range(levels, start, end), values[start:end])


def test_shard_is_compact_and_point_lookup_reads_few_pages():
    class CountingReader(pa.BufferReader):
        fetched = 0

        def read_at(self, size, offset):
            self.fetched += size
            return super().read_at(size, offset)

    token_ids = (
        49_999 - np.random.default_rng(0).zipf(1.3, 4_000_000) % 50_000
    ).astype(np.int32)
    reader = CountingReader(serialize_shard(token_ids))
    assert reader.size() < 1.5 * len(token_ids)
    assert Shard(reader).tokens_at(np.array([token_ids.argmin()])).tolist() == [
        token_ids.min()
    ]
    assert reader.fetched < reader.size() / 40


def test_rejects_corrupted_shard():
    # Simulate corruption by truncating the shard or overwriting its first byte.
    shard_bytes = serialize_shard(np.arange(999))
    for corrupted in (shard_bytes[:-1], b"X" + shard_bytes[1:]):
        with pytest.raises(ValueError, match="token shard"):
            Shard(pa.BufferReader(corrupted))


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_stored_ids_match_reference_tokenizer_in_order(
    spark, home, odd_docs, odd_rows, tokenizer
):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store = write_token_store(
            odd_docs.repartition(3), home.path, tokenizer, EOS_TOKEN_ID
        )
    # Simulate an orphaned shard left by a failed task.
    Path(home.path, "shards", "000000-0000-orphan.dac").write_bytes(b"partial")
    assert store.manifest().count() > 1

    sequences = encode_with_reference_tokenizer(
        [text for _, text in odd_rows], tokenizer
    )
    offsets = np.cumsum([0, *map(len, sequences)]).tolist()
    expected = [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(odd_rows, offsets, sequences)
    ]
    assert_same_rows(store.documents(), expected)

    tokens = np.concatenate(sequences).tolist()
    valid_positions = [0, 0, *range(1, len(tokens), 997), len(tokens) - 1]
    positions_df = make_df(
        spark, list(zip([*valid_positions, None, -1, len(tokens)])), "position bigint"
    )
    assert_same_rows(
        store.tokens_at(positions_df),
        [(position, tokens[position]) for position in valid_positions],
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids = _load_encoder(read_vocabulary(WORD_TOKENIZER_FILE)).encode_all(
        pa.array(texts, pa.string())
    )
    assert [
        [*sequence, EOS_TOKEN_ID]
        for sequence in ids.to_column(packed=False).to_pylist()
    ] == encode_with_reference_tokenizer(texts)


def test_store_sorts_null_ids_first_and_preserves_duplicates(spark, home):
    docs_df = make_df(
        spark, [(5, "b"), (None, "a"), (5, "b"), (-1, None)], DOCUMENTS_SCHEMA
    )
    stored_df = write_token_store(
        docs_df, home.path, WORD_TOKENIZER_FILE, EOS_TOKEN_ID
    ).documents()
    assert_same_rows(
        stored_df.drop("token_ids"), [(None, 0, 2), (-1, 2, 1), (5, 3, 2), (5, 5, 2)]
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, home.path, WORD_TOKENIZER_FILE, EOS_TOKEN_ID)
