"""Tests for byte-level BPE, using tiktoken as the reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.plain import library_encoding
from timebraid.llm import bpe_decode, bpe_encode
from timebraid.llm.bpe import BytePairCodec
from timebraid.llm.corpus import BYTE_RANKS_FILE
from timebraid.llm.token_ids import ID_LIST_TYPE, TokenIds, WordCache

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \t\n\r\x0b\x1c\x85  　'stdlrevmTA1٣.,!é́語\U0001f600", max_size=40
)


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.load(BYTE_RANKS_FILE)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=5))
@example(["ends in a blank line\n\n", "next"])
def test_encoding_matches_tiktoken_and_round_trips(codec, texts):
    ids = codec.encode_all(pa.array(texts, pa.string()))
    assert ids.to_column(packed=False).to_pylist() == [
        library_encoding().encode_ordinary(text) for text in texts
    ]
    assert codec.decode_all(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(5))
def test_join_at_any_split_matches_full_encoding_with_cascading_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    while len(tokens) < 40:
        tokens = list(dict.fromkeys([*tokens, rng.choice(tokens) + rng.choice(tokens)]))
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *tokens[2:]]
        )
    }
    codec = BytePairCodec(ranks)
    reference = tiktoken.Encoding(
        "ab", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    for text in ("a" * 151, "ab" * 75, "".join(rng.choices("ab", k=150))):
        for split_index in range(len(text) + 1):
            joined = codec.join(
                codec.reduce(text[:split_index].encode()),
                codec.reduce(text[split_index:].encode()),
            )
            assert list(joined) == reference.encode_ordinary(text)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_documents_round_trip(odd_docs, odd_rows, packed):
    def make_expected_row(doc_id: int, text: str) -> tuple:
        ids = library_encoding().encode_ordinary(text)
        return (
            doc_id,
            np.array(ids, "<u4").tobytes() if packed else ids,
            len(ids),
            text.encode(),
        )

    decoded_df = bpe_decode(
        bpe_encode(odd_docs, BYTE_RANKS_FILE, packed), BYTE_RANKS_FILE
    ).drop("text")
    assert_same_rows(
        decoded_df, [make_expected_row(doc_id, text or "") for doc_id, text in odd_rows]
    )


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark, codec):
    assert collect_rows(
        bpe_decode(make_df(spark, [(None,)], "token_ids array<int>"), BYTE_RANKS_FILE)
    ) == [(None, b"")]
    with pytest.raises(IndexError):
        codec.decode_all(TokenIds.of(pa.array([[60_000]], ID_LIST_TYPE)))


def test_word_cache_handles_overflow_and_hash_collisions():
    cache = WordCache(
        lambda words: pa.array([list(word.encode()) for word in words], ID_LIST_TYPE),
        capacity_bytes=160,
    )
    for start in range(20):
        text = " ".join(f"w{n}," for n in range(start, start + 6))
        assert bytes(cache.encode(pa.array([text])).values.tolist()) == text.encode()
