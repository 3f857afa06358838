"""Fixtures and synthetic edge-case texts that every corpus operator must handle."""

import pytest

from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.plain import DOCUMENTS_SCHEMA
from timebraid.llm.corpus import read_corpus_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "12 34 !?",
    "Twice twice",
    "a a a a",
    "one two three one two three four\n\none two three one two three four\n \n \n",
    "It's  İstanbul's ΟΔΟΣ,  naïve é ́ x  y\u0085 \x1c z \n",
    "nul\x00byte \U0001f600\U0001f600 日本語のテキスト <|endoftext|> a<|startoftext|>b",
    "x" * 50_000,
    " ".join(f"w{n * n % 9_973}" for n in range(30_000)),
]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return list(enumerate(EDGE_CASE_TEXTS))


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return make_df(spark, odd_rows, DOCUMENTS_SCHEMA).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_df(spark, [], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def sample_rows(spark, sample_dir) -> list[tuple]:
    """Return the sample documents as ``(doc_id, text)`` rows sorted by id."""
    return sorted(
        collect_rows(
            read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )


@pytest.fixture(scope="session")
def larger_dir(sample_dir) -> str:
    """Return the path to a sample dataset with enough labels to measure model accuracy."""
    return sample_dir.replace("sf0.001", "sf0.01")
