"""Naive reference implementations of the corpus operators, used as test oracles and not intended to scale."""

import base64
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import tiktoken
from tokenizers import Tokenizer

from timebraid.llm.corpus import BYTE_RANKS_FILE, WORD_TOKENIZER_FILE
from timebraid.llm.token_ids import read_vocabulary

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EOS_TOKEN_ID = 2
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def compute_text_statistics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated trigrams."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = runs(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_on_whitespace((text or "").translate(_LOWER))
    return frozenset(runs(words, min(shingle_size, len(words))) if words else ())


def connected_components(edges) -> dict[int, int]:
    """Map each node to the smallest id in its connected component."""
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def find_duplicate_groups(
    docs: list[tuple[int, str | None]], shingle_size: int
) -> dict[int, tuple[int, int]]:
    """Map each document id to its shingle count and near-duplicate group, using all-pairs Jaccard similarity."""
    shingles_by_id = {doc_id: shingles(text, shingle_size) for doc_id, text in docs}
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles_by_id.items(), 2)
        if a
        and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    roots = connected_components(edges)
    return {
        doc_id: (len(doc_shingles), roots.get(doc_id, doc_id))
        for doc_id, doc_shingles in shingles_by_id.items()
    }


def find_benchmark_overlaps(
    texts: list[str | None], items: list[tuple[object, str | None]]
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, number of words covered by benchmark n-grams, and matching item ids."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for ngram in runs(words, min(10, len(words))) if words else ():
            ngram_index[ngram] |= set() if item_id is None else {str(item_id)}
    lengths = set(map(len, ngram_index))
    results = []
    for words in map(tokenize, texts):
        matches = [
            (start, ngram)
            for length in lengths
            for start, ngram in enumerate(runs(words, length))
            if ngram in ngram_index
        ]
        matched_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        results.append(
            (
                len(words),
                len(matched_positions),
                sorted({item for _, ngram in matches for item in ngram_index[ngram]}),
            )
        )
    return results


def find_generic_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Find secret spans by running each regex over the full text."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@cache
def library_encoding(ranks_file: str = BYTE_RANKS_FILE) -> tiktoken.Encoding:
    lines = (line.split() for line in read_vocabulary(ranks_file).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_reference_tokenizer(
    texts: list[str | None], file: str = WORD_TOKENIZER_FILE
) -> list[list[int]]:
    return [
        [
            *_tokenizer(file).encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        for text in texts
    ]


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_buffer(read_vocabulary(file))
