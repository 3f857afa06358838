"""Word shingle sets, MinHash signatures, and exact Jaccard comparison within small groups of documents."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from timebraid.llm.batches import sizes_to_offsets, segment_sums
from timebraid.llm.words import Words, chain_hash

NUM_MINHASH_TOKENS = 128
TOKEN_BYTES = 2

# Multiplying by an odd number permutes the 32-bit integers.
_PERMUTATIONS = np.array(
    [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in range(NUM_MINHASH_TOKENS)],
    np.uint32,
)
_SHINGLES_PER_STEP = 1_024


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, ignoring ASCII case.

    A text shorter than ``width`` words produces a single shingle. A text with no words produces an empty set.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()[words.index]
    ngram_hashes = [np.zeros_like(word_hashes)]
    for offset in range(width):
        next_hashes = word_hashes[offset:]
        ngram_hashes.append(
            chain_hash(ngram_hashes[-1][: len(next_hashes)], next_hashes)
        )

    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        length = max(1, min(width, end - start))
        shingles = np.sort(ngram_hashes[length][start : end - length + 1])
        shingle_sets.append(
            np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))
        )
    return shingle_sets


def minwise_tokens(shingles: np.ndarray) -> bytes:
    """Compute a b-bit MinHash signature: the low two bytes of the minimum hash under each permutation.

    The fraction of tokens on which two signatures agree estimates the Jaccard similarity of their sets.
    """
    hashes32 = shingles.astype(np.uint32)
    min_hashes = np.full(NUM_MINHASH_TOKENS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes32), _SHINGLES_PER_STEP):
        np.minimum(
            min_hashes,
            (_PERMUTATIONS * hashes32[start : start + _SHINGLES_PER_STEP]).min(axis=1),
            out=min_hashes,
        )
    return min_hashes.astype(f"<u{TOKEN_BYTES}").tobytes()


def find_linking_pairs(
    shingle_sets: pa.ListArray,
    groups: np.ndarray,
    probe_mask: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Compare each probe with every set in other groups and yield the group pairs that meet the Jaccard threshold.

    Edges between already connected groups are skipped, so there are fewer pairs than groups.
    """
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    diffs, offsets, vocab_size = _diff_from_majority(
        shingle_sets.flatten().to_numpy(), sizes_to_offsets(sizes)
    )
    diff_sizes = np.diff(offsets)
    groups = groups.copy()
    in_probe = np.zeros(vocab_size, bool)
    for probe in np.flatnonzero(probe_mask):
        in_other_group = groups != groups[probe]
        if not in_other_group.any():
            return
        probe_diff = diffs[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_diff] = True
        distances = (
            diff_sizes
            + len(probe_diff)
            - 2 * segment_sums(in_probe[diffs], offsets).astype(np.int64)
        )
        in_probe[probe_diff] = False
        size_sums = sizes + sizes[probe]
        is_similar = threshold.denominator * (
            size_sums - distances
        ) >= threshold.numerator * (size_sums + distances)
        matched_groups = np.unique(groups[is_similar & in_other_group])
        yield from ((int(groups[probe]), group) for group in matched_groups.tolist())
        groups[np.isin(groups, matched_groups)] = groups[probe]


def _diff_from_majority(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Encode each set as its symmetric difference from the shingles found in more than half of the sets.

    This preserves pairwise symmetric differences, and near-duplicates have small diffs. Returns the
    flattened diffs as shingle ids, their offsets, and the vocabulary size.
    """
    shingle_ids = pc.dictionary_encode(pa.array(shingles)).indices.to_numpy()
    is_majority = 2 * np.bincount(shingle_ids) > len(offsets) - 1
    majority_ids = np.flatnonzero(is_majority)
    is_present = np.zeros(len(is_majority), bool)
    diffs = []
    for member_ids in np.split(shingle_ids, offsets[1:-1]):
        is_present[member_ids] = True
        diffs.append(
            np.concatenate(
                (
                    member_ids[~is_majority[member_ids]],
                    majority_ids[~is_present[majority_ids]],
                )
            )
        )
        is_present[member_ids] = False
    return (
        np.concatenate(diffs),
        sizes_to_offsets(np.array([len(diff) for diff in diffs])),
        len(is_majority),
    )
