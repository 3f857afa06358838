"""Tests for the Chosen Path similarity join, checked against a brute-force all-pairs comparison."""

import random

import pytest
from pyspark.sql.functions import col, explode

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm import plain
from timebraid.llm import (
    ChosenPaths,
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicates,
)
from timebraid.llm.components import smallest_reachable


def words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def make_near_duplicate_chains(count: int) -> list[tuple[int, str]]:
    """Generate documents by mutating earlier ones, so groups form chains with many pairs near the threshold."""
    rng = random.Random(5)
    texts = [words(f"t{i}x", 0, 60).split() for i in range(3)]
    while len(texts) < count:
        variant = list(rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            variant[rng.randrange(60)] = f"Edit{rng.randrange(999)}"
        texts.append(variant)
    return list(zip(rng.sample(range(100, 9_999), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    "search",
    [
        ChosenPaths(),
        ChosenPaths(shingle_words=2, leaf_shingles=600, block_shingles=2_000),
    ],
    ids=["five words", "large nodes branch and are tiled"],
)
def test_groups_match_all_pairs_reference(spark, odd_rows, search):
    docs = (
        odd_rows
        + make_near_duplicate_chains(250)
        + [(-1, "twice\nTWICE"), (-2, ""), (-3, "twice")]
    )
    groups = plain.find_duplicate_groups(docs, search.shingle_words)
    expected = [
        (doc_id, size, root, doc_id == root) for doc_id, (size, root) in groups.items()
    ]
    assert 20 < sum(row[-1] for row in expected) < 230
    assert_same_rows(
        near_duplicate_groups(make_df(spark, docs, plain.DOCUMENTS_SCHEMA), search),
        expected,
    )


def test_matches_pairs_at_threshold_but_not_below(spark):
    docs = []
    for first_id in range(0, 1_500, 3):
        prefix = f"p{first_id}x"
        docs += enumerate(
            [words(prefix, 0, 46), words(prefix, 5, 51), words(prefix, -6, 41)],
            first_id,
        )
    groups_df = near_duplicate_groups(
        make_df(spark, docs, plain.DOCUMENTS_SCHEMA), ChosenPaths(shingle_words=2)
    )
    assert set(
        collect_rows(groups_df.select(col("doc_id") % 3, col("component_id") % 3))
    ) == {(0, 0), (1, 0), (2, 2)}


def test_variants_similar_only_to_original_are_not_compared_pairwise(
    spark, monkeypatch
):
    rng = random.Random(1)
    original = words("w", 0, 101).split()
    edits = (dict.fromkeys(rng.sample(range(101), 4), f"edit{i}") for i in range(1_000))
    texts = [
        " ".join(edit.get(index, word) for index, word in enumerate(original))
        for edit in [*edits, {}]
    ]
    assign_cells = near_duplicates._cells
    cell_dfs = []
    monkeypatch.setattr(
        near_duplicates,
        "_cells",
        lambda *args: cell_dfs.append(assign_cells(*args)) or cell_dfs[-1],
    )

    groups_df = near_duplicate_groups(
        make_df(spark, list(enumerate(texts)), plain.DOCUMENTS_SCHEMA),
        ChosenPaths(shingle_words=2),
    )
    assert set(collect_rows(groups_df.select("component_id"))) == {(0,)}
    assert sum(df.select(explode("cells")).count() for df in cell_dfs) < 2.5 * len(
        texts
    )


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPaths(recall=0.9).trees
        < ChosenPaths(recall=0.99).trees
        < ChosenPaths().trees
        < 40
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b", "x"),
        (1, "A  b", "y"),
        (1, "A  b", "y"),
        (2, "a b", "x"),
        (None, "a b", "n"),
        (4, None, "e"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, [*rows, (5, None, "e")], f"{plain.DOCUMENTS_SCHEMA}, doc string")
    )
    assert_same_rows(
        deduplicated_df,
        [(1, "A  b", "y"), (None, "a b", "n"), (4, None, "e"), (5, None, "e")],
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    expected = [
        (node, root)
        for node, root in plain.connected_components(edges).items()
        if node != root
    ]
    assert_same_rows(
        smallest_reachable(make_df(spark, edges, "one bigint, other bigint")), expected
    )
