"""Near-duplicate detection using a chosen-path set similarity join.

Each tree node selects a MinHash token based on its path and partitions its documents by that
token's value. Similar documents tend to follow the same path. Large nodes are split further, small
ones are compared exhaustively, and independent trees raise recall to its target.

Duplicate groups are never expanded into pairs:

1. Identical shingle sets are deduplicated to one representative document.
2. Each document is first compared with a single central pivot from its nodes, which links most near-duplicates.
3. A node's size then counts only its probes, the documents outside its largest group. Probes are compared
   with every document in the node, in cells of bounded size that return only the edges that merge groups.

Full shingle sets are computed, stored and shuffled only for documents that share a node.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from timebraid.llm.batches import with_computed_columns
from timebraid.llm.columns import columns_except, to_valid_text
from timebraid.llm.components import merge_components, smallest_reachable
from timebraid.llm.shingle_sets import (
    NUM_MINHASH_TOKENS,
    TOKEN_BYTES,
    find_linking_pairs,
    minwise_tokens,
    compute_shingle_sets,
)
from timebraid.operators.sizing import broadcast_if_small
from timebraid.sources.scratch import stage

# Nodes near the root are large in any corpus, so node sizes are only checked from this depth on.
_INITIAL_DEPTH = 5
_DEPTH_PER_STEP = 2
_MAX_STEPS = 3
# Fixed overhead added to each document's shingle count, to bound the number of tiny documents per node or cell.
_DOCUMENT_WEIGHT = 64


@dataclass(frozen=True)
class ChosenPaths:
    """Similarity and partitioning settings for the near-duplicate search.

    Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``threshold``. A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. A node is a leaf if the documents outside its largest group total at most
    ``leaf_shingles`` shingles. A cell holds two blocks of about ``block_shingles`` shingles each.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    leaf_shingles: int = 1 << 20
    block_shingles: int = 1 << 16

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0.5 <= self.threshold <= 1
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "shingles need a word, the threshold must be from 0.5 to 1, and recall between 0 and 1"
            )

    @property
    def forks(self) -> int:
        """The number of paths out of a large node, chosen so that a similar pair shares about two of them."""
        return round(2 / self.threshold**_DEPTH_PER_STEP)

    @property
    def trees(self) -> int:
        """The minimum number of trees that meets ``recall``, even for a pair whose nodes split to the maximum depth."""
        num_matches = np.arange(NUM_MINHASH_TOKENS + 1)
        binomial_coeffs = np.array(
            [math.comb(NUM_MINHASH_TOKENS, k) for k in num_matches], float
        )
        match_pmf = (
            binomial_coeffs
            * self.threshold**num_matches
            * (1 - self.threshold) ** (NUM_MINHASH_TOKENS - num_matches)
        )
        match_rate = num_matches / NUM_MINHASH_TOKENS
        survival_prob = 1.0
        for _ in range(_MAX_STEPS):
            survival_prob = (
                1 - (1 - match_rate**_DEPTH_PER_STEP * survival_prob) ** self.forks
            )
        miss_prob = 1 - match_rate**_INITIAL_DEPTH * survival_prob
        return next(
            num_trees
            for num_trees in count(1)
            if match_pmf @ miss_prob**num_trees <= 1 - self.recall
        )


def near_duplicate_groups(
    docs: DataFrame,
    config: ChosenPaths = ChosenPaths(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for every row; other columns are ignored.

    ``component_id`` is the smallest integer id in the connected component, and that document is the one kept.
    Every edge is verified on the full shingle sets. Rows with a null id, a null text or no words are never
    linked. Rows that share an id are treated as one document with several texts.
    """
    texts = _select_texts(docs, id_column, text_column)
    sketches = _compute_sketches(texts, config)
    component_id = coalesce("root", "doc")
    return sketches.join(
        _find_group_roots(texts, sketches, config), "doc", "left"
    ).select(
        col("doc").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: ChosenPaths = ChosenPaths(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all their columns.

    Rows that share an id are deduplicated to the one with the smallest text hash.
    """
    texts = _select_texts(docs, id_column, text_column)
    sketches = _compute_sketches(texts, config)
    near_duplicate_ids = _find_group_roots(texts, sketches, config).select("doc")
    repeated_ids = stage(
        sketches.groupBy("doc")
        .count()
        .where("count > 1 and doc is not null")
        .select("doc")
    )
    excluded_ids = broadcast_if_small(near_duplicate_ids.union(repeated_ids))
    unique_docs = docs.join(
        excluded_ids, docs[id_column] == excluded_ids["doc"], "left_anti"
    )
    if repeated_ids.isEmpty():
        return unique_docs
    retained_ids = repeated_ids.join(near_duplicate_ids, "doc", "left_anti")
    repeated_docs = docs.join(
        retained_ids, docs[id_column] == retained_ids["doc"], "left_semi"
    )
    min_hash_row = min_by(struct(*columns_except(docs, ())), xxhash64(text_column))
    return unique_docs.union(
        repeated_docs.groupBy(col(id_column).alias("id"))
        .agg(min_hash_row.alias("row"))
        .select("row.*")
    )


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        col(id_column).cast("bigint").alias("doc"),
        to_valid_text(text_column).alias("text"),
    )


def _compute_sketches(texts: DataFrame, config: ChosenPaths) -> DataFrame:
    """Compute the size, fingerprint and MinHash tokens of each row's shingle set."""

    def sketch_batch(batch: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(batch, config.shingle_words)
        return [
            list(map(func, shingle_sets))
            for func in (len, xxhash.xxh3_128_digest, minwise_tokens)
        ]

    schema = "n_shingles bigint, fingerprint binary, tokens binary"
    return stage(
        with_computed_columns(texts, col("text"), sketch_batch, schema).drop("text")
    )


def _find_group_roots(
    texts: DataFrame, sketches: DataFrame, config: ChosenPaths
) -> DataFrame:
    """Map each duplicate ``doc`` to its ``root``, the smallest id in its group. The roots themselves are omitted."""
    valid_sketches = sketches.where("doc is not null and n_shingles > 0")
    by_set = valid_sketches.groupBy(
        "fingerprint", "tokens", (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    )
    distinct_sketches = stage(
        by_set.agg(F.min("doc").alias("doc"), F.count("*").alias("copies"))
    )
    representatives = distinct_sketches.where("copies > 1").select(
        "fingerprint", col("doc").alias("original")
    )
    exact_edges = valid_sketches.join(representatives, "fingerprint").select(
        "doc", "original"
    )

    members = _find_shared_nodes(distinct_sketches, config)
    shingle_sets = _compute_member_shingle_sets(texts, members, config)

    roots = smallest_reachable(
        exact_edges.union(
            _find_group_links(_assign_pivots(members), shingle_sets, config)
        )
    )
    grouped_members = (
        members.join(roots, "doc", "left")
        .withColumn("group", coalesce("root", "doc"))
        .drop("root")
    )
    candidates = _build_leaf_candidates(
        grouped_members, distinct_sketches.select("doc", "tokens"), config
    )
    return merge_components(roots, _find_group_links(candidates, shingle_sets, config))


def _find_shared_nodes(sketches: DataFrame, config: ChosenPaths) -> DataFrame:
    """Return the members of the nodes at the initial depth that hold more than one document.

    A document's ``centrality`` is the total size of its nodes, which grows with its average similarity
    to the other documents. Among edited copies, the original is the most central.
    """
    paths = _branch(
        sketches.withColumn("node", lit(0)), config.trees, _INITIAL_DEPTH
    ).select("node", "doc", "weight")
    node_sizes = paths.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    by_document = paths.join(broadcast_if_small(node_sizes), "node").groupBy(
        "doc", "weight"
    )
    # The collected list is bounded, since a document has at most one node per tree.
    doc_nodes = stage(
        by_document.agg(
            F.sum("size").alias("centrality"), collect_list("node").alias("nodes")
        )
    )
    return doc_nodes.select(
        "doc", "weight", "centrality", explode("nodes").alias("node")
    )


def _most_central_doc() -> Column:
    return max_by("doc", struct("centrality", bitwise_not("doc"))).alias("pivot")


def _branch(members: DataFrame, num_forks: int, depth: int) -> DataFrame:
    """Move each member ``depth`` levels down from its node along ``num_forks`` independent paths."""
    forked = members.withColumn("fork", explode(lit(list(range(num_forks)))))
    members = forked.withColumn("node", xxhash64("node", "fork")).drop("fork")
    token_position = pmod("node", lit(NUM_MINHASH_TOKENS)).cast("int") * TOKEN_BYTES + 1
    for _ in range(depth):
        members = members.withColumn(
            "node", xxhash64("node", substring("tokens", token_position, TOKEN_BYTES))
        )
    return members


def _compute_member_shingle_sets(
    texts: DataFrame, members: DataFrame, config: ChosenPaths
) -> DataFrame:
    def hash_shingles(batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    shingles.view(np.int64)
                    for shingles in compute_shingle_sets(batch, config.shingle_words)
                ]
            )
        ]

    candidate_texts = texts.join(
        broadcast_if_small(members.select("doc").distinct()), "doc", "left_semi"
    ).distinct()
    hashed = with_computed_columns(
        candidate_texts, col("text"), hash_shingles, "shingles array<bigint>"
    )
    return stage(hashed.where(size("shingles") > 0).drop("text"))


def _assign_pivots(members: DataFrame) -> DataFrame:
    """Assign each document to the pivot it shares the most nodes with, which is likely the most similar."""
    pivots = stage(members.groupBy("node").agg(_most_central_doc()))
    shared_counts = (
        members.join(pivots, "node")
        .where("doc != pivot")
        .groupBy("doc", "weight", "pivot")
        .count()
    )
    assignments = shared_counts.groupBy("doc", "weight").agg(
        min_by("pivot", struct(-col("count"), "pivot")).alias("pivot")
    )
    candidates = assignments.select(
        "pivot", explode(array("doc", "pivot")).alias("doc"), "weight"
    )
    is_pivot = col("doc") == col("pivot")
    weight = when(is_pivot, 1).otherwise(col("weight"))
    return candidates.withColumns(
        {"weight": weight, "group": col("doc"), "probe": is_pivot}
    )


def _build_leaf_candidates(
    members: DataFrame, tokens: DataFrame, config: ChosenPaths
) -> DataFrame:
    """Return the members of every leaf with several groups, marking those outside its largest group as probes.

    Each leaf is keyed by the most central document of its largest group. This merges leaves across
    trees, so their members are shuffled only once. At the maximum depth every node is a leaf.
    """
    candidates = []
    for steps_left in reversed(range(_MAX_STEPS + 1)):
        members = stage(members)
        groups = members.groupBy("node", "group").agg(
            F.sum("weight").alias("weight"), _most_central_doc()
        )
        largest_group = F.max(struct("weight", bitwise_not("group"), "group", "pivot"))
        nodes = groups.groupBy("node").agg(
            largest_group["group"].alias("largest"),
            largest_group["pivot"].alias("pivot"),
            (F.sum("weight") - largest_group["weight"]).alias("outsiders"),
        )
        multi_group_nodes = stage(nodes.where("outsiders > 0"))
        is_large = (col("outsiders") > config.leaf_shingles) & lit(steps_left > 0)
        leaf_members = members.join(multi_group_nodes.where(~is_large), "node")
        candidates.append(
            leaf_members.select(
                "pivot",
                "doc",
                "weight",
                "group",
                expr("group != largest").alias("probe"),
            )
        )
        if multi_group_nodes.where(is_large).isEmpty():
            break
        large_node_members = members.join(
            multi_group_nodes.where(is_large), "node", "left_semi"
        ).join(tokens, "doc")
        members = _branch(large_node_members, config.forks, _DEPTH_PER_STEP).drop(
            "tokens"
        )
    return reduce(DataFrame.union, candidates)


def _find_group_links(
    rosters: DataFrame, shingle_sets: DataFrame, config: ChosenPaths
) -> DataFrame:
    """Find edges between groups by comparing each probe with all candidates that share its pivot."""
    threshold = Fraction(config.threshold).limit_denominator(1_000_000)

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc")
        groups = cell["group"].to_numpy()
        is_probe = cell["probe"].to_numpy()
        edges = find_linking_pairs(
            cell["shingles"].combine_chunks(), groups, is_probe, threshold
        )
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T),
            names=["one", "other"],
        )

    cell_assignments = broadcast_if_small(
        _cells(stage(rosters.distinct()), config.block_shingles)
    )
    cell_members = (
        shingle_sets.join(cell_assignments, "doc")
        .withColumn("cell", explode("cells"))
        .drop("cells")
    )
    return cell_members.groupBy("cell").applyInArrow(
        find_cell_edges, "one bigint, other bigint"
    )


def _cells(rosters: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each pivot's probes and non-probes into blocks. A cell pairs a probe block with any other block."""

    def count_blocks(condition: Column) -> Column:
        return least(
            ceil(F.sum(when(condition, col("weight"))) / block_shingles),
            count_if(condition),
        )

    is_probe = col("probe")
    probe_blocks = col("probe_blocks")
    other_blocks = col("other_blocks")
    counts = rosters.groupBy("pivot").agg(
        count_blocks(is_probe).alias("probe_blocks"),
        count_blocks(~is_probe).alias("other_blocks"),
    )
    doc_hash = xxhash64("doc")
    block = when(is_probe, pmod(doc_hash, probe_blocks)).otherwise(
        probe_blocks + pmod(doc_hash, other_blocks)
    )
    paired_blocks = array_remove(
        sequence(lit(0), probe_blocks + when(is_probe, other_blocks).otherwise(0) - 1),
        block,
    )
    cells = transform(
        paired_blocks,
        lambda other: xxhash64("pivot", least(block, other), greatest(block, other)),
    )
    return rosters.join(stage(counts), "pivot").select(
        "doc", "group", "probe", cells.alias("cells")
    )
