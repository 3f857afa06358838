"""Extract the main text of web pages using per-host wrapper induction.

All pages from a host are aligned into a wrapper that separates the template from the content. Each
page is then aligned with that wrapper to extract the text in the article slots.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from timebraid.llm.article import extract_article_blocks, propagate_template_text
from timebraid.llm.batches import SLICE_BYTES, prepare_workers, with_computed_columns
from timebraid.llm.columns import (
    columns_except,
    to_valid_text,
    unique_column_name,
    url_host,
    with_struct_fields,
)
from timebraid.llm.markup import tokenize
from timebraid.llm.wrappers import (
    Term,
    as_example,
    element_paths,
    from_json,
    generalize,
    parse_page,
    to_json,
    remove_elements,
)
from timebraid.operators.sizing import broadcast_if_small
from timebraid.sources.scratch import stage

BLOCK_SEPARATOR = "\n\n"

_DUPLICATE_THRESHOLD = 0.8
# Maximum number of partial wrappers per host after each merge step. Each value divides the previous one.
_BRANCHES = (4096, 64, 1)


def infer_wrappers(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return one row per host with ``host``, the inferred ``wrapper`` and its human-readable ``expression``.

    Each wrapper is learned from all of the host's pages using a tree reduction in hash order, so no
    single task processes all of a large host and the result is independent of partitioning. Pages
    with no host or no HTML are ignored, and duplicate pages count once.
    """
    host_pages = pages.select(url_host(url_column), to_valid_text(html_column)).toDF(
        "host", "html"
    )
    host_pages = host_pages.where((col("host") != "") & (col("html") != "")).withColumn(
        "key", xxhash64("host", "html")
    )
    schema = "wrapper string, blocks array<struct<digest: bigint, chars: bigint>>, paths array<bigint>"
    examples = stage(
        with_computed_columns(host_pages, col("html"), _parse_examples, schema).drop(
            "html"
        )
    )
    deduplicated = stage(_deduplicate_examples(examples))
    wrappers = deduplicated.drop("paths").join(
        _find_page_specific_paths(deduplicated), ["host", "key"], "left"
    )
    for num_branches in _BRANCHES:
        wrappers = (
            wrappers.withColumn("branch", pmod("key", lit(num_branches)))
            .repartition("host", "branch")
            .sortWithinPartitions("host", "branch", "key")
            .mapInArrow(_merge_branches, "host string, key bigint, wrapper string")
        )
    return with_computed_columns(
        wrappers.drop("key"),
        col("wrapper"),
        _finalize_wrappers,
        "wrapper string, expression string",
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add or replace ``text`` with the decoded, whitespace-normalized article blocks, separated by blank lines.

    Matching never fails: the host's wrapper is generalized on the fly for a page that deviates from
    it, and a page with no wrapper serves as its own. Null or empty HTML, or a page with no article,
    produces an empty string. Pages are shuffled only if the wrappers are too large to broadcast.
    """
    prepare_workers(pages.sparkSession)
    host_wrappers = broadcast_if_small(wrappers.select("host", "wrapper"))
    wrapper_column = unique_column_name(pages, "wrapper")
    joined = pages.join(
        host_wrappers, url_host(pages[url_column]) == host_wrappers["host"], "left"
    ).select(*columns_except(pages, ()), host_wrappers["wrapper"].alias(wrapper_column))
    text = arrow_udf(_extract_texts, "string")(
        to_valid_text(html_column), wrapper_column
    )
    return with_struct_fields(joined, struct(text.alias("text")), ["text"]).drop(
        wrapper_column
    )


def learn_wrapper(pages: Iterable[str]) -> Term:
    """Learn a wrapper by sequentially aligning one or more pages."""
    return propagate_template_text(
        reduce(generalize, map(as_example, _deduplicate_pages(pages)))
    )


def extract_page_text(page: str, wrapper: Term | None = None) -> str:
    """Extract the article text from a single page."""
    parsed_page = parse_page(tokenize(page))
    return BLOCK_SEPARATOR.join(
        extract_article_blocks(
            generalize(wrapper, parsed_page) if wrapper else parsed_page
        )
    )


def _deduplicate_pages(pages: Iterable[str]) -> Iterator[Term]:
    """Yield parsed pages, skipping near-duplicate articles whose text would be mistaken for the template."""
    seen_blocks: set[str] = set()
    for page in pages:
        parsed_page = parse_page(tokenize(page))
        blocks = set(extract_article_blocks(parsed_page))
        if sum(map(len, blocks & seen_blocks)) <= _DUPLICATE_THRESHOLD * sum(
            map(len, blocks)
        ):
            seen_blocks |= blocks
            yield parsed_page


def _parse_examples(pages: pa.Array) -> list[pa.Array]:
    """Parse each page into a wrapper, the digests and sizes of its article blocks, and its element paths."""
    wrappers, blocks, paths = [], [], []
    for page in pages:
        parsed_page = parse_page(tokenize(page.as_py()))
        wrappers.append(to_json(as_example(parsed_page)))
        blocks.append(
            [
                (xxh64_intdigest(block.encode()) >> 1, len(block))
                for block in set(extract_article_blocks(parsed_page))
            ]
        )
        paths.append(list(element_paths(parsed_page)))
    block_type = pa.struct({"digest": pa.int64(), "chars": pa.int64()})
    return [
        pa.array(wrappers, pa.string()),
        pa.array(blocks, pa.list_(block_type)),
        pa.array(paths, pa.list_(pa.int64())),
    ]


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop pages whose article text mostly duplicates pages with smaller keys on the same host."""
    new_char_counts = (
        examples.select("host", "key", inline("blocks"))
        .groupBy("host", "digest", "chars")
        .agg(F.min("key").alias("key"))
        .groupBy("host", "key")
        .agg(F.sum("chars").alias("new_chars"))
    )
    total_chars = aggregate(
        "blocks.chars", lit(0).cast("bigint"), lambda acc, size: acc + size
    )
    return (
        examples.select("host", "key", "wrapper", "paths", total_chars.alias("chars"))
        .dropDuplicates(["host", "key"])
        .join(new_char_counts, ["host", "key"], "left")
        .where(
            col("chars") - coalesce("new_chars", lit(0))
            <= _DUPLICATE_THRESHOLD * col("chars")
        )
        .drop("chars", "new_chars")
    )


def _find_page_specific_paths(examples: DataFrame) -> DataFrame:
    """Find the element paths unique to each page within its host, such as those with generated ids.

    These elements do not generalize to other pages and would make the wrapper grow with every page.
    """
    return (
        examples.select("host", "key", explode("paths").alias("path"))
        .groupBy("host", "path")
        .agg(F.min("key").alias("key"), count("*").alias("pages"))
        .where("pages = 1")
        .groupBy("host", "key")
        .agg(collect_list("path").alias("private"))
    )


def _merge_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive rows with the same host and branch into one wrapper, using the branch as its key."""
    rows = (row for batch in batches for row in batch.to_pylist())
    merged, buffered_bytes = [], 0
    for (host, branch), group in groupby(rows, itemgetter("host", "branch")):
        wrapper = to_json(reduce(generalize, map(_drop_page_specific_elements, group)))
        merged.append({"host": host, "key": branch, "wrapper": wrapper})
        buffered_bytes += len(wrapper)
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(merged)
            merged, buffered_bytes = [], 0
    if merged:
        yield pa.RecordBatch.from_pylist(merged)


def _drop_page_specific_elements(row: dict) -> Term:
    wrapper = from_json(row["wrapper"])
    return (
        remove_elements(wrapper, set(row["private"])) if row.get("private") else wrapper
    )


def _finalize_wrappers(merged: pa.Array) -> list[pa.Array]:
    wrappers = [
        propagate_template_text(from_json(wrapper)) for wrapper in merged.to_pylist()
    ]
    return [
        pa.array(map(serialize, wrappers), pa.string()) for serialize in (to_json, str)
    ]


def _extract_texts(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    texts = (
        extract_page_text(page.as_py(), _load_wrapper(wrapper.as_py()))
        for page, wrapper in zip(pages, wrappers)
    )
    return pa.array(texts, pa.string(), size=len(pages))


@lru_cache(maxsize=512)
def _load_wrapper(wrapper: str | None) -> Term | None:
    return from_json(wrapper) if wrapper else None
