"""Detect benchmark contamination with a prefix-filtered set similarity join, using only built-in functions.

Each window of a benchmark item is a set of positional shingles. If a document span must contain
``k`` of a window's ``n`` shingles, it contains at least one of any ``n - k + 1`` of them. The rarest
in the corpus form that prefix, and only these are joined to the documents. Each match gives a
candidate position for the window; if the window fits there, its shingles are compared word by word.

Document shingles are pre-filtered with a bounded-size Bloom filter, and the remaining rows carry
only their surrounding words into the join. The corpus scans are therefore the same for any benchmark.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_sort,
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from timebraid.llm.columns import columns_except, let, to_valid_text
from timebraid.operators.sizing import BROADCAST_LIMIT_BYTES, broadcast_if_small
from timebraid.sources.scratch import stage

# Non-alphanumeric ASCII characters. Java regex uses a lookup table for listed characters but tests ranges one by one.
_SEPARATORS = (
    "["
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_SHINGLE_WORDS = 3
# Maximum number of 64-bit masks in the Bloom filter table. Each shingle sets three bits in one mask.
_FILTER_SLOTS = 1 << 20
_FILTER_BITS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag benchmark overlap, adding or replacing ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores ASCII case and
    punctuation. A window is ``window_words`` consecutive words of an item, or the whole item if it is
    shorter. It matches a document span of the same length that has at least a ``containment``
    fraction of its shingles at the same positions; the default requires an exact match. ``n_hit``
    counts the words in matching spans, and ``item_ids`` lists the distinct matched items as sorted
    strings.

    Null text has no words. Items with a null id count towards ``n_hit`` but are not listed. Rows with
    null or duplicate ids are each evaluated on their own text.

    Prefixes and hits are broadcast if their size is at most ``broadcast_bytes``, and use a shuffle
    join otherwise. The result is the same either way.
    """
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "a window needs a word, and containment must be above 0 and at most 1"
        )
    join_key = struct(
        docs[id_column].alias("id"), xxhash64(docs[text_column]).alias("text_hash")
    )
    tokenized = docs.select(
        join_key.alias("key"), _words(to_valid_text(text_column)).alias("words")
    )
    windows = stage(_build_benchmark_windows(benchmark, window_words, containment))
    shingles = _explode_document_shingles(
        tokenized, [row.width for row in windows.select("width").distinct().collect()]
    )

    prefixes = broadcast_if_small(
        _select_prefix_shingles(shingles, windows), broadcast_bytes
    )
    hits = broadcast_if_small(
        _verify_candidates(_find_candidates(shingles, prefixes, window_words)),
        broadcast_bytes,
    )

    n_hit = coalesce(hits["n_hit"], lit(0)).cast("bigint")
    output_columns = {
        "n_words": size(_split_words(coalesce(docs[text_column], lit("")))).cast(
            "bigint"
        ),
        "n_hit": n_hit,
        "item_ids": coalesce(hits["item_ids"], array()),
        "contaminated": n_hit > 0,
    }
    return docs.join(hits, join_key == hits["key"], "left").select(
        *columns_except(docs, output_columns),
        *(column.alias(name) for name, column in output_columns.items()),
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _SEPARATORS), "")


def _words(text: Column) -> Column:
    return _split_words(translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _hash_shingle(words: str, start: str) -> Column:
    """Hash ``width`` words beginning at ``start``. Later positions are null, which ``xxhash64`` skips."""
    offsets = range(_SHINGLE_WORDS)
    return xxhash64(
        *(
            when(col("width") > offset, get(words, col(start) + offset))
            for offset in offsets
        )
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, containment: float
) -> DataFrame:
    """Return the distinct windows with their item ids, shingle width, shingle count and required match count."""

    def sliding_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window_words))

    return (
        benchmark.select(
            col("item_id").cast("string"),
            explode(let(_words(to_valid_text("text")), sliding_windows)).alias(
                "window"
            ),
        )
        .where(size("window") > 0)
        .groupBy("window")
        .agg(array_sort(collect_set("item_id")).alias("items"))
        .withColumn("width", least(size("window"), lit(_SHINGLE_WORDS)))
        .withColumn("shingles", size("window") - col("width") + 1)
        .withColumn("needed", ceil(F.round(col("shingles") * containment, 9)))
    )


def _explode_document_shingles(tokenized: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per position and width. Sharing a codegen stage with the Bloom filter avoids copying ``words``."""
    # posexplode_outer stops the optimizer from inferring a filter that would split each text two more times.
    positions = tokenized.select(
        "key", "words", posexplode_outer("words").alias("position", "word")
    )
    return (
        positions.select(
            "key",
            "words",
            "position",
            explode(lit(widths or [_SHINGLE_WORDS])).alias("width"),
        )
        .where(col("position") + col("width") <= size("words"))
        .select(
            "key",
            "words",
            "position",
            _hash_shingle("words", "position").alias("shingle"),
        )
    )


def _apply_bloom_filter(rows: DataFrame, target_shingles: DataFrame) -> DataFrame:
    """Keep rows whose ``shingle`` is in ``target_shingles``, plus false positives that increase as the filter fills."""
    slot = col("shingle").bitwiseAND(_FILTER_SLOTS - 1)
    # shiftleft uses only the lowest six bits of the shift distance.
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shingle >>> {40 + 6 * bit}))"
            for bit in range(_FILTER_BITS)
        )
    )
    bloom_filter = target_shingles.groupBy(slot.alias("slot")).agg(
        bit_or(mask).alias("bits")
    )
    might_contain = (slot == col("slot")) & (mask.bitwiseAND(col("bits")) == mask)
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def _select_prefix_shingles(
    document_shingles: DataFrame, windows: DataFrame
) -> DataFrame:
    """Select each window's shingles with the lowest corpus frequency, along with their ``offset`` in the window."""
    offsets = windows.withColumn(
        "offset", explode(sequence(lit(0), col("shingles") - 1))
    )
    window_shingles = offsets.withColumn("shingle", _hash_shingle("window", "offset"))
    frequencies = (
        _apply_bloom_filter(document_shingles, window_shingles)
        .groupBy("shingle")
        .count()
    )

    # Shingles absent from the corpus rank first and can be excluded from the candidate join.
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .withColumn("rarity", row_number().over(by_frequency))
        .where(
            (col("rarity") <= col("shingles") - col("needed") + 1) & isnotnull("count")
        )
        .drop("rarity", "count")
    )


def _find_candidates(
    document_shingles: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Pair each window with the document spans that share a prefix shingle and are long enough to contain it.

    In a shuffle join, adaptive query execution handles the skew from very common shingles.
    """
    context_start = greatest(col("position") - window_words + 1, lit(0))
    context = F.slice(
        "words", context_start + 1, col("position") - context_start + window_words
    )
    filtered = (
        _apply_bloom_filter(document_shingles, prefixes)
        .withColumns({"first": context_start, "nearby": context})
        .drop("words")
    )
    start = col("position") - col("offset")
    relative_start = start - col("first")
    return (
        filtered.join(prefixes, "shingle")
        .where(
            (relative_start >= 0) & (relative_start + size("window") <= size("nearby"))
        )
        .withColumns(
            {
                "start": start,
                "stretch": F.slice("nearby", relative_start + 1, size("window")),
            }
        )
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return one row per contaminated document. Aggregation state is bounded by its length and matched items."""

    def shingle_matches(position: Column) -> Column:
        return F.slice("stretch", position, col("width")) == F.slice(
            "window", position, col("width")
        )

    # As a filter, this lambda would be pushed into the join and disable whole-stage codegen for that stage.
    is_match = size(F.filter(sequence(lit(1), "shingles"), shingle_matches)) >= col(
        "needed"
    )
    positions = sequence("start", col("start") + size("window") - 1)
    hit_positions = array_distinct(flatten(collect_set(when(is_match, positions))))
    item_ids = array_distinct(flatten(collect_set(when(is_match, col("items")))))
    hits = candidates.groupBy("key").agg(
        size(hit_positions).alias("n_hit"), array_sort(item_ids).alias("item_ids")
    )
    return hits.where(col("n_hit") > 0)
