"""Counts that describe a text's shape, computed within its row by built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from timebraid.llm.columns import let, to_valid_text, with_struct_fields

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a three-word window that occurs more than once",
    "n_lines": "lines with a word",
    "n_capitals": "upper-case letters",
    "n_digits": "digits from 0 to 9",
    "n_stops": "characters among .!?",
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 3
_POSITION_MASK = (1 << 32) - 1


def with_text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts in ``STATISTICS``, replacing columns of their names. A null text counts as empty."""

    def count_all(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_stops": regexp_count(text, lit("[.!?]")),
        }
        return struct(*(counts[name].cast("bigint").alias(name) for name in STATISTICS))

    def split_and_count(text: Column) -> Column:
        all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
        filled_lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
        )
        return let(
            all_words,
            lambda words: let(
                filled_lines, lambda lines: count_all(text, words, lines)
            ),
        )

    return with_struct_fields(
        docs, let(to_valid_text(text_column), split_and_count), list(STATISTICS)
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together: first all of them by hash, then the few suspects by their words."""

    def hash_and_position(start: Column) -> Column:
        return (
            shiftleft(
                xxhash64(*(words[start + offset] for offset in range(_WINDOW_WORDS))),
                32,
            )
            + start
        )

    def window_at(key: Column) -> Column:
        start = key.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, _WINDOW_WORDS)).alias("text"),
            start.alias("start"),
        )

    keys = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), hash_and_position)
    suspects = _filter_duplicates_by_prefix(keys, lambda key: shiftright(key, 32))
    repeats = _filter_duplicates_by_prefix(
        transform(suspects, window_at), lambda window: window["text"]
    )
    covered = transform(
        repeats,
        lambda window: sequence(window["start"], window["start"] + _WINDOW_WORDS - 1),
    )
    return when(
        size(words) > _WINDOW_WORDS, size(array_distinct(flatten(covered)))
    ).otherwise(0)


def _filter_duplicates_by_prefix(
    values: Column, leading_part: Callable[[Column], Column]
) -> Column:
    """The values that share their leading part with another."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, index: (
                leading_part(value) == leading_part(get(ordered, index - 1))
            )
            | (leading_part(value) == leading_part(get(ordered, index + 1))),
        )

    return let(sort_array(values), with_equal_neighbour)
