"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    rtrim,
    shiftrightunsigned,
    split,
    transform,
    when,
    xxhash64,
)

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"
_MAX_HOST_LENGTH = 253


def to_valid_text(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Collection[str]
) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    A generator evaluates the struct once per row. A projection would be re-evaluated in every
    filter that the optimizer pushes down past it.
    """
    return df.select(*columns_except(df, field_names), inline(array(struct_col)))


def columns_except(df: DataFrame, excluded: Collection[str]) -> list[Column]:
    """Return the columns of ``df`` whose lowercase names are not in ``excluded``. They remain valid after a join."""
    return [
        df[f"`{name.replace('`', '``')}`"]
        for name in df.columns
        if name.lower() not in excluded
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to a lowercase ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic uniform value in [0, 1), so retried tasks sample the same rows."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host without user info, port or trailing dot, or an empty string if there is none."""
    host = rtrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("."))
    return when(length(host) <= _MAX_HOST_LENGTH, host).otherwise("")


def url_segments(url: Column | str) -> Column:
    """Extract the non-empty segments of the URL path."""
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")
