"""Strict decoding of JSON log records using only built-in expressions.

``from_json`` is too permissive for a wire format: it accepts unknown, missing and duplicate
fields, coerces numbers to strings and ignores trailing text. Parsing to a variant preserves each
field's JSON type, so every rule can be validated and every rejected record given a reason.

Variant parsing is several times more expensive than a regex match. Payloads in the standard layout
that producers write therefore take a fast path: they are matched by a regex and split on quotes.
"""

import operator
from functools import lru_cache, reduce

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    assert_true,
    coalesce,
    col,
    concat,
    format_string,
    inline,
    is_variant_null,
    isnull,
    lit,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from timebraid.functions.shop import finite_or_null
from timebraid.functions.wire import (
    instant_from_iso,
    instant_from_seconds,
    extract_raw_number,
)
from timebraid.model import Member, RecordFormat

_MAX_TIMESTAMP = "9999-12-31T23:59:59.999999Z"
_SECONDS_DECIMAL_TYPE = "decimal(38,26)"

# Values that need no further validation: unescaped strings, finite numbers and in-range timestamps.
_STANDARD_VALUE_PATTERNS = {
    "string": r'"[^"\\\x00-\x1f]*+"',
    "double": r"-?(?:0|[1-9]\d{0,19}+)(?:\.\d{1,20}+)?",
}
_STANDARD_SECONDS_PATTERN = r"[1-9]\d{0,10}+(?:\.\d{1,9}+)?"
_STANDARD_ISO_PATTERN = (
    r'"2\d{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])'
    r'T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9}+)?(?:Z|[+-](?:0\d|1[0-4]):[0-5]\d)"'
)


def decode(log_df: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Add the payload columns, ``payload_ts``, ``time_defaulted`` and ``reason`` to a log.

    ``reason`` is null for a valid record. Otherwise it is the first applicable of
    ``null_value``, ``bad_json``, ``unknown_field``, ``missing_field`` and ``bad_value``, and the
    payload columns are undefined. A missing payload timestamp defaults to the record timestamp, so
    replays are deterministic. Supports batch and streaming DataFrames.
    """
    steps, result_struct, columns = _build_decode_expressions(
        record_format, log_df.sparkSession.sparkContext
    )
    parsed_df = reduce(DataFrame.withColumns, steps, log_df)
    # The generator blocks predicate pushdown, which would re-parse the payload for each filter.
    return parsed_df.select(*log_df.columns, inline(array(result_struct))).select(
        *log_df.columns, *columns
    )


def valid(decoded_df: DataFrame) -> DataFrame:
    """Return the successfully decoded records, without the ``reason`` column."""
    return decoded_df.where(isnull("reason")).drop("reason")


def fail_on_invalid(decoded_df: DataFrame) -> DataFrame:
    """Pass valid records through; fail the job on an invalid one, reporting its topic, partition and offset."""
    error_message = format_string(
        "Invalid record (%s) in topic %s, partition %d, offset %d",
        "reason",
        "topic",
        "log_partition",
        "log_offset",
    )
    return decoded_df.where(assert_true(isnull("reason"), error_message).isNull())


@lru_cache(maxsize=16)
def _build_decode_expressions(
    record_format: RecordFormat, _context: SparkContext
) -> tuple[list[dict[str, Column]], Column, list[Column]]:
    """Build the parsing steps, their result struct and the output columns derived from it.

    Building these takes longer than decoding a small batch, so they are cached per SparkContext.
    """
    is_standard = col("_standard")
    members = col("_members")
    time_member = record_format.time_member
    bounds = (f"{record_format.first_year:04d}-01-01T00:00:00Z", _MAX_TIMESTAMP)
    in_range = col("_instant").between(
        *(lit(bound).cast("timestamp") for bound in bounds)
    )
    steps = [
        {
            "_standard": coalesce(
                col("msg_value").rlike(_build_standard_layout_regex(record_format)),
                lit(False),
            )
        },
        *_build_parse_steps(needed=~is_standard),
        {
            **{
                member.column: _extract_typed_value(members[member.name], member)
                for member in record_format.members
            },
            "_instant": _instant(members[time_member], time_member),
            "time_defaulted": members[time_member].isNull(),
        },
        {
            "payload_ts": when(col("time_defaulted"), col("record_ts")).when(
                in_range, col("_instant")
            )
        },
    ]
    fast_path_columns = _extract_standard_columns(record_format)
    result_struct = struct(
        is_standard,
        *fast_path_columns,
        when(~is_standard, _reject_reason(record_format)).alias("reason"),
    )
    columns = [
        when(is_standard, value).otherwise(col(name)).alias(name)
        for name, value in fast_path_columns.items()
    ]
    return steps, result_struct, [*columns, col("reason")]


def _build_standard_layout_regex(record_format: RecordFormat) -> str:
    members_pattern = ",".join(
        rf'"\Q{member.name}\E":{_STANDARD_VALUE_PATTERNS[member.type]}'
        for member in record_format.members
    )
    time_pattern = rf',"\Q{record_format.time_member}\E":(?:{_STANDARD_SECONDS_PATTERN}|{_STANDARD_ISO_PATTERN})'
    return rf"\A\{{{members_pattern}(?:{time_pattern})?\}}\z"


def _extract_standard_columns(record_format: RecordFormat) -> dict[str, Column]:
    """Extract the columns of a payload in the standard layout, where no value contains a quote."""
    payload = col("msg_value")

    def substring_before_quote(n: int) -> Column:
        return substring_index(payload, '"', n)

    def extract_last_number(text: Column) -> Column:
        return substring_index(
            substring_index(substring_index(text, ":", -1), ",", 1), "}", 1
        )

    columns, quote_count = {}, 0
    for member in record_format.members:
        if member.type == "string":
            quote_count += 4
            columns[member.column] = substring_index(
                substring_before_quote(quote_count), '"', -1
            )
        else:
            quote_count += 2
            columns[member.column] = extract_last_number(
                substring_before_quote(quote_count + 1)
            ).try_cast("double")

    is_time_missing = ~payload.contains(f',"{record_format.time_member}":')
    iso_string = substring_index(substring_index(payload, '"', -2), '"', 1)
    columns["payload_ts"] = (
        when(is_time_missing, col("record_ts"))
        .when(payload.endswith('"}'), iso_string.try_cast("timestamp"))
        .otherwise(
            instant_from_seconds(extract_last_number(payload).try_cast("decimal(20,9)"))
        )
    )
    columns["time_defaulted"] = is_time_missing
    return columns


def _build_parse_steps(needed: Column) -> list[dict[str, Column]]:
    """Build steps that parse the payload into a ``_members`` map, if ``needed`` and it is a single JSON object."""
    # The parser ignores text after the first value. To detect it, wrap the payload in an array with its
    # hash as a sentinel: the payload was fully consumed if that hash is parsed as the second element.
    sentinel = when(needed, xxhash64("msg_value"))
    wrapped_json = concat(
        lit("["), "msg_value", lit(","), sentinel.cast("string"), lit("]")
    )
    is_fully_parsed = try_variant_get("_document", "$[1]", "bigint") == sentinel
    members = try_variant_get("_document", "$[0]", "map<string,variant>")
    return [
        {"_document": try_parse_json(wrapped_json)},
        {"_members": when(is_fully_parsed, members)},
    ]


def _reject_reason(record_format: RecordFormat) -> Column:
    """Return the rejection reason, or null if valid, from ``_members`` and the columns extracted from it."""
    members = col("_members")
    names = [member.name for member in record_format.members]
    unknown_fields = array_except(
        map_keys(members), lit([*names, record_format.time_member])
    )
    missing_checks = [
        members[name].isNull() | is_variant_null(members[name]) for name in names
    ]
    bad_value_checks = [
        isnull(column) for column in (*record_format.columns, "payload_ts")
    ]
    return (
        when(isnull("msg_value"), "null_value")
        .when(members.isNull(), "bad_json")
        .when(size(unknown_fields) > 0, "unknown_field")
        .when(reduce(operator.or_, missing_checks), "missing_field")
        .when(reduce(operator.or_, bad_value_checks), "bad_value")
    )


def _extract_typed_value(variant: Column, member: Member) -> Column:
    """Return the field's value, or null if its JSON type does not match the declared type."""
    if member.type == "string":
        return when(_is_string(variant), variant.cast("string"))
    return when(_is_number(variant), finite_or_null(variant.try_cast("double")))


def _instant(variant: Column, field_name: str) -> Column:
    """Parse a timestamp from epoch seconds or an ISO string, returning null if invalid."""
    # A variant stores a number with an exponent as a double, so read the digits from the raw payload.
    # Truncate digits beyond the decimal's precision, because the cast would round them.
    digits = regexp_replace(
        extract_raw_number("msg_value", field_name), r"(\.0*+\d{18})\d+", "$1"
    )
    from_number = instant_from_seconds(digits.try_cast(_SECONDS_DECIMAL_TYPE))
    from_string = instant_from_iso(variant.cast("string"))
    return when(_is_string(variant), from_string).when(_is_number(variant), from_number)


def _is_string(variant: Column) -> Column:
    return schema_of_variant(variant) == "STRING"


def _is_number(variant: Column) -> Column:
    type_name = substring_index(schema_of_variant(variant), "(", 1)
    return type_name.isin("DECIMAL", "BIGINT", "DOUBLE")
