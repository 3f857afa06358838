"""Column expressions for serializing and parsing the JSON wire format.

Timestamps are serialized as decimal epoch seconds, such as ``1704067200.123456789``. That exceeds
double precision, so they are read and written as decimals and truncated to microseconds.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from timebraid.functions.clock import SECOND_US
from timebraid.model import RecordFormat

_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)\z"


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to epoch seconds with nine decimal places."""
    return unix_micros(timestamp) * expr("0.000001000BD")


def instant_from_seconds(seconds: Column) -> Column:
    """Convert decimal epoch seconds to a timestamp, rounded down to microseconds."""
    return timestamp_micros((floor(seconds, 6) * SECOND_US).cast("bigint"))


def instant_from_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to microsecond precision; return null if it is invalid or has no zone."""
    return when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def encode(record: Column, record_format: RecordFormat) -> Column:
    """Serialize a struct of the format's columns and ``payload_ts`` as compact JSON; null stays null."""
    fields = [record[field.column].alias(field.name) for field in record_format.members]
    seconds = to_epoch_seconds(record["payload_ts"]).alias(record_format.time_member)
    json_text = to_json(struct(*fields, seconds), {"ignoreNullFields": "false"})
    # The Unix epoch is the only timestamp that would be serialized in scientific notation.
    is_epoch = unix_micros(record["payload_ts"]) == 0
    return when(~is_epoch, json_text).when(
        is_epoch, regexp_replace(json_text, r"0E-9\}\z", "0.000000000}")
    )


def nest_json(**documents: Column) -> Column:
    """Nest serialized JSON documents in one object, writing an explicit null for each missing document."""
    fields = [
        concat(lit(f'"{name}":'), coalesce(document, lit("null")))
        for name, document in documents.items()
    ]
    return concat(lit("{"), concat_ws(",", *fields), lit("}"))


def wire_schema(record_format: RecordFormat) -> str:
    """Return the DDL schema for parsing the output of ``encode`` with ``from_json``."""
    fields = "".join(f"`{field.name}`:{field.type}," for field in record_format.members)
    return f"struct<{fields}`{record_format.time_member}`:decimal(22,9)>"


def from_wire(
    parsed: Column, record_format: RecordFormat, **aliases: str
) -> list[Column]:
    """Extract the format's columns and ``payload_ts`` from a struct parsed with its ``wire_schema``."""
    columns = {field.column: parsed[field.name] for field in record_format.members}
    columns["payload_ts"] = instant_from_seconds(parsed[record_format.time_member])
    return [column.alias(aliases.get(name, name)) for name, column in columns.items()]


def extract_raw_number(document: Column | str, field_name: str) -> Column:
    """Extract a numeric field's raw text from a flat JSON object, allowing Unicode escapes in its key."""
    key_pattern = "".join(
        rf"(?:\Q{char}\E|\\u(?i:{ord(char):04x}))" for char in field_name
    )
    return regexp_extract(document, rf'"{key_pattern}"\s*:\s*([-+.\deE]+)', 1)
